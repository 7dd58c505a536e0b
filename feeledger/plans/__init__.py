"""Runnable jobs.

Every job takes a SparkSession and the input tables directory, and returns its result as a
DataFrame. Jobs that write output also take ``out_dir``. If it is omitted, they do a dry run in a
scratch directory that exists for the lifetime of the Spark application.
"""
