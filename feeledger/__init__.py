"""A warehouse fee ledger on Apache Spark.

Ingests work orders from tables, streams or spreadsheets, validates them, assigns gapless sequential
IDs, and writes one ledger row per fee line. Also provides audits and reports on the ledger.
"""

__version__ = "0.1.0"
