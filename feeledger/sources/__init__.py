"""Readers and writers for input tables, stored tables, workbooks and document folders."""
