"""Readers and writers for log text, CSV, Parquet inputs and the tables that jobs maintain."""
