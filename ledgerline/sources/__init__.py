"""Readers and writers: tables, landed card files, NDJSON feeds, staged Parquet."""
