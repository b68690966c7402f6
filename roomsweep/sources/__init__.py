"""Readers and writers for Parquet tables, CSV exports, printable sheets and tables with upsert support."""
