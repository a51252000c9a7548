"""Readers and writers: Parquet tables, CSV exports, wide-column cell tables, login events."""
