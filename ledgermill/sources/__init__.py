"""Readers and writers: Parquet tables, the store, the inbox, CSV, the catalog and JDBC."""
