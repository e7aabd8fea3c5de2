"""Sinks for individual files, Parquet tables, the ledger and upsert tables."""
