"""Readers and writers for PGN archives, named Parquet tables and upsert tables."""
