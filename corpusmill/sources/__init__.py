"""Readers and writers: Parquet tables, JSON Lines records and files, shards, statistics."""
