"""Readers: the lab's Parquet tables and its raw text sources."""
