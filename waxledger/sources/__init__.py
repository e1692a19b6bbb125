"""Readers and writers for feed files, landed Parquet tables, published tables and scratch space."""
