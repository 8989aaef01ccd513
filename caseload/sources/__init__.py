"""Readers and writers: CSV files, Parquet tables, published outputs and scratch space."""
