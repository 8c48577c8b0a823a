"""Readers and writers for Parquet tables, CSV directories, binary objects and the warehouse."""
