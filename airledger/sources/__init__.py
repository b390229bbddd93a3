"""Readers and writers for CSV files, Parquet directories, data lake catalog tables and relational databases."""
