"""Readers and writers for input tables, text and Parquet datasets, snapshots, zip files and JDBC."""
