"""Readers for the Parquet tables, the master CSV file and the files that tills deliver."""
