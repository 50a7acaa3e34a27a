"""Readers for Parquet tables, landed text files and CSV reference lists."""
