"""Readers and writers for Parquet, CSV, JSON and relational databases."""
