"""Readers for source data (Parquet, CSV, JSON) and writers for stored tables."""
