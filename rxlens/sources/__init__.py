"""Readers for Parquet, CSV and landing folders, and the schemas of landed and clean tables."""
