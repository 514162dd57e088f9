"""Readers for the raw deliveries: Parquet tables, CSV text, XML records."""
