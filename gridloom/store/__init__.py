"""Parquet-backed document store for models and their scenarios."""
