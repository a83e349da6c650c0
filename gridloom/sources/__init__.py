"""Readers for model inputs: CSV folders, raw text files, settings files and Parquet tables."""
