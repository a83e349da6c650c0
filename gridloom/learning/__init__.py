"""Spark ML models that predict values missing from the input data."""
