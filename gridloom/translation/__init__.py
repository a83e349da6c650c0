"""Translate national models to regional codes and upsert the results into the base model."""
