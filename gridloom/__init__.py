"""Spark jobs that prepare input data for multi-country energy, land and water models."""

from gridloom.dataset import Dataset
from gridloom.settings import Settings

__all__ = ["Dataset", "Settings"]
