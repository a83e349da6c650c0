"""Operators that prepare text corpora for training language models."""

from gridloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)
