"""Structured Streaming jobs that incrementally update output tables as national data arrives.

The jobs do not use watermarks, so late data is never dropped. The final tables are the same
regardless of arrival order, batch size or number of restarts.
"""
