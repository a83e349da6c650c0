"""Append-only writers. Each adds a new revision and never modifies or deletes existing data."""
