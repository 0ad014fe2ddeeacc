"""Overwrite, upsert and delete operations on mutable tables."""
