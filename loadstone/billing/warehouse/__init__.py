"""Warehouse loads, declared in job files or in code."""
