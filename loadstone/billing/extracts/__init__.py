"""Staging for the CSV extracts and the JSON order feed."""
