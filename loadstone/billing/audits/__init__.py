"""Data quality checks on loaded data."""
