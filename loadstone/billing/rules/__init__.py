"""Business logic written in Python and applied in Python steps."""
