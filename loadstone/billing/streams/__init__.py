"""Structured Streaming versions of the device loads."""
