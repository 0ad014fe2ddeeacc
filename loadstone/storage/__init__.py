"""Storage layer: shared file systems, scratch space and mutable tables."""
