"""Device change feed processing: latest versions, change flags, history and point-in-time lookups."""
