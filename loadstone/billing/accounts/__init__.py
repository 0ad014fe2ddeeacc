"""Account hierarchies and relationships between contracts."""
