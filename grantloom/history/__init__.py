"""Access history derived from the request log."""
