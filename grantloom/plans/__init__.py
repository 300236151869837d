"""Declarative system definitions: how source rows map to access data, and how access is provisioned."""
