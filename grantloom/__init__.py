"""Sync, provision and review identity and access data with PySpark."""

__version__ = "0.1.0"
