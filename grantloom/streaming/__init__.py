"""Streaming jobs that process requests with exactly-once semantics across restarts and redeliveries.

Each job takes a streaming DataFrame and an output directory, and returns a writer on which the caller sets a trigger
and calls ``start``. Results are written to the ``TableStore`` in that directory.
"""
