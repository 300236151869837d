"""Fixed-width time slots, computed with ``TIMESTAMP_NTZ`` so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def get_time_slot(timestamp_expr: str, minutes: int) -> Column:
    """Return the index of the ``minutes``-wide slot that contains the timestamp."""
    return expr(f"({timestamp_expr} - {_ORIGIN}) div INTERVAL {minutes} MINUTES")


def get_slot_start(slot: Column, minutes: int) -> Column:
    """Return the start timestamp of a slot."""
    return expr(_ORIGIN) + expr(f"INTERVAL {minutes} MINUTES") * slot
