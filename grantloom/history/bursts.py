"""Sessionize each principal's grants into bursts based on an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from grantloom.functions.time_slots import get_time_slot
from grantloom.operators.joins import lookup_join

PRINCIPAL_KEY = ("target_system", "principal_id")


def with_burst_start(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Add ``burst_start`` to each principal's ``first_ts`` to ``last_ts`` intervals (single grants or whole bursts).

    Slots are ``gap_minutes`` wide, so intervals starting in the same slot always share a burst. Boundaries are checked
    only between slots, which limits a principal's window partition to one row per slot regardless of grant volume.
    """
    slotted = intervals.withColumn("slot", get_time_slot("first_ts", gap_minutes))
    by_slot = slotted.groupBy(*PRINCIPAL_KEY, "slot")
    slot_bounds = by_slot.agg(
        F.min("first_ts").alias("earliest"), F.max("last_ts").alias("latest")
    )
    slot_window = Window.partitionBy(*PRINCIPAL_KEY).orderBy("slot")
    prev_max_ts = F.max("latest").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("earliest") <= prev_max_ts + expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    burst_starts = slot_bounds.withColumn(
        "start", when(is_within_gap, None).otherwise(col("earliest"))
    )
    burst_lookup = burst_starts.select(
        *PRINCIPAL_KEY, "slot", F.max("start").over(slot_window).alias("burst_start")
    )
    return lookup_join(slotted, burst_lookup, [*PRINCIPAL_KEY, "slot"]).drop("slot")
