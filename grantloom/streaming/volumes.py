"""Running request counts per hour and for the most requested entitlements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from grantloom.operators.sketches import frequent_items
from grantloom.storage.store import TableStore
from grantloom.streaming.runner import build_exactly_once_writer

HOURLY_COUNTS = "hourly_counts"
_SUMMARY = "frequent_entitlements"
_ENTITLEMENT = ["target_system", "entitlement_id"]


def track_hourly_counts(
    requests: DataFrame, folder: str, late_after_minutes: int = 5
) -> DataStreamWriter:
    """Maintain counts of requests, grants, revokes and late arrivals per system and event-time hour."""
    group_cols = ["target_system", "hour_start"]
    metric_conditions = {
        "requests": "true",
        "grants": "action = 'grant'",
        "revokes": "action = 'revoke'",
        "late_requests": f"received_at > ts + INTERVAL {late_after_minutes} MINUTES",
    }

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        counts = batch_df.selectExpr(
            "target_system",
            "CAST(date(ts) AS timestamp_ntz) + make_dt_interval(0, hour(ts)) AS hour_start",
            *(
                f"if({condition}, 1L, 0L) AS {name}"
                for name, condition in metric_conditions.items()
            ),
        )
        # The table has one row per system and hour regardless of volume, so it is simply overwritten.
        if HOURLY_COUNTS in store:
            counts = counts.unionByName(store.read(HOURLY_COUNTS))
        store.replace(
            HOURLY_COUNTS,
            counts.groupBy(group_cols).agg(
                *(F.sum(name).alias(name) for name in metric_conditions)
            ),
        )

    projected_df = requests.select(
        "request_id", "target_system", "action", "ts", "received_at"
    )
    return build_exactly_once_writer(projected_df, folder, process_batch)


def track_frequent_entitlements(
    requests: DataFrame, folder: str, capacity: int = 2000
) -> DataStreamWriter:
    """Maintain a sketch of the most granted entitlements, undercounting by less than ``1 / capacity`` of all grants."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        counts = batch_df.selectExpr(*_ENTITLEMENT, "1L AS count")
        if _SUMMARY in store:
            counts = counts.unionByName(store.read(_SUMMARY))
        sketch, decrement = frequent_items(counts, _ENTITLEMENT, capacity)
        store.replace(_SUMMARY, sketch)
        store.state["shortfall"] = store.state.get("shortfall", 0) + decrement
        store.state["grants"] = store.state.get("grants", 0) + batch_df.count()

    grants = requests.filter(
        "action = 'grant' AND target_system <> '' AND entitlement_id <> ''"
    )
    return build_exactly_once_writer(
        grants.select("request_id", *_ENTITLEMENT), folder, process_batch
    )


def heavy_hitters(store: TableStore, one_in: int = 200) -> DataFrame:
    """Return every entitlement that may account for at least ``1 / one_in`` of the grant requests so far."""
    total_grants = store.state["grants"]
    max_undercount = store.state["shortfall"]
    if max_undercount and max_undercount * one_in >= total_grants:
        raise ValueError(
            f"the summary's capacity is too small to be sure of all entitlements with one in {one_in}"
        )
    return (
        store.read(_SUMMARY)
        .filter(f"(count + {max_undercount}) * {one_in} >= {total_grants}")
        .selectExpr(
            *_ENTITLEMENT,
            f"count + {max_undercount} AS approx_requests",
            f"{total_grants}L AS total_requests",
        )
    )
