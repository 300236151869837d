"""Approximate aggregations over the request log, using sketches whose size does not grow with the log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    date_add,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    to_date,
)

from grantloom.operators.sketches import distinct_sketch
from grantloom.provisioning.requests import deduplicate_requests

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def estimate_active_principals(
    requests: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Count requests per system and day, and estimate distinct principals for that day and the trailing window."""
    group_cols = ["target_system", "request_date"]
    valid_df = requests.filter("target_system <> '' AND principal_id <> ''").withColumn(
        "request_date", to_date("ts")
    )
    daily_sketches = (
        deduplicate_requests(valid_df, *group_cols, "principal_id")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("requests"),
            distinct_sketch("principal_id").alias("principals"),
        )
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {trailing_days - 1})) AS days_later"
    )
    return (
        exploded.groupBy(
            "target_system",
            date_add("request_date", "days_later").alias("request_date"),
        )
        .agg(
            expr("max(requests) FILTER (WHERE days_later = 0) AS requests"),
            expr(
                "max(hll_sketch_estimate(principals)) FILTER (WHERE days_later = 0) AS principals_day"
            ),
            expr(
                f"hll_sketch_estimate(hll_union_agg(principals)) AS principals_{trailing_days}d"
            ),
        )
        .filter("requests IS NOT NULL")
    )


def estimate_delay_percentiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of request arrival delay (``received_at - ts``) per system, in microseconds."""
    delay = expr("bigint(CAST(received_at - ts AS decimal(24, 6)) * 1000000)")
    quantiles = [percentile / 100 for percentile in percentiles]
    stats = (
        deduplicate_requests(
            requests.withColumn("delay", delay), "target_system", "delay"
        )
        .groupBy("target_system")
        .agg(
            count("*").alias("requests"),
            percentile_approx("delay", quantiles, PERCENTILE_ACCURACY).alias("at"),
        )
    )
    percentile_cols = explode(map_from_arrays(lit(list(percentiles)), "at")).alias(
        "percentile_no", "delay_micros"
    )
    return stats.select("*", percentile_cols).select(
        "target_system", "percentile_no", "requests", "delay_micros"
    )
