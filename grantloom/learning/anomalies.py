"""Anomaly scoring for requests against principal and peer group baselines.

A baseline is a frequency table for one aspect of a request: timing, daily volume or entitlement. The probability of
a value is the principal's own frequency smoothed toward the peer group's, which is in turn smoothed toward a fixed
base rate. A principal with little history is therefore compared with its peers. Surprisal is -log2(probability).
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date

from grantloom.operators.joins import lookup_join
from grantloom.session import run_concurrently
from grantloom.storage.store import TableStore

ASPECTS = ("timing", "volume", "entitlement")

# Baseline table -> (grouping columns, prior weight as a request pseudocount), ordered from coarsest to finest.
_BASELINE_LEVELS = {
    "peer_habits": (["target_system", "peer_group", "aspect"], 20),
    "principal_habits": (["target_system", "principal_id", "aspect"], 10),
}

# Unpivot to a value and base rate per aspect. Timing has 12 buckets: six four-hour slots, split by weekday/weekend.
_OBSERVATIONS = """stack(3,
    'timing', concat(if(weekday(ts) < 5, 'weekday-', 'weekend-'), hour(ts) div 4), 1 / 12,
    'volume', string(floor(log2(day_requests))), 0.75D / pow(day_requests, 2),
    'entitlement', coalesce(entitlement_id, ''), 0.001D) AS (aspect, value, chance)"""


def with_context(requests: DataFrame, peer_groups: DataFrame) -> DataFrame:
    """Add ``day_requests`` and ``peer_group``. Principals with no group default to their system's ``others`` group."""
    principal_key = ["target_system", "principal_id"]
    dated_requests = requests.withColumn("day", to_date("ts"))
    daily_counts = dated_requests.groupBy(*principal_key, "day").agg(
        count("*").alias("day_requests")
    )
    enriched = lookup_join(
        lookup_join(dated_requests, daily_counts, [*principal_key, "day"]),
        peer_groups,
        principal_key,
        "left",
    )
    return enriched.fillna({"peer_group": "others"}).drop("day")


def fit_baselines(
    history: DataFrame, standing_access: DataFrame, store: TableStore
) -> None:
    """Fit and save baselines from ``history``. Each ``standing_access`` row counts as one peer group request."""
    columns = ["target_system", "peer_group", "principal_id", "aspect", "value"]
    request_obs = history.selectExpr("*", _OBSERVATIONS).select(columns)
    access_obs = standing_access.selectExpr(
        "*", "'entitlement' AS aspect", "entitlement_id AS value"
    ).select(columns)
    observations = {
        "peer_habits": request_obs.union(access_obs),
        "principal_habits": request_obs,
    }
    tables = {
        name: observations[name].groupBy(*key, "value").count()
        for name, (key, _) in _BASELINE_LEVELS.items()
    }
    run_concurrently(
        store.spark,
        (partial(store.replace, name, counts) for name, counts in tables.items()),
    )
    store.commit()


def score_requests(requests: DataFrame, store: TableStore) -> DataFrame:
    """Add each aspect's surprisal in bits under the saved baselines, and their sum as ``score``."""
    observations = requests.selectExpr("*", _OBSERVATIONS)
    for name, (key, prior_weight) in _BASELINE_LEVELS.items():
        counts = store.read(name)
        totals = counts.groupBy(key).agg(F.sum("count").alias("total"))
        observations = lookup_join(
            lookup_join(observations, counts, [*key, "value"], "left"),
            totals,
            key,
            "left",
        )
        smoothed = f"(coalesce(count, 0) + {prior_weight} * chance) / (coalesce(total, 0) + {prior_weight})"
        observations = observations.withColumn("chance", expr(smoothed)).drop(
            "count", "total"
        )
    surprisals = observations.groupBy(requests.columns).agg(
        *(
            expr(
                f"max(-log2(chance)) FILTER (WHERE aspect = '{aspect}') AS {aspect}_surprise"
            )
            for aspect in ASPECTS
        )
    )
    return surprisals.withColumn(
        "score", expr(" + ".join(f"{aspect}_surprise" for aspect in ASPECTS))
    )
