"""K-means clustering of users into peer groups, from distinct ``username`` and ``granted_role`` rows.

Each role is a dimension, so centroids are stored as a table of holder counts per role and cluster, and the assignment
and update steps are each a join and a sum. The sums are over integers, so identical users always share a cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from grantloom.operators.frames import constant_table
from grantloom.operators.joins import lookup_join
from grantloom.operators.similarity import group_identical_sets
from grantloom.storage.scratch import materialize_measuring
from grantloom.storage.store import TableStore


def train_peer_groups(
    holdings: DataFrame, store: TableStore, max_clusters: int, tolerance: float = 0.01
) -> None:
    """Fit and save up to ``max_clusters`` centroids, initialized from users with distinct role sets.

    Training stops when an iteration's relative decrease in total distance is within ``tolerance``.
    """
    role_sets = group_identical_sets(
        holdings.selectExpr("username AS set_id", "granted_role AS element")
    )
    seeds = (
        role_sets.filter("set_id = first")
        .orderBy(xxhash64("set_id"))
        .take(max_clusters)
    )
    seed_rows = [
        {"username": seed.set_id, "cluster_no": cluster_no}
        for cluster_no, seed in enumerate(seeds)
    ]
    assignments = constant_table(
        store.spark, "username string, cluster_no int", seed_rows
    )
    cluster_sizes = [1] * len(seeds)
    previous_cost = None
    cluster_counts_sql = ", ".join(
        f"count_if(cluster_no = {cluster_no})" for cluster_no in range(len(seeds))
    )
    sum_squares_sql = ", ".join(
        f"sum(pow(holders[{cluster_no}], 2))" for cluster_no in range(len(seeds))
    )
    while True:
        clustered_holdings = lookup_join(holdings, assignments, "username")
        centroids = clustered_holdings.groupBy("granted_role").agg(
            expr(f"array({cluster_counts_sql}) AS holders")
        )
        centroids, metrics = materialize_measuring(
            centroids, squares=f"array({sum_squares_sql})"
        )
        cluster_stats = list(zip(cluster_sizes, metrics["squares"], strict=True))
        nearest = _assign_nearest_centroid(holdings, centroids, cluster_stats)
        assignments, metrics = materialize_measuring(
            nearest, sizes=f"array({cluster_counts_sql})", cost="sum(distance)"
        )
        if (
            previous_cost is not None
            and metrics["cost"] >= (1 - tolerance) * previous_cost
        ):
            break
        cluster_sizes = metrics["sizes"]
        previous_cost = metrics["cost"]
    store.replace("centres", centroids)
    store.state["groups"] = cluster_stats
    store.commit()


def assign_peer_groups(holdings: DataFrame, store: TableStore) -> DataFrame:
    """Return the ``cluster_no`` of each user's nearest saved centroid, including users not seen in training."""
    return _assign_nearest_centroid(
        holdings, store.read("centres"), store.state["groups"]
    ).drop("distance")


def compute_centroid_distances(
    holdings: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute each user's squared Euclidean distance to their cluster centroid, over all roles.

    If p is the fraction of the cluster holding a role, the distance is the sum of p squared over the cluster's roles,
    plus 1 - 2p for each role the user holds. This avoids building dense vectors.
    """
    clustered_holdings = lookup_join(holdings, assignments, "username")
    cluster_sizes = assignments.groupBy("cluster_no").agg(count("*").alias("users"))
    holder_counts = clustered_holdings.groupBy("cluster_no", "granted_role").agg(
        count("*").alias("holders")
    )
    cluster_stats = (
        holder_counts.groupBy("cluster_no")
        .agg(expr("sum(pow(holders, 2)) AS squares"))
        .join(cluster_sizes, "cluster_no")
    )
    user_stats = (
        lookup_join(clustered_holdings, holder_counts, ["cluster_no", "granted_role"])
        .groupBy("username", "cluster_no")
        .agg(count("*").alias("role_count"), F.sum("holders").alias("overlap"))
    )
    distance_sql = "greatest(role_count - 2 * overlap / users + squares / pow(users, 2), 0) AS distance"
    return lookup_join(user_stats, cluster_stats, "cluster_no").selectExpr(
        "username", "role_count", "cluster_no", distance_sql
    )


def _assign_nearest_centroid(
    holdings: DataFrame, centroids: DataFrame, cluster_stats: list[tuple[int, float]]
) -> DataFrame:
    """Assign each user to the nearest centroid.

    ``cluster_stats`` holds each cluster's size and sum of squared holder counts.
    """
    distances = (
        f"struct(count(*) - 2 * coalesce(sum(holders[{cluster_no}]), 0) / {size} + {sum_squares / size**2}D AS distance, "
        f"{cluster_no} AS cluster_no)"
        for cluster_no, (size, sum_squares) in enumerate(cluster_stats)
        if size
    )
    by_user = lookup_join(holdings, centroids, "granted_role", "left").groupBy(
        "username"
    )
    nearest = by_user.agg(expr(f"array_min(array({', '.join(distances)})) AS nearest"))
    return nearest.selectExpr(
        "username", "nearest.cluster_no", "greatest(nearest.distance, 0) AS distance"
    )
