"""Proposing business roles that reproduce all direct holdings with fewer assignments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_xor, count, desc, expr

from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.operators.similarity import ELEMENT_HASHES
from grantloom.storage.scratch import materialize


def propose_bundles(holdings: DataFrame, bundles_per_user: int = 2) -> DataFrame:
    """Assign a ``bundle_id`` to each (``username``, ``granted_role``) so that a bundle's users hold all its roles.

    Sorts each user's roles by descending frequency and greedily picks the prefix that saves the most assignments,
    given how many users share it. This repeats on the remaining roles, which typically yields one bundle for the
    job and one for the team. Any roles left over are assigned individually.
    """
    holdings = holdings.select("username", "granted_role")
    holder_counts = holdings.groupBy("granted_role").agg(count("*").alias("holders"))
    remaining = lookup_join(holdings, holder_counts, "granted_role")
    bundled_dfs = []
    for _ in range(bundles_per_user):
        assignments = materialize(_assign_best_prefix_bundle(remaining))
        bundled_dfs.append(assignments.filter("bundle_id IS NOT NULL"))
        remaining = assignments.filter("bundle_id IS NULL").drop("bundle_id")
    single_role_bundles = remaining.selectExpr(
        "*", "concat('role:', granted_role) AS bundle_id"
    )
    return union_all([*bundled_dfs, single_role_bundles]).select(
        "username", "granted_role", "bundle_id"
    )


def _assign_best_prefix_bundle(holdings: DataFrame) -> DataFrame:
    """Set ``bundle_id`` from the prefix hash for holdings in each user's best prefix, and to null for the rest."""
    user_window = Window.partitionBy("username").orderBy(
        desc("holders"), "granted_role"
    )
    prefix_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    high, low = (
        bit_xor(expr(hash_sql.format("granted_role"))).over(prefix_window)
        for hash_sql in ELEMENT_HASHES
    )
    # Hashes do not compress, so they are computed after the shuffle.
    by_user = holdings.repartition("username")
    prefixes = materialize(
        by_user.withColumns(
            {"length": count("*").over(prefix_window), "high": high, "low": low}
        )
    )
    multi_role_prefixes = prefixes.filter("length > 1")
    # A bundle replaces `length` assignments per user with one; its `length` definition rows are amortized over users.
    prefix_savings = (
        multi_role_prefixes.groupBy("length", "high", "low")
        .agg(expr("length - 1 - length / count(*) AS saving"))
        .filter("saving > 0")
    )
    best_prefixes = (
        lookup_join(multi_role_prefixes, prefix_savings, ["length", "high", "low"])
        .groupBy("username")
        .agg(expr("max(struct(saving, length, high, low)) AS best"))
    )
    id_expr = "if(length <= best.length, format_string('bundle:%016x%016x', best.high, best.low), NULL) AS bundle_id"
    return lookup_join(prefixes, best_prefixes, "username", "left").selectExpr(
        *holdings.columns, id_expr
    )
