"""Role mining on the database catalog."""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from grantloom.mining.role_model import propose_bundles
from grantloom.operators.frames import union_all
from grantloom.operators.itemsets import mine_closed_itemsets
from grantloom.operators.joins import lookup_join
from grantloom.operators.similarity import (
    group_identical_sets,
    find_one_match_per_set,
    find_similar_pairs,
)
from grantloom.roles.holdings import (
    read_holdings_partitioned_by_account,
    read_role_holdings,
)
from grantloom.session import run_concurrently
from grantloom.sources.tables import read_table
from grantloom.storage.scratch import materialize, new_scratch_path
from grantloom.storage.store import TableStore


def _read_role_sets(spark: SparkSession, folder: str) -> DataFrame:
    return read_holdings_partitioned_by_account(spark, folder).selectExpr(
        "username AS set_id", "granted_role AS element"
    )


def identical_access_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign accounts with identical role sets to the same profile, so they can be reviewed together."""
    # Add a null-element row per account so that accounts with no roles are included.
    accounts = read_table(spark, folder, "dba_users").selectExpr("username AS set_id")
    return group_identical_sets(
        union_all([_read_role_sets(spark, folder), accounts])
    ).selectExpr(
        "set_id AS username",
        "first AS profile_id",
        "copies AS profile_users",
        "size AS role_count",
    )


def nearest_access_peer(
    spark: SparkSession,
    folder: str,
    threshold: Fraction = Fraction(3, 4),
    exact: bool = False,
) -> DataFrame:
    """Find one peer with a similar role set for each account. The default search may miss a few matches.

    ``similarity`` is the Jaccard similarity of the two role sets and is at least ``threshold``. With ``exact``,
    every account that has a peer is returned, at a cost that can grow superlinearly with the number of accounts.
    """
    return find_one_match_per_set(
        materialize(_read_role_sets(spark, folder)), threshold, exact=exact
    ).selectExpr(
        "set_id AS username",
        "size AS role_count",
        "other_id AS peer_username",
        "similarity",
    )


def similar_roles(
    spark: SparkSession,
    folder: str,
    threshold: Fraction = Fraction(4, 5),
    min_holders: int = 5,
) -> DataFrame:
    """Find pairs of roles in ``dba_roles`` with nearly the same holders, as candidates for merging.

    ``similarity`` is the Jaccard similarity of the two roles' holder sets. The search is exact.
    """
    holdings = read_role_holdings(spark, folder).selectExpr(
        "granted_role AS set_id", "username AS element"
    )
    holder_sets = lookup_join(
        holdings,
        read_table(spark, folder, "dba_roles").toDF("set_id"),
        "set_id",
        "left_semi",
    )
    return find_similar_pairs(
        materialize(holder_sets), threshold, min_holders
    ).selectExpr(
        "set_id AS role_a",
        "other_id AS role_b",
        "shared AS shared_holders",
        "similarity",
    )


def role_bundles(
    spark: SparkSession,
    folder: str,
    min_share: Fraction = Fraction(1, 50),
    min_holders: int = 10,
) -> DataFrame:
    """Mine closed frequent itemsets of two or more roles, as candidates for business roles.

    A set is returned if at least ``min_holders`` and ``min_share`` of all accounts hold it, and no proper superset
    has the same holders.
    """
    total = read_table(spark, folder, "dba_users").count()
    itemsets = mine_closed_itemsets(
        materialize(_read_role_sets(spark, folder)),
        max(min_holders, math.ceil(total * min_share)),
    )
    return itemsets.filter("size(elements) >= 2").selectExpr(
        "array_join(elements, ',') AS bundle",
        "size(elements) AS role_count",
        "support AS holders",
        f"support / {total} AS support",
    )


def compact_role_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each holding with its proposed business role. Writes ``bundle_roles`` and ``user_bundles`` to ``output``.

    Assigning the bundles reproduces every user's current roles exactly, with far fewer assignments.
    """
    assignments = propose_bundles(read_holdings_partitioned_by_account(spark, folder))
    store = TableStore(spark, output or new_scratch_path(spark, "role-model"))
    tables = {
        "bundle_roles": ("bundle_id", "granted_role"),
        "user_bundles": ("username", "bundle_id"),
    }
    writes = (
        partial(store.replace, name, assignments.select(*columns).distinct())
        for name, columns in tables.items()
    )
    run_concurrently(spark, writes)
    store.commit()
    return assignments
