"""Resolve the roles and privileges that accounts inherit through nested roles.

Only role-to-role edges are traversed, and only between directly granted roles and the roles a report needs. The much
larger set of account-to-role grants is joined to the result once. Reports that only count roles traverse a chain
cover and never materialize the transitive closure.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    expr,
    lead,
    regexp_extract,
    row_number,
    when,
)

from grantloom.operators.chains import build_chain_cover
from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join, repartition_by_keys
from grantloom.operators.walks import (
    find_reachable_chains,
    propagate_downstream,
    shortest_paths_between,
    shortest_paths_from,
)
from grantloom.roles.holdings import aggregate_grants_by_grantee, privilege_holdings
from grantloom.storage.scratch import materialize

_DUTY_ROLE = r"(?s)\A(.+)_(SUBMIT|APPROVE)\z"
# A theta sketch of 2^13 hashes is exact up to that many accounts, with a standard error of 1.1% above that.
_SKETCH_PRECISION = 13


def get_outgoing_edges(nodes: DataFrame, role_privs: DataFrame) -> DataFrame:
    """Return grantee-to-role edges for the grantees in the single-column DataFrame ``nodes``."""
    edges = role_privs.selectExpr("grantee AS source", "granted_role AS target")
    return lookup_join(edges, nodes.toDF("source"), "source", "left_semi")


class RoleGraph:
    """Directed graph of role grants to database accounts and other roles. Any name may be granted to any other."""

    def __init__(self, accounts: DataFrame, role_privs: DataFrame):
        self._accounts = accounts
        self._role_privs = role_privs

    @cached_property
    def _granted(self) -> DataFrame:
        """Distinct granted role names. Only these can be intermediate nodes on a path."""
        return materialize(self._role_privs.select("granted_role").distinct())

    @cached_property
    def _grants(self) -> DataFrame:
        """Deduplicated grants with each grantee's type flags and role count, computed in a single shuffle."""
        accounts = self._accounts.selectExpr("username", "true AS is_account")
        granted_roles = self._granted.selectExpr(
            "granted_role AS username", "true AS is_granted"
        )
        role_count = count("granted_role").over(Window.partitionBy("username"))
        grants = aggregate_grants_by_grantee(self._role_privs).withColumn(
            "role_count", role_count
        )
        return materialize(
            grants.join(accounts, "username", "left").join(
                granted_roles, "username", "left"
            )
        )

    @property
    def _direct(self) -> DataFrame:
        return self._grants.filter("is_account AND granted_role IS NOT NULL")

    @property
    def _held(self) -> DataFrame:
        return materialize(self._direct.selectExpr("granted_role AS source").distinct())

    @property
    def _nesting(self) -> DataFrame:
        return self._grants.filter("is_granted").selectExpr(
            "username AS source", "granted_role AS target"
        )

    def _rows_for_holders(self, role_df: DataFrame, weight: str = "1") -> int:
        """Return the row count of joining ``role_df`` to direct grants on ``granted_role``, weighted by ``weight``."""
        holder_counts = self._direct.groupBy("granted_role").agg(
            count("*").alias("holders")
        )
        return (
            lookup_join(role_df, holder_counts, "granted_role")
            .agg(expr(f"sum(holders * {weight})"))
            .first()[0]
            or 0
        )

    def _including(self, targets: DataFrame) -> DataFrame:
        """Pair each direct role with the ``targets`` it includes or equals, with ``depth`` measured from the account."""
        paths = shortest_paths_between(self._nesting, self._held, targets)
        return paths.selectExpr(
            "source AS granted_role", "target AS name", "depth + 1 AS depth"
        )

    def _chains(
        self, singleton_nodes: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the role-to-role edges and a chain cover that puts each of ``singleton_nodes`` in its own chain."""
        return self._nesting, build_chain_cover(
            self._granted, self._nesting, singleton_nodes
        )

    def effective_privileges(self, sys_privs: DataFrame) -> DataFrame:
        """Return each account's direct and inherited privileges with minimum depth, source count and ``can_grant``."""
        privilege_grants = privilege_holdings(sys_privs).withColumnRenamed(
            "grantee", "name"
        )
        granted_roles = self._granted.selectExpr("granted_role AS grantee")
        role_paths = self._including(
            materialize(
                granted_roles.join(sys_privs.select("grantee").distinct(), "grantee")
            )
        )
        inherited_sources = lookup_join(
            self._direct, role_paths, "granted_role"
        ).select("username", "name", "depth")
        direct_sources = self._accounts.selectExpr(
            "username", "username AS name", "0 AS depth"
        )
        privilege_counts = lookup_join(
            role_paths, sys_privs.groupBy(col("grantee").alias("name")).count(), "name"
        )
        estimated_rows = (
            self._rows_for_holders(privilege_counts, "count") + sys_privs.count()
        )
        sources = repartition_by_keys(
            inherited_sources.union(direct_sources), ["username"], estimated_rows
        )
        sources = sources.groupBy("username", "name").agg(F.min("depth").alias("depth"))
        return (
            repartition_by_keys(
                lookup_join(sources, privilege_grants, "name"),
                ["username"],
                estimated_rows,
            )
            .groupBy("username", "privilege")
            .agg(
                F.min("depth").alias("depth"),
                count("*").alias("source_count"),
                bool_or("is_admin").alias("can_grant"),
            )
        )

    def inherited_paths(self) -> DataFrame:
        """Return the depth and one shortest path for each role that an account holds only by inheritance."""
        direct_grants = self._direct.select("username", "granted_role")
        paths = shortest_paths_from(self._nesting, self._held, with_routes=True)
        routes = paths.filter("depth > 0").selectExpr(
            "source AS granted_role",
            "target AS inherited_role",
            "struct(depth + 1 AS depth, concat_ws(' > ', source, route) AS role_chain) AS chain",
        )
        inherited_roles = lookup_join(direct_grants, routes, "granted_role").filter(
            "inherited_role <> username"
        )
        direct_roles = direct_grants.selectExpr(
            "username", "granted_role AS inherited_role", "true AS is_direct"
        )
        all_roles = union_all(
            [
                inherited_roles.select("username", "inherited_role", "chain"),
                direct_roles,
            ]
        )
        shortest = (
            repartition_by_keys(
                all_roles,
                ["username"],
                self._rows_for_holders(paths.selectExpr("source AS granted_role")),
            )
            .groupBy("username", "inherited_role")
            .agg(
                F.min("chain").alias("chain"), count("is_direct").alias("direct_grants")
            )
        )
        return shortest.filter("direct_grants = 0").select(
            "username", "inherited_role", "chain.*"
        )

    def redundant_grants(self) -> DataFrame:
        """Return the direct roles that an account also inherits through other direct roles.

        Redundancy requires two roles, so only the roles of multi-role accounts are traversed. Each role is counted at
        its entry point on a chain, and a window computes a running total down the chain. Each window partition has at
        most two rows per role of the account.
        """
        grants = self._direct.filter("role_count > 1").select(
            "username", "granted_role", "is_admin"
        )
        edges, chain_cover = self._chains()
        reachable = find_reachable_chains(
            edges, grants.selectExpr("granted_role AS source").distinct(), chain_cover
        )

        entry_points = reachable.selectExpr(
            "source AS granted_role", "chain", "rest", "true AS enters"
        )
        positions = entry_points.union(
            chain_cover.selectExpr("node", "chain", "rest", "false")
        )
        events = repartition_by_keys(
            lookup_join(grants, positions, "granted_role"),
            ["username"],
            self._rows_for_holders(positions),
        )
        events = events.withColumn("source", expr("if(enters, granted_role, NULL)"))
        chain_window = Window.partitionBy("username", "chain").orderBy(
            desc("rest"), desc("enters"), "granted_role"
        )
        preceding = chain_window.rowsBetween(Window.unboundedPreceding, -1)
        cumulative = events.withColumns(
            {
                "first": F.min("source").over(preceding),
                "reaching": count("source").over(preceding),
            }
        )
        second_min_candidate = expr(
            "CASE WHEN source < first THEN first WHEN source > first THEN source END"
        )
        return (
            cumulative.withColumn("second", F.min(second_min_candidate).over(preceding))
            .filter("NOT enters AND reaching > 1")
            .selectExpr(
                "username",
                "granted_role",
                "if(first = granted_role, second, first) AS via_role",
                "reaching - 1 AS via_count",
                "is_admin AS has_admin",
            )
        )

    def duty_conflicts(self) -> DataFrame:
        """Return the accounts that hold both the submit and approve roles of a team, with the depth of each."""
        duty_roles = self._granted.select("granted_role").filter(
            col("granted_role").rlike(_DUTY_ROLE)
        )
        duties = self._including(duty_roles).select(
            "granted_role",
            regexp_extract("name", _DUTY_ROLE, 1).alias("duty_scope"),
            regexp_extract("name", _DUTY_ROLE, 2).alias("duty"),
            "depth",
        )
        conflicts = (
            lookup_join(self._direct, duties, "granted_role")
            .groupBy("username", "duty_scope")
            .agg(
                expr("min(depth) FILTER (WHERE duty = 'SUBMIT') AS submit_depth"),
                expr("min(depth) FILTER (WHERE duty = 'APPROVE') AS approve_depth"),
            )
            .dropna()
        )
        account_status = self._accounts.selectExpr(
            "username", "account_status = 'OPEN' AS account_open"
        )
        return lookup_join(conflicts, account_status, "username")

    def role_reach(self, roles: DataFrame) -> DataFrame:
        """Return the direct user count and approximate total user count, including inheritance, for each of ``roles``.

        Each role's users are aggregated into a theta sketch. Sketches are merged as they propagate through the
        hierarchy, so a role never has more than one.
        """
        sketch = expr(
            f"theta_sketch_agg(xxhash64(username), {_SKETCH_PRECISION}) AS value"
        )
        by_role = self._direct.groupBy(col("granted_role").alias("node"))
        direct_stats = materialize(
            by_role.agg(count("*").alias("direct_users"), sketch)
        )
        merged_sketches = propagate_downstream(
            self._nesting, direct_stats, f"theta_union_agg(value, {_SKETCH_PRECISION})"
        )
        user_counts = merged_sketches.join(
            direct_stats.drop("value"), "node", "left"
        ).selectExpr(
            "node AS role_name",
            "direct_users",
            "greatest(theta_sketch_estimate(value), direct_users) AS approx_users",
        )
        return roles.join(user_counts, "role_name", "left").fillna(0)

    def revocation_impact(self, sys_privs: DataFrame) -> DataFrame:
        """For each direct role grant, count the roles and privileges the account would lose if it alone were revoked.

        On each chain, only the direct role with the highest entry point causes a loss, equal to its distance from the
        next-highest entry point. A privilege is treated as a chain of length one. The top two sources per chain are
        therefore enough to compute the impact of all of an account's roles in one pass.
        """
        privilege_grants = privilege_holdings(sys_privs).selectExpr(
            "grantee AS name", "privilege"
        )
        # If the account is itself granted to others, a path may cycle back through it and reuse the revoked grant.
        start_expr = "struct(granted_role AS source, if(is_granted, username, NULL) AS avoid) AS start"
        direct_grants = self._direct.selectExpr("username", start_expr)
        edges, chain_cover = self._chains(
            self._granted.toDF("username").join(self._accounts, "username", "left_semi")
        )
        starts = (
            direct_grants.select("start.*").filter("NOT source <=> avoid").distinct()
        )
        reachable = find_reachable_chains(edges, starts, chain_cover).selectExpr(
            "struct(source, avoid) AS start", "chain", "rest"
        )

        by_chain = lookup_join(
            privilege_grants, chain_cover.withColumnRenamed("node", "name"), "name"
        ).groupBy("chain", "privilege")
        privileges = lookup_join(
            reachable, by_chain.agg(F.min("rest").alias("needed")), "chain"
        ).filter("rest >= needed")
        privileges = privileges.selectExpr(
            "start", "false AS is_role", "privilege AS held", "1L AS rest"
        ).distinct()
        entitlements = privileges.union(
            reachable.selectExpr("start", "true", "chain", "rest")
        )
        access_sources = [
            lookup_join(direct_grants, entitlements, "start", "left").withColumn(
                "granted_role", col("start.source")
            ),
            privilege_grants.selectExpr(
                "name AS username",
                "false AS is_role",
                "privilege AS held",
                "1L AS rest",
            ),
        ]
        estimated_rows = self._rows_for_holders(
            entitlements.selectExpr(
                "start.source AS granted_role", "is_role", "held"
            ).distinct()
        )
        rank_window = Window.partitionBy("username", "is_role", "held").orderBy(
            desc("rest")
        )
        gap_to_next = col("rest") - lead("rest", default=0).over(rank_window)
        return (
            repartition_by_keys(
                union_all(access_sources),
                ["username"],
                estimated_rows + sys_privs.count(),
            )
            .withColumn("lost", when(row_number().over(rank_window) == 1, gap_to_next))
            .filter("granted_role IS NOT NULL")
            .groupBy("username", "granted_role")
            .agg(
                expr("sum(lost) FILTER (WHERE is_role) AS roles_lost"),
                expr("sum(lost) FILTER (WHERE NOT is_role) AS privileges_lost"),
            )
            .fillna(0)
        )
