"""Reports on nested database roles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from grantloom.operators.graphs import cycle_members, shortest_paths
from grantloom.operators.joins import lookup_join
from grantloom.roles.inheritance import RoleGraph, get_outgoing_edges
from grantloom.sources.tables import read_table
from grantloom.storage.scratch import materialize


def _load_role_graph(spark: SparkSession, folder: str) -> RoleGraph:
    return RoleGraph(
        read_table(spark, folder, "dba_users"),
        read_table(spark, folder, "dba_role_privs"),
    )


def role_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transitive closure of each role in ``dba_roles``, with the shortest path length as ``depth``.

    Cycles are traversed, but a role is never paired with itself.
    """
    roles = read_table(spark, folder, "dba_roles")
    role_privs = read_table(spark, folder, "dba_role_privs")
    all_roles = materialize(roles.union(role_privs.select("granted_role")).distinct())
    paths = shortest_paths(get_outgoing_edges(all_roles, role_privs))
    return lookup_join(
        paths.selectExpr("source AS role_name", "target AS included_role", "depth"),
        roles,
        "role_name",
    )


def role_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roles in ``dba_roles`` that form cycles, each with its component's minimum role name and size.

    Roles in a cycle all grant the same access, which is rarely intended.
    """
    roles = read_table(spark, folder, "dba_roles")
    edges = get_outgoing_edges(roles, read_table(spark, folder, "dba_role_privs"))
    members = cycle_members(
        lookup_join(edges, roles.toDF("target"), "target", "left_semi")
    )
    components = members.groupBy("component").agg(
        F.min("node").alias("cycle_id"), count("*").alias("cycle_size")
    )
    return lookup_join(members, components, "component").selectExpr(
        "node AS role_name", "cycle_id", "cycle_size"
    )


def effective_privileges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's effective privileges, whether granted directly or through nested roles.

    ``depth`` is 0 for a direct grant. ``can_grant`` is true if any source has the privilege with the admin option.
    """
    return _load_role_graph(spark, folder).effective_privileges(
        read_table(spark, folder, "dba_sys_privs")
    )


def inherited_role_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return a shortest grant path for each role that an account holds only by inheritance.

    The path starts at the direct role that would have to be revoked and ends at the inherited role.
    """
    return _load_role_graph(spark, folder).inherited_paths()


def redundant_role_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct role grants that are redundant because the account also inherits the role.

    ``has_admin`` warns that revoking would lose the admin option. Two roles that include each other are both reported.
    """
    return _load_role_graph(spark, folder).redundant_grants()


def duty_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that can both submit and approve for the same team, directly or through nested roles.

    Holding both the ``TEAM_SUBMIT`` and ``TEAM_APPROVE`` roles violates segregation of duties.
    """
    return _load_role_graph(spark, folder).duty_conflicts()


def revocation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """For each direct role grant, count the effective roles and privileges the account would lose on revocation.

    Both counts are 0 if the account still inherits the role, since revoking that grant alone has no effect.
    """
    return _load_role_graph(spark, folder).revocation_impact(
        read_table(spark, folder, "dba_sys_privs")
    )


def approx_role_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each role's blast radius: the number of accounts that hold it directly or by inheritance."""
    return _load_role_graph(spark, folder).role_reach(
        read_table(spark, folder, "dba_roles")
    )
