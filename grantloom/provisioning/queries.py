"""Provisioning queries for the bundled systems. Jobs write to ``output``, which defaults to a new scratch folder."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from grantloom.functions.identifiers import ENTITLEMENT_PARTS
from grantloom.functions.memberships import filter_capability_rows
from grantloom.mapping.connector import Connector
from grantloom.operators.frames import union_all
from grantloom.plans.loader import bundled_mapping
from grantloom.plans.rules import Action, Operation, Provisioning, Rule, Step
from grantloom.provisioning.confirmation import confirm_requests
from grantloom.provisioning.generated_ids import insertions_table
from grantloom.provisioning.jobs import OUTCOMES_TABLE, provision, run_cycle
from grantloom.provisioning.planning import (
    plan_to_requests,
    plan_offboarding,
    plan_reconciliation,
)
from grantloom.provisioning.requests import deduplicate_requests
from grantloom.provisioning.routing import (
    bind_variables,
    prepare_requests,
    route,
    rule_actions,
)
from grantloom.provisioning.statements import list_bound_values, list_statements
from grantloom.provisioning.writeback import write_back
from grantloom.roles.holdings import direct_holdings
from grantloom.sources.client_reads import extract_table
from grantloom.sources.dbapi import SqlTarget
from grantloom.sources.sql import TableSource
from grantloom.sources.tables import (
    SCHEMAS,
    SYSTEM_TABLES,
    folder_source,
    read_table,
    read_tables,
)
from grantloom.storage.scratch import (
    materialize,
    new_scratch_path,
    get_scratch_root,
    write_table,
)
from grantloom.storage.store import TableStore, save_table
from grantloom.sync.full import sync
from grantloom.sync.snapshot import diff_grants

_ROUTED_COLUMNS = (
    "target_system",
    "action",
    "principal_type",
    "principal_id",
    "entitlement_id",
)

_ACCESS_ROW = {"table": "user_access", "key": {"user_id": "user", "scope_path": "path"}}
# A user granted access to an unowned catalog entry becomes its owner until that access is revoked.
ACCESS_WITH_OWNERSHIP = Provisioning(
    vars={
        "digits": "principal.ID",
        "user": "try_cast(principal.ID AS bigint)",
        "path": "resource.ID",
        "level": "entitlement.ID",
        "nobody": "bigint(NULL)",
    },
    allow={"digits": "[0-9]+"},
    table="app_catalog",
    key={"entry_path": "path"},
    grant=Action(
        steps=(
            Step(op=Operation.INSERT, **_ACCESS_ROW, values={"access_level": "level"}),
            Step(
                op=Operation.UPDATE,
                where_null=("owner_id",),
                values={"owner_id": "user"},
            ),
        )
    ),
    revoke=Action(
        steps=(
            Step(
                op=Operation.UPDATE,
                key={"entry_path": "path", "owner_id": "user"},
                values={"owner_id": "nobody"},
            ),
            Step(op=Operation.DELETE, **_ACCESS_ROW),
        )
    ),
)


def read_system_requests(spark: SparkSession, folder: str, *systems: str) -> DataFrame:
    """Read the access requests that target any of ``systems``."""
    return read_table(spark, folder, "access_requests").filter(
        col("target_system").isin(*systems)
    )


def read_stored_database_holdings(store: TableStore) -> DataFrame:
    """Return one row per grantee and role or privilege in a provisioned database catalog."""
    holdings = direct_holdings(
        store.read("dba_role_privs"), store.read("dba_sys_privs")
    )
    admin_option = "if(is_admin, 'YES', 'NO') AS admin_option"
    return holdings.selectExpr(
        "resource_type", "resource_id", "username AS grantee", admin_option
    )


def _load_rules(*systems: str) -> list[Rule]:
    return [rule for system in systems for rule in bundled_mapping(system).rules()]


def _provision(
    spark: SparkSession,
    folder: str,
    output: str | None,
    system: str,
    rules: list[Rule] | None = None,
) -> TableStore:
    rules = rules or _load_rules(system)
    tables = read_tables(
        spark, folder, *{name for ra in rule_actions(rules) for name in ra.tables()}
    )
    output = output or new_scratch_path(spark, "provisioned")
    return provision(
        read_system_requests(spark, folder, system),
        tables,
        rules,
        output,
        bundled_mapping(system).targets,
    )


def route_requests(
    spark: SparkSession, folder: str, rules: list[Rule] | None = None
) -> DataFrame:
    """Return each request's matching rule or rejection reason. ``rules`` defaults to all bundled systems' rules.

    Nothing is executed, so this serves as a dry run for rule changes.
    """
    requests = deduplicate_requests(
        read_table(spark, folder, "access_requests"), *_ROUTED_COLUMNS
    )
    routed = route(requests, _load_rules(*SYSTEM_TABLES) if rules is None else rules)
    return routed.select("request_id", *ENTITLEMENT_PARTS, "rule_name", "reason")


def bind_request_vars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bind values of each CMS and application request, before validation.

    The result has one row per statement and placeholder, which is useful for debugging rules.
    """
    rules = _load_rules("cms", "app")
    requests = deduplicate_requests(
        read_system_requests(spark, folder, "cms", "app"), *_ROUTED_COLUMNS
    )
    return list_bound_values(bind_variables(route(requests, rules), rules), rules)


def statement_table(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: list[Rule] | None = None,
) -> DataFrame:
    """Generate the GRANT and REVOKE statements for database requests, for review before execution.

    Rejected requests are saved to the ``refused`` table with a reason. Revoking the admin option takes two
    statements: a REVOKE, then a plain GRANT.
    """
    rules = _load_rules("database") if rules is None else rules
    requests = read_system_requests(spark, folder, "database")
    prepared = materialize(prepare_requests(deduplicate_requests(requests), rules))
    rejected = prepared.filter("reason IS NOT NULL").select(*requests.columns, "reason")
    save_table(rejected, output or new_scratch_path(spark, "statements"), "refused")
    return list_statements(prepared, rules)


def provision_app_access(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the application's requests and return the resulting access table.

    A grant inserts a ``basic`` row even if the user already has one. A revoke deletes the user's only row regardless
    of its level, and is rejected if it would delete multiple rows.
    """
    return _provision(spark, folder, output, "app").read("user_access")


def provision_catalog_access(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply catalog requests and return the access table. Each request adds or removes one level in one scope."""
    return _provision(spark, folder, output, "catalog").read("user_access")


def provision_across_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply catalog requests atomically to access rows and owners, and return counts per path and user.

    A grant inserts an access row and sets the entry's owner if it has none; a revoke clears the user's ownership and
    deletes the row. If a step matches multiple rows, the request is rolled back in both tables. Each pair has its
    final ``access_rows`` and ``owned_rows`` counts, and its ``applied`` and ``rolled_back`` request counts.
    """
    store = _provision(spark, folder, output, "catalog", ownership_rules())
    return count_stored_access_and_owners(
        store,
        deduplicate_requests(
            read_system_requests(spark, folder, "catalog"), *_ROUTED_COLUMNS
        ),
    )


def ownership_rules() -> list[Rule]:
    """Build one rule per catalog entry type that updates access rows and owners together."""
    entry_types = ("app", "group", "folder")
    return [
        Rule(system="catalog", resource_type=t, provisioning=ACCESS_WITH_OWNERSHIP)
        for t in entry_types
    ]


def count_stored_access_and_owners(store: TableStore, requests: DataFrame) -> DataFrame:
    """Compute the ``provision_across_tables`` counts from a store with the deduplicated ``requests`` applied."""
    requests = route(requests, ownership_rules())
    valid = (
        store.read(OUTCOMES_TABLE)
        .filter("reason IS DISTINCT FROM 'invalid'")
        .select("request_id", "status")
    )
    facts = (
        store.read("user_access").selectExpr("scope_path", "user_id", "'access_rows'"),
        store.read("app_catalog").selectExpr("entry_path", "owner_id", "'owned_rows'"),
        requests.join(valid, "request_id").selectExpr(
            "resource_id",
            "try_cast(principal_id AS bigint)",
            "if(status = 'applied', 'applied', 'rolled_back')",
        ),
    )
    counts = (
        expr(f"count_if(fact = '{f}') AS {f}")
        for f in ("access_rows", "owned_rows", "applied", "rolled_back")
    )
    pairs = union_all(df.toDF("path", "user_id", "fact") for df in facts).dropna()
    return pairs.groupBy("path", "user_id").agg(*counts)


def provision_cms_roles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply CMS requests and return the capability rows, each with its original ID or the request that inserted it.

    A grant replaces the user's row with one containing only the granted role, and a revoke deletes it. Users with
    multiple capability rows cannot be changed, because a step may affect at most one row.
    """
    store = _provision(spark, folder, output, "cms")
    insertions = store.read(insertions_table("wp_usermeta"))
    rows = filter_capability_rows(store.read("wp_usermeta")).join(
        insertions, "umeta_id", "left"
    )
    return rows.selectExpr(
        "user_id",
        "meta_value",
        "if(request_id IS NULL, umeta_id, NULL) old_umeta_id",
        "request_id",
    )


def provision_database_grants(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply database requests and return the resulting role and privilege grants.

    Revoking the admin option preserves plain membership, and is rejected if the grantee has no such grant. A plain
    grant never removes the admin option. Names with characters that are unsafe in a GRANT statement are rejected.
    """
    return read_stored_database_holdings(_provision(spark, folder, output, "database"))


def provision_database_outcomes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply database requests and return the audit trail: each request's status and access state before and after.

    The state is ``none``, ``member`` or ``admin``, or null for an invalid request.
    """
    outcomes = _provision(spark, folder, output, "database").read(OUTCOMES_TABLE)
    return outcomes.select(
        "request_id", "status", "reason", "state_before", "state_after"
    )


def provision_without_transaction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply CMS requests with transactions disabled and return their outcomes, including partial failures.

    A delete that matches multiple rows fails its request but is not rolled back, leaving the user with no role. Such
    requests have status ``partial`` and need manual review.
    """
    rules = []
    for rule in _load_rules("cms"):
        actions = {
            name: replace(action, transaction=False)
            for name, action in rule.provisioning.actions().items()
        }
        rules.append(replace(rule, provisioning=replace(rule.provisioning, **actions)))
    outcomes = _provision(spark, folder, output, "cms", rules).read(OUTCOMES_TABLE)
    return outcomes.select("request_id", "status", "steps_run", "rows_affected")


def provision_then_sync_diff(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the database grants added or removed between the syncs before and after provisioning.

    This shows the net effect of the requests on the synced view. Requests that cancel out, or that refer to unlisted
    accounts or roles, produce no rows.
    """
    cycle = run_cycle(
        bundled_mapping("database"),
        folder_source(spark, folder, *SYSTEM_TABLES["database"]),
        read_table(spark, folder, "access_requests"),
        output or new_scratch_path(spark, "cycle"),
        provisioning=True,
    )
    return diff_grants(cycle.before, cycle.after).select(
        *ENTITLEMENT_PARTS, "principal_id", "change"
    )


def provision_site_and_confirm(
    requests: DataFrame, target: SqlTarget, output: str | None = None
) -> DataFrame:
    """Execute role requests against the CMS database, resync it, and report whether each request took effect.

    A grant to a nonexistent account runs without error, and only the sync reveals that it gave no access. Such a
    request is reported as ``unconfirmed``.
    """
    spark = requests.sparkSession
    app = bundled_mapping("cms")
    outcomes = write_back(requests, app.rules(), target)
    keys = {"wp_users": "id", "wp_usermeta": "umeta_id"}
    tables = {
        name: extract_table(spark, target, name, SCHEMAS[name], key)
        for name, key in keys.items()
    }
    snapshot = sync(
        [Connector(app, TableSource(spark, tables))],
        output or new_scratch_path(spark, "snapshot"),
    )
    normalized_id_sql = "string(try_cast(principal_id AS bigint))"
    confirmed = confirm_requests(
        requests, app.rules(), outcomes, snapshot, "'user'", normalized_id_sql
    )
    return confirmed.join(outcomes, "request_id").selectExpr(
        "request_id",
        "if(outcome <> 'invalid', bigint(principal_id), NULL) AS user_id",
        "if(outcome <> 'invalid', resource_id, NULL) AS role_id",
        "outcome",
        "rows_affected",
    )


def offboarding_requests(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    id_folder: str | None = None,
) -> DataFrame:
    """Generate and save provisioning requests that revoke the direct database access of departed users.

    A user has departed when every application account with their login is disabled or deleted. ``output`` is a new
    folder of plain Parquet files, so it can be placed in a stream's input directory. Request IDs are unique across
    runs that share an ``id_folder``, which defaults to a folder under the session's scratch root.
    """
    tables = read_tables(
        spark, folder, "app_users", "dba_users", "dba_role_privs", "dba_sys_privs"
    )
    holdings = direct_holdings(tables["dba_role_privs"], tables["dba_sys_privs"])
    plan = plan_offboarding(tables["app_users"], tables["dba_users"], holdings)
    now = datetime.now(UTC).replace(tzinfo=None)
    requests = plan_to_requests(
        plan, "database", now, id_folder or f"{get_scratch_root(spark)}/request-ids"
    )
    return write_table(requests, output or new_scratch_path(spark, "requests")).select(
        plan.columns
    )


def reconcile_access_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grants and revokes needed to reconcile application access with user status.

    Enabled users should have basic access. All other users, including deleted ones, should have none.
    """
    return plan_reconciliation(
        read_table(spark, folder, "app_users"), read_table(spark, folder, "user_access")
    )
