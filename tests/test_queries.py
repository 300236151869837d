"""Compare each deterministic built-in query with its DuckDB reference SQL on sample tables with edge cases."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from grantloom.functions import duckdb_sql as functions_sql
from grantloom.functions import queries as functions
from grantloom.history import duckdb_sql as history_sql
from grantloom.history import queries as history
from grantloom.identity import duckdb_sql as identity_sql
from grantloom.identity import queries as identity
from grantloom.mapping import duckdb_sql as mapping_sql
from grantloom.mapping import queries as mapping
from grantloom.mining import duckdb_sql as mining_sql
from grantloom.mining import queries as mining
from grantloom.provisioning import duckdb_sql as provisioning_sql
from grantloom.provisioning import queries as provisioning
from grantloom.reviews import campaigns, hygiene, peers
from grantloom.reviews import duckdb_sql as reviews_sql
from grantloom.roles import duckdb_sql as roles_sql
from grantloom.roles import queries as roles
from grantloom.sources import duckdb_sql as sources_sql
from grantloom.sources import queries as sources
from grantloom.sync import duckdb_sql as sync_sql
from grantloom.sync import queries as sync
from tests.support import assert_matches_sql, physical_plan

EXPECTED = {
    functions.normalize_names: functions_sql.NORMALIZE_NAMES,
    functions.decode_memberships: functions_sql.DECODE_MEMBERSHIPS,
    functions.encode_memberships: functions_sql.ENCODE_MEMBERSHIPS,
    functions.coerce_text: functions_sql.COERCE_TEXT,
    functions.coerce_flag: functions_sql.COERCE_FLAG,
    functions.sql_functions: functions_sql.SQL_FUNCTIONS,
    history.grant_store_merge: history_sql.GRANT_STORE_MERGE,
    history.grant_history: history_sql.GRANT_HISTORY,
    history.daily_access_growth: history_sql.DAILY_ACCESS_GROWTH,
    history.grants_by_review_week: history_sql.GRANTS_BY_REVIEW_WEEK,
    history.overlapping_duty_periods: history_sql.OVERLAPPING_DUTY_PERIODS,
    identity.fuzzy_account_owners: identity_sql.FUZZY_ACCOUNT_OWNERS,
    identity.management_chain: identity_sql.MANAGEMENT_CHAIN,
    identity.org_access_rollup: identity_sql.ORG_ACCESS_ROLLUP,
    identity.identity_clusters: identity_sql.IDENTITY_CLUSTERS,
    mapping.scan_query_groups: mapping_sql.SCAN_QUERY_GROUPS,
    mapping.user_emails_logins: mapping_sql.USER_EMAILS_LOGINS,
    mapping.user_status_account_type: mapping_sql.USER_STATUS_ACCOUNT_TYPE,
    mapping.catalog_resources: mapping_sql.CATALOG_RESOURCES,
    mapping.static_entitlements: mapping_sql.STATIC_ENTITLEMENTS,
    mapping.dynamic_entitlements: mapping_sql.DYNAMIC_ENTITLEMENTS,
    mapping.grants_by_scope: mapping_sql.GRANTS_BY_SCOPE,
    mapping.grants_by_pattern: mapping_sql.GRANTS_BY_PATTERN,
    mapping.grants_by_seniority: mapping_sql.GRANTS_BY_SENIORITY,
    mapping.grants_by_role_family: mapping_sql.GRANTS_BY_ROLE_FAMILY,
    mapping.grants_every_resource: mapping_sql.GRANTS_EVERY_RESOURCE,
    mapping.grants_union: mapping_sql.GRANTS_UNION,
    mapping.cms_role_holders: mapping_sql.CMS_ROLE_HOLDERS,
    mapping.derive_columns: mapping_sql.DERIVE_COLUMNS,
    mining.identical_access_profiles: mining_sql.IDENTICAL_ACCESS_PROFILES,
    mining.role_bundles: mining_sql.ROLE_BUNDLES,
    mining.similar_roles: mining_sql.SIMILAR_ROLES,
    provisioning.provision_app_access: provisioning_sql.PROVISION_APP_ACCESS,
    provisioning.provision_catalog_access: provisioning_sql.PROVISION_CATALOG_ACCESS,
    provisioning.provision_cms_roles: provisioning_sql.PROVISION_CMS_ROLES,
    provisioning.provision_database_grants: provisioning_sql.PROVISION_DATABASE_GRANTS,
    provisioning.provision_database_outcomes: provisioning_sql.PROVISION_DATABASE_OUTCOMES,
    provisioning.provision_without_transaction: provisioning_sql.PROVISION_WITHOUT_TRANSACTION,
    provisioning.provision_then_sync_diff: provisioning_sql.PROVISION_THEN_SYNC_DIFF,
    provisioning.route_requests: provisioning_sql.ROUTE_REQUESTS,
    provisioning.bind_request_vars: provisioning_sql.BIND_REQUEST_VARS,
    provisioning.statement_table: provisioning_sql.STATEMENT_TABLE,
    provisioning.offboarding_requests: provisioning_sql.OFFBOARDING_REQUESTS,
    provisioning.reconcile_access_plan: provisioning_sql.RECONCILE_ACCESS_PLAN,
    hygiene.hidden_roles: reviews_sql.HIDDEN_ROLES,
    hygiene.dangling_references: reviews_sql.DANGLING_REFERENCES,
    campaigns.access_review_worklist: reviews_sql.ACCESS_REVIEW_WORKLIST,
    campaigns.entitlement_holder_counts: reviews_sql.ENTITLEMENT_HOLDER_COUNTS,
    hygiene.orphan_accounts: reviews_sql.ORPHAN_ACCOUNTS,
    campaigns.dormant_admins: reviews_sql.DORMANT_ADMINS,
    campaigns.access_rollup: reviews_sql.ACCESS_ROLLUP,
    campaigns.top_privileged_accounts: reviews_sql.TOP_PRIVILEGED_ACCOUNTS,
    peers.peer_outlier_grants: reviews_sql.PEER_OUTLIER_GRANTS,
    peers.job_baseline_gaps: reviews_sql.JOB_BASELINE_GAPS,
    roles.role_closure: roles_sql.ROLE_CLOSURE,
    roles.effective_privileges: roles_sql.EFFECTIVE_PRIVILEGES,
    roles.redundant_role_grants: roles_sql.REDUNDANT_ROLE_GRANTS,
    roles.role_cycles: roles_sql.ROLE_CYCLES,
    roles.duty_conflicts: roles_sql.DUTY_CONFLICTS,
    roles.revocation_impact: roles_sql.REVOCATION_IMPACT,
    sources.scan_parameterized: sources_sql.SCAN_PARAMETERIZED,
    sources.source_sort: sources_sql.SOURCE_SORT,
    sources.page_offset: sources_sql.PAGE_OFFSET,
    sources.page_seek: sources_sql.PAGE_SEEK,
    sources.page_keyset: sources_sql.PAGE_KEYSET,
    sources.page_bounds: sources_sql.PAGE_BOUNDS,
    sync.sync_cms_snapshot: sync_sql.SYNC_CMS_SNAPSHOT,
    sync.sync_database_snapshot: sync_sql.SYNC_DATABASE_SNAPSHOT,
    sync.sync_app_snapshot: sync_sql.SYNC_APP_SNAPSHOT,
    sync.sync_hr_directory: sync_sql.SYNC_HR_DIRECTORY,
    sync.sync_all_systems: sync_sql.SYNC_ALL_SYSTEMS,
    sync.sync_resume_after_stop: sync_sql.SYNC_RESUME_AFTER_STOP,
    sync.sync_incremental_cursor: sync_sql.SYNC_INCREMENTAL_CURSOR,
    sync.unresolved_grants: sync_sql.UNRESOLVED_GRANTS,
    sync.sync_custom_mapping: sync_sql.SYNC_CUSTOM_MAPPING,
    sync.person_access_inventory: sync_sql.PERSON_ACCESS_INVENTORY,
    sync.sync_bucketed_diff: provisioning_sql.CATALOG_GRANT_CHANGES,
    sync.sync_history_store: provisioning_sql.GRANT_RUNS_OVER_SYNCS,
}


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, since one query underutilizes the machine on such small tables."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query):
        result_df = query(spark, tables)
        return result_df.toArrow(), physical_plan(result_df)

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(results, duck, query):
    actual, plan = results[query].result()
    assert_matches_sql(actual, duck, EXPECTED[query])
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]
