"""ML queries on the identity tables. Each saves a model to ``output`` or a new scratch folder, then scores with it."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, expr, to_date

from grantloom.functions.identifiers import mailbox
from grantloom.functions.vocabulary import normalize_account_type
from grantloom.history.periods import get_access_changes, get_grants_with_next_revoke
from grantloom.identity.owners import read_accounts_with_owners
from grantloom.learning import anomalies, linkage, peer_groups
from grantloom.learning.classifier import train_and_score
from grantloom.learning.models import log_metrics
from grantloom.operators.frames import constant_table, union_all
from grantloom.operators.joins import lookup_join
from grantloom.operators.ordered import first_per_key, with_row_numbers
from grantloom.provisioning.requests import deduplicate_requests
from grantloom.roles.holdings import (
    read_holdings_partitioned_by_account,
    read_role_holdings,
    role_holdings,
)
from grantloom.session import run_concurrently
from grantloom.sources.tables import read_table
from grantloom.storage.scratch import materialize, new_scratch_path
from grantloom.storage.store import TableStore

SERVICE_ACCOUNT_FEATURES = {
    "login_start": "regexp_extract(lower(username), '^([a-z]+)[_.-]', 1)",
    "login_end": "regexp_extract(lower(username), '[_.-]([a-z]+)[0-9]*$', 1)",
    "login_shape": r"regexp_replace(regexp_replace(username, r'\p{L}+', 'a'), '[0-9]+', '0')",
    "names_given": "concat(coalesce(trim(first_name), '') <> '', coalesce(trim(last_name), '') <> '')",
    "own_mailbox": "lower(trim(substring_index(email, '@', 1))) = lower(trim(username))",
    "email_domain": "lower(trim(substring_index(email, '@', -1)))",
    "has_alt_email": "trim(alt_email) <> ''",
    "has_alias": "trim(login_alias) <> ''",
    "has_logged_in": "last_login IS NOT NULL",
    "created_part_of_day": "hour(created_at) div 6",
    "department": "department",
    "status": "lower(trim(status))",
    "mfa": "lower(trim(mfa_enabled)) IN ('1', 't', 'true', 'yes')",
    "sso": "sso_enabled <> 0",
    "verified": "email_verified",
    "quota_size": "floor(log2(quota_gb))",
}

TEMPORARY_GRANT_FEATURES = {
    "principal": "principal_id",
    "principal_start": "regexp_extract(principal_id, '^([^_]+)_', 1)",
    "entitlement": "entitlement_id",
    "resource_type": "substring_index(entitlement_id, ':', 1)",
    "resource": "substring_index(entitlement_id, ':', 2)",
    "resource_end": "regexp_extract(entitlement_id, '[_ ]([^_ :]+):', 1)",
    "key": "substring_index(entitlement_id, ':', -1)",
    "hour": "hour(ts)",
    "weekday": "weekday(ts)",
}


def service_account_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each application account is a service account, training on those of known type.

    Mappings default unknown account types to human; the score shows where that is likely wrong. One in five
    labeled accounts is held out for evaluation.
    """
    is_service = normalize_account_type("account_type") != "human"
    labeled = read_table(spark, folder, "app_users").withColumn("label", is_service)
    split_sql = "CASE WHEN label IS NULL THEN 'unlabeled' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS split_name"
    output = output or new_scratch_path(spark, "model")
    return train_and_score(
        labeled.selectExpr("*", split_sql), "id", SERVICE_ACCOUNT_FEATURES, output
    )


def temporary_grant_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_from: date = date(2025, 3, 1),
) -> DataFrame:
    """Predict the probability that each database grant is revoked within a day, using only request features.

    Labels look one day ahead, so the day before ``test_from`` is excluded from training and testing to avoid leakage.

    High-scoring grants can be issued with an expiry.
    """
    requests = read_table(spark, folder, "access_requests").filter(
        "target_system = 'database'"
    )
    days_to_test = f"datediff(DATE '{test_from}', date(ts))"
    grants = get_grants_with_next_revoke(get_access_changes(requests)).selectExpr(
        "* EXCEPT (revoke)",
        "(revoke.ts <= ts + INTERVAL 24 HOURS) IS TRUE AS label",
        f"CASE WHEN {days_to_test} > 1 THEN 'train' WHEN {days_to_test} = 1 THEN 'gap' ELSE 'test' END AS split_name",
    )
    output = output or new_scratch_path(spark, "model")
    return train_and_score(
        materialize(grants), "request_id", TEMPORARY_GRANT_FEATURES, output
    )


def access_peer_clusters(
    spark: SparkSession, folder: str, output: str | None = None, max_clusters: int = 20
) -> DataFrame:
    """Cluster accounts into peer groups and return each account's cluster and squared distance to its centroid.

    Clustering uses only roles, so it also works when department data is missing or stale.
    """
    holdings = materialize(
        read_role_holdings(spark, folder).select("username", "granted_role")
    )
    if holdings.isEmpty():
        return constant_table(
            spark, "username string, role_count bigint, cluster_no int, distance double"
        )
    store = TableStore(spark, output or new_scratch_path(spark, "model"))
    peer_groups.train_peer_groups(holdings, store, max_clusters)
    return peer_groups.compute_centroid_distances(
        holdings, materialize(peer_groups.assign_peer_groups(holdings, store))
    )


def request_anomaly_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    score_from: date = date(2025, 3, 1),
) -> DataFrame:
    """Rank requests made on or after ``score_from`` by anomaly score, using earlier requests as the baseline.

    A database account's peer group is its owner's department, and roles held by its peers are treated as normal.
    """
    account_peer_groups = read_accounts_with_owners(spark, folder).selectExpr(
        "username",
        "'database' AS target_system",
        "username AS principal_id",
        "coalesce(concat('department-', department_id), 'others') AS peer_group",
    )
    valid_requests = read_table(spark, folder, "access_requests").filter(
        "target_system <> '' AND principal_id <> ''"
    )
    deduplicated = deduplicate_requests(
        valid_requests, "ts", "target_system", "principal_id", "entitlement_id"
    )
    requests = materialize(
        anomalies.with_context(deduplicated, account_peer_groups.drop("username"))
    )
    is_new = to_date("ts") >= score_from
    holdings = role_holdings(
        account_peer_groups, read_table(spark, folder, "dba_role_privs")
    )
    standing_access = holdings.selectExpr(
        "*", "concat('role:', granted_role, ':assigned') AS entitlement_id"
    )

    store = TableStore(spark, output or new_scratch_path(spark, "model"))
    anomalies.fit_baselines(requests.filter(~is_new), standing_access, store)
    scored = materialize(anomalies.score_requests(requests.filter(is_new), store))
    ranked, _ = with_row_numbers(scored, [desc("score"), "request_id"], "rank_no")
    request_cols = (
        "request_id",
        "ts",
        "target_system",
        "principal_id",
        "entitlement_id",
        "peer_group",
    )
    return ranked.select(
        "rank_no",
        *request_cols,
        *(f"{aspect}_surprise" for aspect in anomalies.ASPECTS),
        "score",
    )


def probabilistic_account_linking(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Find the most likely owner of each account that has no exact email or login match to an employee.

    Names, logins, emails and dates each contribute a learned match weight. People with the same name can cause false
    matches, so links are suggestions that need manual review.
    """
    employments = linkage.normalize_records(
        read_table(spark, folder, "employees").withColumns(
            {"login": mailbox("email"), "since": col("hire_date")}
        )
    )
    # Deduplicate rehires so that one person's records don't compete for the same match.
    with_person_key = employments.withColumn(
        "person", expr("coalesce(email, string(employee_id))")
    )
    employees = materialize(first_per_key(with_person_key, ["person"], ["employee_id"]))
    accounts = materialize(
        linkage.normalize_records(_read_account_profiles(spark, folder))
    )
    comparisons = materialize(linkage.compare_candidates(accounts, employees))
    store = TableStore(spark, output or new_scratch_path(spark, "model"))
    linkage.fit_match_weights(accounts, employees, comparisons, store)

    employee_handles = employments.selectExpr(
        "explode(array(email, login)) AS handle"
    ).distinct()
    handles = array("email", "login", "alt_email", "login_alias")
    account_handles = accounts.select("account_key", explode(handles).alias("handle"))
    exact_matches = lookup_join(
        account_handles, employee_handles, "handle", "left_semi"
    )
    links = linkage.select_best_matches(
        comparisons.join(exact_matches, "account_key", "left_anti"), store
    )
    return links.filter(col("match_probability") >= min_probability)


def _read_account_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the CMS, application and database accounts with their available identity attributes."""
    name_keys = ("first_name", "last_name")
    names = (
        read_table(spark, folder, "wp_usermeta")
        .filter(col("meta_key").isin(*name_keys))
        .groupBy(col("user_id").alias("id"))
        .agg(
            *(
                expr(
                    f"max_by(meta_value, umeta_id) FILTER (WHERE meta_key = '{key}') AS {key}"
                )
                for key in name_keys
            )
        )
    )
    cms_users = read_table(spark, folder, "wp_users").join(names, "id", "left")
    return union_all(
        [
            cms_users.selectExpr(
                "concat('cms:', id) AS account_key",
                *name_keys,
                "user_login AS login",
                "user_email AS email",
                "user_registered AS since",
            ),
            read_table(spark, folder, "app_users").selectExpr(
                "concat('app:', id) AS account_key",
                *name_keys,
                "username AS login",
                "email",
                "created_at AS since",
                "alt_email",
                "login_alias",
            ),
            read_table(spark, folder, "dba_users").selectExpr(
                "concat('database:', username) AS account_key",
                "username AS login",
                "created AS since",
            ),
        ]
    )
