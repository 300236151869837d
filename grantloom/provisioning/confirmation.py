"""Reconcile executed requests against a later sync to confirm that they took effect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct

from grantloom.functions.identifiers import ENTITLEMENT_PARTS, GRANT_PARTS
from grantloom.operators.frames import case_when, union_all
from grantloom.operators.joins import lookup_join
from grantloom.plans.rules import Rule
from grantloom.provisioning.requests import REQUEST_ORDER, deduplicate_requests
from grantloom.provisioning.routing import prepare_requests, rule_actions
from grantloom.storage.scratch import materialize
from grantloom.sync.snapshot import Snapshot


def confirm_requests(
    requests: DataFrame,
    rules: Sequence[Rule],
    outcomes: DataFrame,
    snapshot: Snapshot,
    principal_type: str = "principal_type",
    principal_id: str = "principal_id",
) -> DataFrame:
    """Return each request with the grant that it targets and an ``outcome``.

    The outcome is the reason the request was not applied; ``superseded`` if a later request was applied to the same
    row; or otherwise ``confirmed`` or ``unconfirmed``, depending on whether the snapshot reflects the grant or revoke.
    ``principal_type`` and ``principal_id`` are SQL expressions over a request that identify its principal in the sync.
    """
    target_row_key = case_when(
        (
            case.applies(),
            array(
                lit(provisioning.table),
                *(
                    case.variable(v).cast("string")
                    for _, v in sorted(provisioning.key.items())
                ),
            ),
        )
        for case in rule_actions(rules)
        if (provisioning := case.rule.provisioning).key
    )
    prepared = prepare_requests(deduplicate_requests(requests), rules).select(
        "request_id",
        struct(*REQUEST_ORDER).alias("place"),
        coalesce(target_row_key, array("principal_id", "entitlement_id")).alias(
            "row_key"
        ),
        col("target_system").alias("app_name"),
        "action",
        *ENTITLEMENT_PARTS,
        expr(principal_type).alias("principal_type"),
        expr(principal_id).alias("principal_id"),
    )
    with_outcomes = materialize(
        prepared.join(
            outcomes.select("request_id", col("reason").alias("outcome")), "request_id"
        )
    )
    applied = with_outcomes.filter("outcome IS NULL")
    latest = applied.groupBy("app_name", "row_key").agg(F.max("place").alias("latest"))
    grants = snapshot.read("grants").select("app_name", *GRANT_PARTS, "grant_id")
    joined = lookup_join(
        lookup_join(applied, latest, ["app_name", "row_key"]),
        grants,
        grants.columns[:-1],
        "left",
    )
    outcome_expr = """CASE WHEN place < latest THEN 'superseded'
                      WHEN (grant_id IS NOT NULL) = (action = 'grant') THEN 'confirmed' ELSE 'unconfirmed' END"""
    results = union_all(
        [
            with_outcomes.filter("outcome IS NOT NULL"),
            joined.withColumn("outcome", expr(outcome_expr)),
        ]
    )
    return results.select("request_id", "app_name", "action", *GRANT_PARTS, "outcome")
