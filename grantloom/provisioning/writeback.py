"""Run provisioning statements against the source database from Spark executors."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from grantloom.operators.frames import case_when
from grantloom.plans.rules import MappingError, Rule
from grantloom.provisioning.execution import (
    OUTCOME_SCHEMA,
    ActionScript,
    ensure_ledger,
    execute_requests,
)
from grantloom.provisioning.requests import REQUEST_ORDER, deduplicate_requests
from grantloom.provisioning.routing import (
    RuleAction,
    prepare_requests,
    materialize_requests,
    refusals,
    rule_actions,
    variables_column,
)
from grantloom.provisioning.statements import statement_texts
from grantloom.sources.dbapi import SqlTarget
from grantloom.storage.scratch import materialize


def write_back(
    requests: DataFrame,
    rules: Sequence[Rule],
    target: SqlTarget,
    order: Sequence[str] = REQUEST_ORDER,
) -> DataFrame:
    """Eagerly execute the requests on ``target`` and return one outcome per request.

    Spark routes and validates the requests, renders their statements, and partitions them by key into at most
    ``target.max_connections`` tasks. Requests with the same key share a connection to preserve their order; they are
    streamed rather than held in memory together. Requests already in the ledger are skipped.
    An auto-committing statement, such as GRANT, is sent again if its task fails just as it commits.
    Requests that hit a missing table are returned as ``unsettled`` and left out of the ledger, so they can be retried.
    """
    cases = list(rule_actions(rules))
    if missing_statements := [
        f"{case.name} of {case.rule.name}"
        for case in cases
        if not case.action.statements
    ]:
        raise MappingError(f"no statements for the {', '.join(missing_statements)}")
    scripts = [
        ActionScript(
            variables_column(case.rule_no),
            [
                [name.lower() for name in statement.bind]
                for statement in case.action.statements
            ],
            case.action.transaction,
        )
        for case in cases
    ]
    prepared = materialize_requests(
        prepare_requests(deduplicate_requests(requests), rules), rules, order
    )
    partitioned = (
        prepared.where("reason IS NULL")
        .withColumn("lane", case_when((case.applies(), _lane(case)) for case in cases))
        .repartition(target.max_connections, "lane")
        .sortWithinPartitions(*order)
        .select(
            "request_id",
            "lane",
            case_when(
                (case.applies(), script_no) for script_no, case in enumerate(cases)
            ).alias("script_no"),
            statement_texts(rules).alias("statements"),
            *sorted(
                {script.variables_column for script in scripts} & set(prepared.columns)
            ),
        )
    )
    ensure_ledger(target)
    outcomes = partitioned.mapInArrow(
        partial(execute_requests, target, scripts), from_arrow_schema(OUTCOME_SCHEMA)
    )
    return materialize(outcomes).unionByName(refusals(prepared))


def _lane(case: RuleAction) -> Column:
    """Hash the rule's key (default: ``principal_id``) to co-locate requests that may touch the same row."""
    key = case.rule.provisioning.key
    if not key:
        return xxhash64("principal_id")
    return xxhash64(
        *(case.variable(key[column]).cast("string") for column in sorted(key))
    )
