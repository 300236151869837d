"""Write insert-only requests to a database in JDBC batches, exactly once.

These requests are independent, so they need no ordering. Spark's JDBC sink writes them to a staging table, where task
retries may create duplicates. The database then inserts each distinct request not yet in its ledger into the target
tables and the ledger, in one transaction per slice. The ledger is shared with ``write_back``.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from grantloom.operators.frames import case_when, union_all
from grantloom.plans.rules import MappingError, Operation, Rule
from grantloom.provisioning.execution import ledger_definition
from grantloom.provisioning.requests import deduplicate_requests
from grantloom.provisioning.routing import (
    RuleAction,
    prepare_requests,
    materialize_requests,
    refusals,
    rule_actions,
)
from grantloom.sources.dbapi import SqlTarget
from grantloom.sources.jdbc import Database, JdbcSource
from grantloom.sources.sql import SqlIdentifier

BATCH_ROWS = 10_000
REQUESTS_PER_TRANSACTION = 100_000
# Maximum comparable string length per database. Spark's default string type is shorter or does not support equality.
_MAX_TEXT_LENGTH = {"oracle": 4_000, "derby": 32_672}


def is_insert_only(case: RuleAction) -> bool:
    """Return whether an action consists only of unconditional inserts."""
    steps = case.action.steps
    return bool(steps) and all(
        s.op == Operation.INSERT and not (s.if_absent or s.must_match) for s in steps
    )


def bulk_insert_requests(
    requests: DataFrame,
    rules: Sequence[Rule],
    database: Database,
    ledger: str = SqlTarget.ledger,
) -> DataFrame:
    """Eagerly execute the requests' steps on ``database`` and return one outcome per request.

    Raises before any write if a valid request's action is not insert-only. If the database rejects a row, its slice is
    rolled back and the job fails; a rerun resumes with the requests not yet in the ledger.
    """
    source = JdbcSource(requests.sparkSession, database)
    ledger = SqlIdentifier(ledger).text
    cases = list(rule_actions(rules))
    prepared = materialize_requests(
        prepare_requests(deduplicate_requests(requests), rules), rules, ()
    )
    accepted = prepared.filter("reason IS NULL")
    request_counts = dict(
        accepted.groupBy(case_when((case.applies(), i) for i, case in enumerate(cases)))
        .count()
        .collect()
    )
    if order_dependent := [
        f"{cases[i].name} of {cases[i].rule.name}"
        for i in request_counts
        if not is_insert_only(cases[i])
    ]:
        raise MappingError(
            f"only write_back can keep the order of the {', '.join(sorted(order_dependent))}"
        )
    if not source.has_table(ledger):
        source.transact([ledger_definition(ledger, database.kind)])
    insert = partial(_stage_and_insert, source, ledger)
    return union_all(
        [
            *(
                insert(cases[i], accepted, size)
                for i, size in sorted(request_counts.items())
            ),
            refusals(prepared),
        ]
    )


def _stage_and_insert(
    source: JdbcSource, ledger: str, case: RuleAction, accepted: DataFrame, size: int
) -> DataFrame:
    staging_table = f"grantloom_{uuid.uuid4().hex[:16]}"
    num_slices = math.ceil(size / REQUESTS_PER_TRANSACTION)
    var_names = dict.fromkeys(
        name
        for step in case.placed_steps()
        for name in (step.key | step.values).values()
    )
    # Spark quotes column names, so match the case that the database uses for unquoted identifiers.
    normalize_case = str.lower if source.kind == "postgresql" else str.upper
    columns = {name: normalize_case(f"value_{i}") for i, name in enumerate(var_names)}
    staged = accepted.filter(case.applies()).select(
        col("request_id").alias(normalize_case("request_id")),
        pmod(F.hash("request_id"), lit(num_slices)).alias(normalize_case("slice_no")),
        *(case.variable(name).alias(column) for name, column in columns.items()),
    )
    string_cols = [name for name, data_type in staged.dtypes if data_type == "string"]
    options = {"batchsize": str(BATCH_ROWS)}
    if string_cols and source.kind == "oracle":
        options["createTableColumnTypes"] = ", ".join(
            f"{name} VARCHAR({_MAX_TEXT_LENGTH['oracle']})" for name in string_cols
        )
    elif source.kind == "derby":
        cast_template = f"CAST({{}} AS VARCHAR({_MAX_TEXT_LENGTH['derby']}))"
        columns = {
            name: cast_template.format(column) if column in string_cols else column
            for name, column in columns.items()
        }
    try:
        source.append(staged, staging_table, **options)
        source.transact(
            [f"CREATE INDEX {staging_table}_by ON {staging_table} (slice_no)"]
        )
        for slice_no in range(num_slices):
            source.transact(
                _build_slice_statements(case, columns, staging_table, ledger, slice_no)
            )
        ledger_query = f"SELECT * FROM {ledger} WHERE request_id IN (SELECT request_id FROM {staging_table})"
        outcomes = source.query(
            ledger_query, split_on="request_id" if num_slices > 1 else None
        )
    finally:
        if source.has_table(staging_table):
            source.transact([f"DROP TABLE {staging_table}"])
    outcome_schema = refusals(accepted).schema
    return outcomes.select(
        [
            col(field.name).cast(field.dataType).alias(field.name)
            for field in outcome_schema
        ]
    )


def _build_slice_statements(
    case: RuleAction,
    columns: dict[str, str],
    staging_table: str,
    ledger: str,
    slice_no: int,
) -> Iterator[str]:
    """Yield the SQL statements for one slice. Requests are claimed first so that another run cannot insert them too."""
    not_in_ledger = f"NOT EXISTS (SELECT 1 FROM {ledger} done WHERE done.request_id = staged.request_id)"
    from_clause = f"FROM {staging_table} staged WHERE slice_no = {slice_no}"
    num_steps = len(case.action.steps)
    yield f"""INSERT INTO {ledger} (request_id, status, steps_run, rows_affected)
        SELECT DISTINCT request_id, 'claimed', {num_steps}, {num_steps} {from_clause} AND {not_in_ledger}"""
    is_claimed = f"EXISTS (SELECT 1 FROM {ledger} own WHERE own.request_id = staged.request_id AND own.status = 'claimed')"
    for step in case.placed_steps():
        column_exprs = {
            SqlIdentifier(column).text: columns[name]
            for column, name in (step.key | step.values).items()
        }
        select_list = ", ".join(
            f"{expr} AS filled_{i}" for i, expr in enumerate(column_exprs.values())
        )
        dedup_query = (
            f"SELECT DISTINCT request_id, {select_list} {from_clause} AND {is_claimed}"
        )
        aliases = ", ".join(f"filled_{i}" for i in range(len(column_exprs)))
        yield f"INSERT INTO {SqlIdentifier(step.table).text} ({', '.join(column_exprs)}) SELECT {aliases} FROM ({dedup_query}) new_rows"
    yield f"""UPDATE {ledger} SET status = 'applied'
        WHERE status = 'claimed' AND request_id IN (SELECT request_id {from_clause})"""
