"""A request queue and ledger shared by multiple systems. Processing continues when some tables are unavailable."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from grantloom.operators.frames import union_all
from grantloom.plans.rules import MappingError, Rule, Target
from grantloom.plans.spec import App
from grantloom.provisioning.jobs import OUTCOMES_TABLE, apply_to_store
from grantloom.provisioning.requests import filter_new_requests
from grantloom.provisioning.routing import rule_actions
from grantloom.provisioning.tables import ApplyResult
from grantloom.session import run_concurrently
from grantloom.storage.scratch import materialize_measuring
from grantloom.storage.store import TableStore

# Tables for failed attempts (with their ``run`` and ``error``) and for requests pending retry.
FAILED_ATTEMPTS = "failed_attempts"
UNSETTLED = "unsettled"


def provision_queue(
    requests: DataFrame,
    apps: Sequence[App],
    tables: Mapping[str, DataFrame],
    folder: str,
    buckets: int | None = None,
) -> TableStore:
    """Apply requests for ``apps`` to copies of their ``tables``, recording a new run in the ledger in ``folder``.

    The run first tries to open each table that a rule modifies. Valid requests for an unavailable table are logged in
    ``FAILED_ATTEMPTS`` and get no outcome; all others are recorded with their ``target_system`` and ``settled_run``.
    The next run retries pending requests whether or not they are redelivered, and a recovered table resumes from its
    stored state. Each run commits atomically.
    """
    store = TableStore(requests.sparkSession, folder, buckets=buckets)
    queued = (
        union_all([requests, store.read(UNSETTLED)]) if UNSETTLED in store else requests
    )
    batch, metrics = materialize_measuring(
        filter_new_requests(queued, store, OUTCOMES_TABLE), requests="count(*)"
    )
    run_no = store.state["runs"] = store.state.get("runs", 0) + 1

    def record_result(result: ApplyResult) -> None:
        request_metadata = batch.select(
            "request_id", "target_system", lit(run_no).alias("settled_run")
        )
        writes = (
            partial(
                store.append,
                OUTCOMES_TABLE,
                request_metadata.join(result.outcomes, "request_id"),
            ),
            partial(
                store.append,
                FAILED_ATTEMPTS,
                result.failures.withColumn("run", lit(run_no)),
            ),
            partial(
                store.replace,
                UNSETTLED,
                batch.join(result.failures, "request_id", "left_semi"),
            ),
        )
        run_concurrently(store.spark, writes)

    if metrics["requests"] or OUTCOMES_TABLE not in store:
        rules = [rule for app in apps for rule in app.rules()]
        missing = _find_missing_tables(store, tables, rules)
        apply_to_store(
            store,
            batch,
            tables,
            rules,
            _all_targets(apps),
            missing=missing,
            record=record_result,
        )
    store.commit()
    return store


def read_request_ledger(store: TableStore) -> DataFrame:
    """Return every request the queue has received, with its outcome (if any) and failed attempt count."""
    pending = store.read(UNSETTLED).selectExpr(
        "request_id", "target_system", "'unsettled' AS status"
    )
    attempts = (
        store.read(FAILED_ATTEMPTS)
        .groupBy("request_id")
        .agg(expr("int(count(*)) AS failed_attempts"))
    )
    return (
        union_all([store.read(OUTCOMES_TABLE), pending])
        .join(attempts, "request_id", "left")
        .fillna(0, "failed_attempts")
    )


def _all_targets(apps: Sequence[App]) -> dict[str, Target]:
    targets = {name: target for app in apps for name, target in app.targets.items()}
    if conflicts := sorted(
        {
            name
            for app in apps
            for name, target in app.targets.items()
            if target != targets[name]
        }
    ):
        raise MappingError(
            f"the mappings describe these tables differently: {conflicts}"
        )
    return targets


def _find_missing_tables(
    store: TableStore, tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> dict[str, str]:
    """Return the full error message for each table whose source or stored copy cannot be opened."""
    errors = {}
    for name in sorted({name for ra in rule_actions(rules) for name in ra.tables()}):
        try:
            tables[name].inputFiles()
            if name in store:
                store.read(name)
        except (KeyError, OSError, PySparkException) as error:
            errors[name] = (
                f"cannot open the table {name}: {type(error).__name__}: {error}"
            )
    return errors
