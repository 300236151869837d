"""Provisioning jobs that persist the updated tables and a ledger of outcomes in one atomic commit."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grantloom.mapping.connector import Connector
from grantloom.plans.rules import Rule, Target
from grantloom.plans.spec import App
from grantloom.provisioning.changes import TableChange
from grantloom.provisioning.generated_ids import with_generated_ids
from grantloom.provisioning.requests import REQUEST_ORDER, filter_new_requests
from grantloom.provisioning.tables import ApplyResult, apply_requests
from grantloom.session import run_concurrently
from grantloom.sources.sql import TableSource
from grantloom.storage.store import TableStore
from grantloom.sync.full import sync
from grantloom.sync.snapshot import Snapshot

OUTCOMES_TABLE = "outcomes"


def provision(
    requests: DataFrame,
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    folder: str,
    targets: Mapping[str, Target] | None = None,
    buckets: int | None = None,
) -> TableStore:
    """Apply requests that have no recorded outcome in ``folder``, and save the updated tables and outcomes there.

    The first run starts from ``tables`` without modifying them; later runs resume from the saved state. Tables and
    outcomes are committed atomically, so an interrupted or repeated run never applies a request twice.
    """
    store = TableStore(requests.sparkSession, folder, buckets=buckets)
    apply_to_store(
        store,
        filter_new_requests(requests, store, OUTCOMES_TABLE),
        tables,
        rules,
        targets,
    )
    store.commit()
    return store


def apply_to_store(
    store: TableStore,
    requests: DataFrame,
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    targets: Mapping[str, Target] | None = None,
    order_by: Sequence[str] = REQUEST_ORDER,
    missing: Mapping[str, str] | None = None,
    record: Callable[[ApplyResult], None] | None = None,
) -> None:
    """Write the effects and outcomes of new requests to ``store``, leaving the commit to the caller.

    For a table already in the store, only buckets containing a requested key are read and only changed buckets are
    written. ``missing`` is passed to ``apply_requests``, and ``record`` overrides how outcomes are saved.
    """

    def read_rows_for_keys(name: str, keys: DataFrame) -> DataFrame:
        return store.read_keys(name, keys) if name in store else tables[name]

    result = apply_requests(
        requests, tables, rules, targets, order_by, read_rows_for_keys, missing
    )

    def write_table(name: str, change: TableChange) -> None:
        if id_col := (targets or {}).get(name, Target()).generated_id:
            change = with_generated_ids(store, name, tables[name], change, id_col)
        if name in store:
            store.upsert(
                name, change.added.drop("_request_id"), change.key, change.removed
            )
        else:
            store.replace_by_key(
                name,
                change.applied_to(tables[name]),
                change.lookup_key,
                tables[name].count(),
            )

    table_writes = [
        partial(write_table, name, change) for name, change in result.changes.items()
    ]
    write_outcomes = (
        partial(record, result)
        if record
        else partial(store.append, OUTCOMES_TABLE, result.outcomes)
    )
    run_concurrently(store.spark, [*table_writes, write_outcomes])


def provisioned_source(source: TableSource, store: TableStore) -> TableSource:
    """Return a copy of ``source`` that uses the provisioned tables in ``store`` where they exist."""
    tables = {
        name: store.read(name) if name in store else df
        for name, df in source.tables.items()
    }
    return TableSource(
        source.spark,
        tables,
        identity=f"{source.identity} {store.folder} {store.version}",
    )


@dataclass(frozen=True)
class CycleResult:
    """The saved outputs of a provisioning cycle. Fields for skipped stages are ``None``."""

    before: Snapshot | None
    provisioned: TableStore | None
    after: Snapshot | None


def run_cycle(
    app: App,
    source: TableSource,
    requests: DataFrame,
    folder: str,
    *,
    provisioning: bool = False,
    skip_full_sync: bool = False,
    buckets: int | None = None,
) -> CycleResult:
    """Sync a system and, if ``provisioning`` is enabled, apply its requests and sync the resulting tables.

    Later cycles in the same folder resume from the previous cycle's tables. ``buckets`` is passed to the syncs.
    """
    spark = source.spark
    rules = app.rules()
    tables_folder = f"{folder}/provisioned"

    def take_snapshot(label: str, store: TableStore) -> Snapshot | None:
        if skip_full_sync:
            return None
        return sync(
            [Connector(app, provisioned_source(source, store))],
            f"{folder}/{label}",
            buckets=buckets,
        )

    take_initial_snapshot = partial(
        take_snapshot, "before", TableStore(spark, tables_folder)
    )
    if not provisioning:
        return CycleResult(take_initial_snapshot(), None, None)
    # Provisioning never modifies existing files, so the initial snapshot can be taken concurrently.
    app_requests = requests.filter(col("target_system") == app.app_name)
    run_provisioning = partial(
        provision, app_requests, source.tables, rules, tables_folder, app.targets
    )
    before, provisioned = run_concurrently(
        spark, [take_initial_snapshot, run_provisioning]
    )
    return CycleResult(before, provisioned, take_snapshot("after", provisioned))
