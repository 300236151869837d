"""Full sync: load all data from the given systems into a snapshot that replaces their previous one."""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from grantloom.mapping.connector import Connector
from grantloom.plans.rules import MappingError
from grantloom.session import run_concurrently
from grantloom.storage.buckets import BucketSpec
from grantloom.storage.store import TableStore
from grantloom.sync.snapshot import TABLE_KEYS, TABLE_SCHEMAS, TRACKING_PREFIX, Snapshot

# Units are staged under this prefix, hidden from snapshot readers, until all of them are complete.
_STAGING_PREFIX = "units/"


class InvalidSourceRowsError(RuntimeError):
    """Raised when a strict sync finds a source row that the mapping would quarantine."""


class Unit(NamedTuple):
    """A sync's unit of work: one table for one app or, for large tables, for one of its resource types."""

    table: str
    app_name: str
    type_id: str | None = None

    @property
    def name(self) -> str:
        """The unit's table name in the store."""
        return "/".join(filter(None, self))

    @property
    def needs_resources(self) -> bool:
        """Whether the unit is built from the staged resources of its type."""
        return self.table in ("entitlements", "grants")

    @property
    def resources(self) -> "Unit":
        """The ``resources`` unit for the same app and resource type."""
        return self._replace(table="resources")


class SyncRun:
    """A sync of ``connectors`` into ``folder`` that checkpoints after each unit of work.

    The constructor validates every mapping against its source's schema and writes nothing. With ``resume``, it reuses
    the staged units of an interrupted run that had the same mapping, parameters and source.
    """

    def __init__(
        self,
        connectors: Sequence[Connector],
        folder: str,
        *,
        resume: bool = False,
        strict: bool = False,
        buckets: int | None = None,
    ):
        self._connectors = {
            connector.app.app_name: connector for connector in connectors
        }
        if not connectors or len(self._connectors) < len(connectors):
            raise MappingError(
                "a sync needs at least one mapping, and each must have its own app_name"
            )
        self._spark = connectors[0].spark
        self._strict, self._buckets = strict, buckets
        self._store = TableStore(self._spark, folder)
        self._units = sorted(
            self._list_units(), key=lambda unit: (unit.needs_resources, unit.table)
        )
        self._check_mappings()
        self._keep_or_forget_progress(resume)

    def pending(self) -> list[Unit]:
        """Return the units that are not staged yet, in dependency order."""
        return [
            unit
            for unit in self._units
            if _STAGING_PREFIX + unit.name not in self._store
        ]

    def advance(self, max_units: int | None = None) -> None:
        """Stage the next ``max_units`` units, or all if None. Readers still see the previous snapshot."""
        if self._strict:
            self._refuse_bad_rows()
        units_by_type = defaultdict(list)
        for unit in self.pending()[:max_units]:
            units_by_type[unit.app_name, unit.type_id].append(unit)
        run_concurrently(
            self._spark,
            (partial(self._save_type, units) for units in units_by_type.values()),
        )

    def finish(self) -> Snapshot:
        """Stage the remaining units, then atomically replace these apps' data in the snapshot."""
        self.advance()
        for app_name in self._connectors:
            drop_app(self._store, app_name)
        for unit in self._units:
            self._store.rename(_STAGING_PREFIX + unit.name, unit.name)
        self._store.commit()
        return Snapshot(self._spark, self._store.folder, self._store.version)

    def _list_units(self) -> list[Unit]:
        units = []
        for app_name, connector in self._connectors.items():
            units += [Unit("resource_types", app_name), Unit("quarantine", app_name)]
            for type_id in connector.app.resource_types:
                units += [
                    Unit(table, app_name, type_id)
                    for table in ("resources", "entitlements", "grants")
                ]
        return units

    def _check_mappings(self) -> None:
        """Build every unit's DataFrame on empty input, failing if an expression does not match its source schema."""
        empty_connectors = {
            app_name: connector.without_rows()
            for app_name, connector in self._connectors.items()
        }
        unit_dfs: dict[Unit, DataFrame] = {}
        for needs_resources in (False, True):
            units = [
                unit for unit in self._units if unit.needs_resources == needs_resources
            ]
            jobs = [
                partial(
                    _build_unit_df,
                    empty_connectors[unit.app_name],
                    unit,
                    unit_dfs.get(unit.resources),
                )
                for unit in units
            ]
            unit_dfs.update(
                zip(units, run_concurrently(self._spark, jobs), strict=True)
            )

    def _save_type(self, units: list[Unit]) -> None:
        """Stage one type's resources, then its entitlements and grants, independently of other types."""
        for needs_resources in (False, True):
            run_concurrently(
                self._spark,
                (
                    partial(self._save, u)
                    for u in units
                    if u.needs_resources == needs_resources
                ),
            )

    def _save(self, unit: Unit) -> None:
        resources = (
            self._store.read(_STAGING_PREFIX + unit.resources.name)
            if unit.needs_resources
            else None
        )
        df = _build_unit_df(self._connectors[unit.app_name], unit, resources)
        bucket_spec = (
            BucketSpec(TABLE_KEYS[unit.table], self._buckets)
            if self._buckets and unit.type_id
            else None
        )
        self._store.replace(
            _STAGING_PREFIX + unit.name,
            df.select(lit(unit.app_name).alias("app_name"), "*"),
            bucket_spec,
        )
        self._store.commit()

    def _refuse_bad_rows(self) -> None:
        for app_name, connector in self._connectors.items():
            if invalid_row := connector.quarantine().first():
                raise InvalidSourceRowsError(
                    f"{app_name}: the row with {invalid_row.key_name} {invalid_row.row_key} is bad: {invalid_row.reason}"
                )

    def _keep_or_forget_progress(self, resume: bool) -> None:
        fingerprints = self._store.state.setdefault("mapping_fingerprints", {})
        for app_name, connector in self._connectors.items():
            inputs = (connector.app, connector.parameters, connector.source.identity)
            fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
            if not resume or fingerprints.get(app_name) != fingerprint:
                for name in _list_app_tables(self._store, _STAGING_PREFIX, app_name):
                    self._store.forget(name)
            fingerprints[app_name] = fingerprint


def sync(
    connectors: Sequence[Connector],
    folder: str,
    *,
    resume: bool = False,
    strict: bool = False,
    buckets: int | None = None,
) -> Snapshot:
    """Sync the connectors' systems into the snapshot in ``folder``, leaving other apps unchanged.

    Source rows that a mapping rejects go to the ``quarantine`` table or, with ``strict``, fail the sync. With
    ``buckets``, each type's tables are bucketed and sorted by ``TABLE_KEYS``. This adds a shuffle on write but avoids
    shuffling whenever two such snapshots are compared.
    """
    return SyncRun(
        connectors, folder, resume=resume, strict=strict, buckets=buckets
    ).finish()


def drop_app(store: TableStore, app_name: str) -> None:
    """Drop an app's data and its re-sync change-tracking tables from the snapshot's next version."""
    for name in (
        *_list_app_tables(store, "", app_name),
        *store.names(f"{TRACKING_PREFIX}{app_name}/"),
    ):
        store.forget(name)


def _list_app_tables(store: TableStore, prefix: str, app_name: str) -> list[str]:
    table_names = (
        name for table in TABLE_SCHEMAS for name in store.names(f"{prefix}{table}/")
    )
    return [
        name
        for name in table_names
        if Unit(*name.removeprefix(prefix).split("/")).app_name == app_name
    ]


def _build_unit_df(
    connector: Connector, unit: Unit, resources: DataFrame | None
) -> DataFrame:
    match unit.table:
        case "resource_types":
            return connector.resource_types()
        case "quarantine":
            return connector.quarantine()
        case "resources":
            return connector.resources(unit.type_id)
        case "entitlements":
            return connector.entitlements(unit.type_id, resources)
        case _:
            return connector.grants(unit.type_id, resources)
