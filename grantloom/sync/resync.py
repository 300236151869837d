"""Apply source inserts, updates and deletes to a snapshot, mapping only the changed rows.

Each query result is compared with its saved digest tree, so a query that joins tables also detects rows that depend on
a changed row. Lineage records (*origins*) are stored alongside the snapshot: every object that each source row
produced, before deduplication. The lineage of changed rows is replaced and only the affected objects are recomputed,
so an object is kept as long as any source row produces it. Added, removed and renamed resources are rematched against
the saved rows of their type's queries.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from grantloom.functions.identifiers import GRANT_PARTS
from grantloom.mapping.connector import (
    Connector,
    exclude_quarantined,
    query_cache_key,
    get_quarantined_rows,
    with_derived_columns,
)
from grantloom.mapping.entitlements import map_entitlements
from grantloom.mapping.grants import map_grants
from grantloom.mapping.resources import CANDIDATE_ORDER, resource_candidates
from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.operators.ordered import first_per_key
from grantloom.plans.spec import EntitlementQuery, GrantQuery, Query
from grantloom.session import run_concurrently
from grantloom.storage.scratch import materialize, materialize_measuring
from grantloom.storage.store import TableStore
from grantloom.sync.digest_tree import update_tree
from grantloom.sync.full import InvalidSourceRowsError, Unit, drop_app
from grantloom.sync.snapshot import TRACKING_PREFIX, Snapshot

# The index of a row's source query, and the hash of the row's key in that query's result.
_LINEAGE_COLUMNS = ["_reading", "_leaf"]


class ResyncResult(NamedTuple):
    """The snapshots before and after a re-sync, and the number of new or changed source rows mapped."""

    before: Snapshot
    after: Snapshot
    mapped_rows: int


class _Change(NamedTuple):
    """The changed lineage keys in one query result, and their current rows with derived columns."""

    origins: DataFrame
    rows: DataFrame
    size: int


def resync(
    connector: Connector,
    folder: str,
    *,
    strict: bool = False,
    buckets: int | None = None,
) -> ResyncResult:
    """Atomically update the connector's app in the snapshot in ``folder`` to match the result of a full sync.

    A query's rows are identified by its ``key``, falling back to ``split_on``. Every row is mapped on the first re-sync,
    after a full sync, and after a change to the mapping, its parameters or the source schemas. If the sources are
    unchanged, no rows are mapped and no version is written. With ``strict``, any quarantined row fails the re-sync.
    Expressions are assumed to depend only on their row and resource; put time-dependent logic in the queries.
    """
    return _ResyncRun(
        connector, TableStore(connector.spark, folder, buckets=buckets)
    ).finish(strict)


class _ResyncRun:
    def __init__(self, connector: Connector, store: TableStore):
        self._connector = connector
        self._app = connector.app
        self._store = store
        self._spark = connector.spark
        queries = [
            query
            for type_spec in self._app.resource_types.values()
            for query in type_spec.queries()
        ]
        self._queries = {query_cache_key(query): query for query in queries}
        self._numbers = {
            cache_key: query_index
            for query_index, cache_key in enumerate(self._queries)
        }
        self._matched = {
            query_cache_key(query)
            for query in queries
            if isinstance(query, EntitlementQuery | GrantQuery)
        }
        self._prefix = f"{TRACKING_PREFIX}{self._app.app_name}/"
        self._changes: dict[str, _Change] = {}

    def finish(self, strict: bool) -> ResyncResult:
        before = Snapshot(self._spark, self._store.folder, self._store.version)
        self._start_over_if_outdated()
        run_concurrently(
            self._spark,
            (partial(self._read_changes, cache_key) for cache_key in self._queries),
        )
        if self._changes:
            updates = [
                partial(self._update_type, type_id)
                for type_id in self._app.resource_types
            ]
            run_concurrently(self._spark, [*updates, self._update_quarantine])
        if strict and (bad_row := self._store.read(self._unit("quarantine")).first()):
            raise InvalidSourceRowsError(
                f"{bad_row.app_name}: the row with {bad_row.key_name} {bad_row.row_key} is bad: {bad_row.reason}"
            )
        if self._changes:
            self._store.commit()
        after = Snapshot(self._spark, self._store.folder, self._store.version)
        return ResyncResult(
            before, after, sum(change.size for change in self._changes.values())
        )

    def _unit(self, table: str, type_id: str | None = None) -> str:
        return Unit(table, self._app.app_name, type_id).name

    def _in_app(self, objects: DataFrame) -> DataFrame:
        public_columns = [name for name in objects.columns if not name.startswith("_")]
        return objects.select(
            lit(self._app.app_name).alias("app_name"), *public_columns
        )

    def _start_over_if_outdated(self) -> None:
        """Validate the mapping against the source schemas, and reset the app if its lineage is missing or stale."""
        empty_connector = self._connector.without_rows()
        query_schemas = [
            empty_connector.rows(query).dtypes for query in self._queries.values()
        ]
        fingerprint = hashlib.sha256(
            repr((self._app, self._connector.parameters, query_schemas)).encode()
        ).hexdigest()
        tracked_mappings = self._store.state.setdefault("tracked_mappings", {})
        if tracked_mappings.get(
            self._app.app_name
        ) == fingerprint and self._store.names(self._prefix):
            return
        graph = empty_connector.graph()
        quarantine = empty_connector.quarantine()
        drop_app(self._store, self._app.app_name)
        tracked_mappings[self._app.app_name] = fingerprint
        self._store.replace(
            self._unit("resource_types"), self._in_app(graph.resource_types)
        )
        self._store.replace(self._unit("quarantine"), self._in_app(quarantine))

    def _read_changes(self, cache_key: str) -> None:
        query = self._queries[cache_key]
        query_index = self._numbers[cache_key]
        source_rows = self._connector.source.query(
            query.sql, self._connector.parameters, split_on=query.split_on
        )
        key_columns = (query.key or query.split_on or "").replace(",", " ").split()
        if not (
            diff := update_tree(
                self._store, f"{self._prefix}{query_index}", source_rows, key_columns
            )
        ):
            return
        lineage_keys, rows = (
            df.withColumn("_reading", lit(query_index)) for df in diff
        )
        rows, metrics = materialize_measuring(
            with_derived_columns(rows, query), size="count(*)"
        )
        if cache_key in self._matched:
            self._store.upsert(self._saved_rows(query), rows, ["_leaf"], lineage_keys)
        self._changes[cache_key] = _Change(lineage_keys, rows, metrics["size"])

    def _changed(self, queries: Sequence[Query]) -> list[tuple[Query, _Change]]:
        return [
            (query, self._changes[query_cache_key(query)])
            for query in queries
            if query_cache_key(query) in self._changes
        ]

    def _update_type(self, type_id: str) -> None:
        type_spec = self._app.resource_types[type_id]
        changed_ids = self._update_resources(type_id)
        resources = self._store.read(self._unit("resources", type_id))

        def build_entitlements(
            query: Query, rows: DataFrame, target_resources: DataFrame
        ) -> DataFrame:
            return map_entitlements(
                rows,
                target_resources,
                query.map,
                self._app.resource_types.keys(),
                query.match,
                _LINEAGE_COLUMNS,
            )

        def build_grants(
            query: Query, rows: DataFrame, target_resources: DataFrame
        ) -> DataFrame:
            return map_grants(
                rows, target_resources, query.map, query.match, _LINEAGE_COLUMNS
            )

        rematch = partial(self._rematch, resources, changed_ids)
        jobs = [
            partial(
                rematch,
                self._unit("grants", type_id),
                GRANT_PARTS,
                type_spec.grant_queries(),
                build_grants,
            )
        ]
        entitlements_table = self._unit("entitlements", type_id)
        if query := type_spec.entitlement_query():
            jobs.append(
                partial(
                    rematch,
                    entitlements_table,
                    ["entitlement_id"],
                    [query],
                    build_entitlements,
                )
            )
        elif changed_ids is not None:
            entitlements = self._connector.entitlements(
                type_id, resources.join(changed_ids, "resource_id", "left_semi")
            )
            jobs.append(
                partial(
                    self._store.upsert,
                    entitlements_table,
                    self._in_app(entitlements),
                    ["resource_id"],
                    changed_ids,
                )
            )
        run_concurrently(self._spark, jobs)

    def _update_resources(self, type_id: str) -> DataFrame | None:
        """Update a type's resources and return the IDs of those added, removed or renamed, or None if there are none."""
        listing = self._app.resource_types[type_id].listing
        table = self._unit("resources", type_id)
        if not (change := self._changes.get(query_cache_key(listing))):
            return None
        previous = self._store.read(table) if table in self._store else None
        candidates = resource_candidates(
            exclude_quarantined(change.rows, listing),
            type_id,
            listing,
            _LINEAGE_COLUMNS,
        )
        affected_ids = self._replace_origins(
            table, ["resource_id"], candidates, [change.origins], CANDIDATE_ORDER
        )
        if previous is None:
            return affected_ids
        versions = [
            df.join(affected_ids, "resource_id", "left_semi")
            for df in (previous, self._store.read(table))
        ]
        symmetric_diff = (
            union_all(versions)
            .groupBy("resource_id", "display_name")
            .count()
            .filter("count = 1")
        )
        changed_ids, metrics = materialize_measuring(
            symmetric_diff.select("resource_id").distinct(), size="count(*)"
        )
        return changed_ids if metrics["size"] else None

    def _rematch(
        self,
        resources: DataFrame,
        changed_ids: DataFrame | None,
        table: str,
        key_columns: Sequence[str],
        queries: Sequence[Query],
        mapper: Callable[[Query, DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Match changed rows against unchanged resources, and all rows against changed resources."""
        queries = [query for query in queries if query.map]
        unchanged_resources = (
            resources
            if changed_ids is None
            else resources.join(changed_ids, "resource_id", "left_anti")
        )
        changes = self._changed(queries) if self._prefix + table in self._store else []
        mapped_dfs = [
            mapper(query, exclude_quarantined(change.rows, query), unchanged_resources)
            for query, change in changes
        ]
        stale_keys = [change.origins for _, change in changes]
        if changed_ids is not None:
            stale_keys.append(changed_ids)
            for query in queries:
                saved_rows = exclude_quarantined(
                    self._store.read(self._saved_rows(query)), query
                )
                mapped_dfs.append(
                    mapper(
                        query,
                        saved_rows,
                        resources.join(changed_ids, "resource_id", "left_semi"),
                    )
                )
        if mapped_dfs:
            order_by = [
                name
                for name in mapped_dfs[0].columns[1:]
                if name not in _LINEAGE_COLUMNS
            ]
            self._replace_origins(
                table, list(key_columns), union_all(mapped_dfs), stale_keys, order_by
            )

    def _saved_rows(self, query: Query) -> str:
        return f"{self._prefix}{self._numbers[query_cache_key(query)]}/rows"

    def _update_quarantine(self) -> None:
        changes = [
            (
                get_quarantined_rows(change.rows, type_id, query, _LINEAGE_COLUMNS),
                change.origins,
            )
            for type_id, type_spec in self._app.resource_types.items()
            for query, change in self._changed(type_spec.queries())
            if query.quarantine
        ]
        if changes:
            quarantined_dfs, stale_keys = zip(*changes, strict=True)
            self._replace_origins(
                self._unit("quarantine"),
                ["row_key"],
                union_all(quarantined_dfs),
                stale_keys,
            )

    def _replace_origins(
        self,
        table: str,
        key_columns: list[str],
        new_rows: DataFrame,
        stale_keys: Sequence[DataFrame],
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace lineage records matching any of ``stale_keys`` with ``new_rows``, and recompute the affected objects.

        Objects are deduplicated by keeping the first lineage record per key, sorted by ``order_by``. Without
        ``order_by``, every record becomes an object. Returns the affected keys.
        """
        store = self._store
        lineage_table = self._prefix + table

        def build_objects(candidates: DataFrame) -> DataFrame:
            return self._in_app(
                first_per_key(candidates, key_columns, order_by)
                if order_by
                else candidates
            )

        new_rows, metrics = materialize_measuring(new_rows, size="count(*)")
        if lineage_table not in store:
            writes = ((lineage_table, new_rows), (table, build_objects(new_rows)))
            run_concurrently(
                self._spark,
                (
                    partial(store.replace_by_key, *write, key_columns, metrics["size"])
                    for write in writes
                ),
            )
            return store.read(table).select(*key_columns)
        stale_dfs = (
            lookup_join(
                store.read(lineage_table), keys_df, keys_df.columns, "left_semi"
            )
            for keys_df in stale_keys
        )
        affected_keys = materialize(
            union_all(
                df.select(*key_columns) for df in (new_rows, *stale_dfs)
            ).distinct()
        )
        retained_rows = lookup_join(
            store.read_keys(lineage_table, affected_keys),
            affected_keys,
            key_columns,
            "left_semi",
        )
        for keys_df in stale_keys:
            retained_rows = lookup_join(
                retained_rows, keys_df, keys_df.columns, "left_anti"
            )
        merged_rows = materialize(new_rows.unionByName(retained_rows))
        writes = ((lineage_table, merged_rows), (table, build_objects(merged_rows)))
        run_concurrently(
            self._spark,
            (
                partial(store.upsert, *write, key_columns, affected_keys)
                for write in writes
            ),
        )
        return affected_keys
