"""Incrementally sync grants from an append-only source by reading the rows after a saved cursor."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.identifiers import GRANT_PARTS
from grantloom.mapping.connector import Connector
from grantloom.mapping.grants import map_grants
from grantloom.operators.frames import union_all
from grantloom.plans.spec import App
from grantloom.session import run_concurrently
from grantloom.sources.sql import SqlIdentifier, Source
from grantloom.storage.scratch import materialize
from grantloom.storage.store import TableStore

Cursor = int | str


def sync_new_rows(
    app: App,
    type_id: str,
    source: Source,
    cursor: str,
    folder: str,
    parameters: Mapping[str, Any] | None = None,
    *,
    up_to: Cursor | None = None,
    buckets: int | None = None,
) -> TableStore:
    """Upsert one resource type's grants from the source rows after the saved ``cursor`` value.

    ``cursor`` is a monotonically increasing integer or string column that the type's grant queries must select. The
    cursor filter is pushed down to the source, which may be a database, for every query that selects it. Each stored
    grant records its first and last cursor, the runs that fetched them, and its ``source_rows`` count. Grants,
    quarantined rows and the cursor are committed atomically, so an interrupted or repeated run never double-counts.
    To split a large backfill across runs, cap each at the cursor value ``up_to`` and size ``buckets`` for the total.
    """
    store = TableStore(source.spark, folder, buckets=buckets)
    saved_cursor = store.state.get("cursor")
    run_no = store.state.get("runs", 0) + 1
    queries = [query.sql for query in app.resource_types[type_id].grant_queries()]
    max_cursor = _CursorRange(source, cursor, saved_cursor, up_to).newest(
        queries, Connector(app, source, parameters).parameters
    )
    if max_cursor is None and "grants" in store:
        return store

    # The upper bound defers rows that arrive during this run to the next one.
    connector = Connector(
        app, _CursorRange(source, cursor, saved_cursor, max_cursor), parameters
    )
    connector = connector.without_rows() if max_cursor is None else connector
    writes = (
        partial(
            _upsert_grants,
            store,
            _extract_grant_observations(connector, type_id, cursor, run_no),
        ),
        partial(store.append, "quarantine", connector.quarantine()),
    )
    run_concurrently(source.spark, writes)
    store.state |= {"cursor": max_cursor, "runs": run_no}
    store.commit()
    return store


class _CursorRange:
    """A source filtered to rows where ``after < cursor <= up_to``. A bound of None means unbounded."""

    def __init__(
        self, source: Source, cursor: str, after: Cursor | None, up_to: Cursor | None
    ):
        self.spark = source.spark
        self.identity = source.identity
        self.describe = source.describe
        self._source = source
        self._cursor = SqlIdentifier(cursor).text
        self._bounds = {"cursor": after, "last_cursor": up_to}

    def query(
        self,
        sql: str,
        parameters: Mapping[str, Any] | None = None,
        *,
        split_on: str | None = None,
    ) -> DataFrame:
        if self._cursor.lower() in (
            name.lower() for name in self.describe(sql, parameters).columns
        ):
            sql = f"SELECT * {self._narrowed(sql)}"
        return self._source.query(
            sql, {**(parameters or {}), **self._bounds}, split_on=split_on
        )

    def newest(
        self, queries: list[str], parameters: Mapping[str, Any]
    ) -> Cursor | None:
        """Return the maximum cursor value in the range, using the source's sort order."""
        union_sql = " UNION ALL ".join(
            f"SELECT {self._cursor} {self._narrowed(sql)}" for sql in queries
        )
        max_cursor_sql = (
            f"SELECT MAX({self._cursor}) AS newest FROM ({union_sql}) unread_rows"
        )
        max_cursor = self._source.query(
            max_cursor_sql, {**parameters, **self._bounds}
        ).first()[0]
        return (
            max_cursor
            if max_cursor is None or isinstance(max_cursor, str)
            else int(max_cursor)
        )

    def _narrowed(self, sql: str) -> str:
        bounds = zip((">", "<="), self._bounds.items(), strict=True)
        conditions = [
            f"{self._cursor} {op} :{name}"
            for op, (name, value) in bounds
            if value is not None
        ]
        return f"FROM ({sql.strip().removesuffix(';')}\n) all_rows WHERE {' AND '.join(conditions) or '1 = 1'}"


def _extract_grant_observations(
    connector: Connector, type_id: str, cursor: str, run_no: int
) -> DataFrame:
    resources = connector.resources(type_id)
    grants = union_all(
        map_grants(connector.rows(query), resources, query.map, query.match, [cursor])
        for query in connector.app.resource_types[type_id].grant_queries()
    )
    cursor_exprs = (f"{cursor} AS first_cursor", f"{cursor} AS last_cursor")
    return grants.selectExpr(
        *GRANT_PARTS,
        *cursor_exprs,
        f"{run_no} AS first_run",
        f"{run_no} AS last_run",
        "1L AS source_rows",
    )


def _upsert_grants(store: TableStore, sightings: DataFrame) -> None:
    grants = materialize(_aggregate_by_grant(sightings))
    if "grants" in store:
        stored_grants = store.read_keys("grants", grants).join(
            grants, list(GRANT_PARTS), "left_semi"
        )
        grants = _aggregate_by_grant(grants.unionByName(stored_grants))
    store.upsert("grants", grants, GRANT_PARTS)


def _aggregate_by_grant(sightings: DataFrame) -> DataFrame:
    agg_funcs = {
        "first_cursor": F.min,
        "last_cursor": F.max,
        "first_run": F.min,
        "last_run": F.max,
        "source_rows": F.sum,
    }
    return sightings.groupBy(*GRANT_PARTS).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
