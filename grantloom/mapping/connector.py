"""Bind a mapping to its data source."""

import threading
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from grantloom.functions.coercion import ExpressionCoercer
from grantloom.functions.helpers import register_helpers
from grantloom.mapping import schemas
from grantloom.mapping.entitlements import expand_templates, map_entitlements
from grantloom.mapping.grants import GrantRows, union_grants, deduplicate_grants
from grantloom.mapping.resources import list_resources
from grantloom.operators.frames import (
    constant_table,
    union_all,
    with_columns_evaluated_once,
)
from grantloom.operators.ordered import first_per_key
from grantloom.plans.loader import bundled_mapping
from grantloom.plans.rules import MappingError
from grantloom.plans.spec import App, Query
from grantloom.sources.client_reads import ClientSource
from grantloom.sources.dialects import lowercase_parameter_names
from grantloom.sources.jdbc import JdbcSource
from grantloom.sources.sql import Source
from grantloom.sources.tables import SYSTEM_TABLES, folder_source, parquet_source
from grantloom.storage.scratch import materialize


class AccessGraph(NamedTuple):
    """All of a system's access data."""

    resource_types: DataFrame
    resources: DataFrame
    entitlements: DataFrame
    grants: DataFrame


class Connector:
    """Builds one system's access data as DataFrames, with one row per ID in each.

    Each distinct query runs once, on first use, so an instance represents a single read of the source.
    ``parameters`` override those defined in the mapping.
    """

    def __init__(
        self, app: App, source: Source, parameters: Mapping[str, Any] | None = None
    ):
        self.app = app
        self.source = source
        self.spark = source.spark
        self.parameters = lowercase_parameter_names(
            app.parameters
        ) | lowercase_parameter_names(parameters)
        self._uses = Counter(
            query_cache_key(query)
            for spec in app.resource_types.values()
            for query in spec.queries()
        )
        self._results: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        register_helpers(self.spark)

    @classmethod
    def bundled(cls, spark: SparkSession, folder: str, name: str) -> "Connector":
        """Create a connector for a bundled mapping, reading its identity tables from ``folder``."""
        return cls(
            bundled_mapping(name), folder_source(spark, folder, *SYSTEM_TABLES[name])
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        app: App,
        folder: str | None = None,
        parameters: Mapping[str, Any] | None = None,
    ) -> "Connector":
        """Create a connector for the Parquet tables in ``folder``, or for the mapping's database if no folder is given.

        The database is read over JDBC or, if the mapping has no ``connect``, through its ``write_back`` client library.
        """
        if folder:
            return cls(app, parquet_source(spark, folder), parameters)
        if not (app.connect or app.write_back):
            raise MappingError(
                f"{app.app_name} has no connect or write_back section, so a folder of tables is needed"
            )
        database = (
            JdbcSource(spark, app.connect)
            if app.connect
            else ClientSource(spark, app.write_back)
        )
        return cls(app, database, parameters)

    def without_rows(self) -> "Connector":
        """Return a connector with empty results, to validate the mapping against source schemas without reading data."""
        return _EmptyConnector(self.app, self.source, self.parameters)

    def graph(self) -> AccessGraph:
        """Build the access graph across all resource types without saving a snapshot."""
        resources = {
            type_id: self.resources(type_id) for type_id in self.app.resource_types
        }
        return AccessGraph(
            self.resource_types(),
            union_all(resources.values()),
            union_all(
                self.entitlements(type_id, df) for type_id, df in resources.items()
            ),
            union_all(self.grants(type_id, df) for type_id, df in resources.items()),
        )

    def rows(self, query: Query) -> DataFrame:
        """Return the query result with its derived columns, excluding quarantined rows."""
        return exclude_quarantined(self._all_rows(query), query)

    def resource_types(self) -> DataFrame:
        """Return the configured resource types."""
        records = [
            {
                "resource_type": type_id,
                "display_name": spec.name,
                "description": spec.description,
                "traits": list(spec.listing.map.traits()),
                "skip_entitlements_and_grants": spec.skip_entitlements_and_grants,
                "app_description": self.app.app_description,
            }
            for type_id, spec in self.app.resource_types.items()
        ]
        return constant_table(self.spark, schemas.RESOURCE_TYPES_SCHEMA, records)

    def resources(self, type_id: str) -> DataFrame:
        """Return the resources of one type."""
        listing = self.app.resource_types[type_id].listing
        return list_resources(self.rows(listing), type_id, listing)

    def entitlements(self, type_id: str, resources: DataFrame) -> DataFrame:
        """Return the entitlements for the given resources of one type."""
        spec = self.app.resource_types[type_id]
        known_types = self.app.resource_types.keys()
        if query := spec.entitlement_query():
            mapped = map_entitlements(
                self.rows(query), resources, query.map, known_types, query.match
            )
            return first_per_key(mapped, ["entitlement_id"], mapped.columns[1:])
        templates = (
            () if spec.skip_entitlements_and_grants else spec.static_entitlements or ()
        )
        return expand_templates(resources, templates, known_types)

    def grants(self, type_id: str, resources: DataFrame) -> DataFrame:
        """Return the deduplicated grants on the given resources of one type."""
        queries = [
            GrantRows(self.rows(q), q.map, q.match)
            for q in self.app.resource_types[type_id].grant_queries()
        ]
        grants = union_grants(resources, queries)
        return deduplicate_grants(grants) if queries else grants

    def quarantine(self) -> DataFrame:
        """Return the key and reason for every source row quarantined by the mapping's queries."""
        reports = [
            get_quarantined_rows(self._all_rows(query), type_id, query)
            for type_id, spec in self.app.resource_types.items()
            for query in spec.queries()
            if query.quarantine
        ]
        return (
            union_all(reports)
            if reports
            else constant_table(self.spark, schemas.QUARANTINE_SCHEMA)
        )

    def _all_rows(self, query: Query) -> DataFrame:
        cache_key = query_cache_key(query)
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._results:
                self._results[cache_key] = self._run(query)
        return self._results[cache_key]

    def _run(self, query: Query) -> DataFrame:
        rows = with_derived_columns(
            self.source.query(query.sql, self.parameters, split_on=query.split_on),
            query,
        )
        return (
            materialize(rows)
            if query.columns and self._uses[query_cache_key(query)] > 1
            else rows
        )


class _EmptyConnector(Connector):
    def _run(self, query: Query) -> DataFrame:
        return with_derived_columns(
            self.source.describe(query.sql, self.parameters), query
        )


def query_cache_key(query: Query) -> str:
    """Build a cache key from the fields that determine a query's result, regardless of its mapping section."""
    return repr((query.sql, query.split_on, query.columns))


def with_derived_columns(rows: DataFrame, query: Query) -> DataFrame:
    """Add the query's derived columns, computed in Spark, to its result."""
    derived = {name: expr(sql) for name, sql in query.columns.items()}
    return with_columns_evaluated_once(rows, derived) if derived else rows


def exclude_quarantined(rows: DataFrame, query: Query) -> DataFrame:
    """Filter out rows that match the query's quarantine rule."""
    return (
        rows.filter(expr(query.quarantine.reason).isNull())
        if query.quarantine
        else rows
    )


def get_quarantined_rows(
    rows: DataFrame, type_id: str, query: Query, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the key and reason for each quarantined row, followed by its ``keep`` columns."""
    return rows.select(
        lit(type_id).alias("resource_type"),
        lit(query.quarantine.row_key).alias("key_name"),
        ExpressionCoercer(rows).text(query.quarantine.row_key).alias("row_key"),
        expr(query.quarantine.reason).cast("string").alias("reason"),
        *keep,
    ).filter("reason IS NOT NULL")
