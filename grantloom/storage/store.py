"""A versioned store that commits Parquet tables and job state atomically."""

import math
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from grantloom.operators.joins import null_safe_anti_join
from grantloom.storage import files
from grantloom.storage.buckets import BucketSpec, read_bucketed, write_bucketed
from grantloom.storage.scratch import materialize, write_table

# Target rows per bucket for a new keyed table when no bucket count is specified.
BUCKET_ROWS = 1_000_000


class TableStore:
    """A snapshot of the tables in ``folder`` at ``version``, which defaults to the latest.

    A table consists of plain Parquet directories, and every write creates a new one. ``commit`` publishes a versioned
    JSON manifest with each table's directories and ``state``, the job's progress. Uncommitted changes are visible only
    to this instance, so readers never see partial writes and an interrupted job leaves the previous version intact.

    A keyed table has one directory per hash bucket, and its bucket count is fixed at creation. Set ``buckets`` if new
    tables will grow far beyond their initial size. The store supports one writer at a time; a concurrent writer's
    commit fails. Files are never overwritten or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version: int | None = None,
        buckets: int | None = None,
    ):
        if buckets is not None and buckets < 1:
            raise ValueError("a table needs at least one bucket")
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.version = self._newest_version() if version is None else version
        manifest = (
            files.read_json(spark, self._version_file(self.version))
            if self.version
            else {}
        )
        self.state: dict[str, Any] = manifest.get("state", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._buckets = buckets
        self._lock = threading.Lock()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted table names that start with ``prefix``."""
        with self._lock:
            return sorted(name for name in self._tables if name.startswith(prefix))

    def layout(self, name: str) -> BucketSpec | None:
        """Return the bucket spec Spark can use for joins, or ``None`` if the table was written without one."""
        stored_spec = self._tables.get(name, {}).get("layout")
        return BucketSpec(*stored_spec) if stored_spec else None

    def read(self, *names: str) -> DataFrame:
        """Read one or more tables with the same schema. Later writes do not affect the returned DataFrame."""
        if missing := [name for name in names if name not in self]:
            raise KeyError(f"{self.folder} has no table {missing[0]!r}")
        table = self._tables[names[0]]
        paths = [path for name in names for path in self._tables[name]["folders"]]
        if len(names) == 1 and (spec := self.layout(names[0])):
            return read_bucketed(
                self.spark,
                f"{self.folder}/{paths[0]}",
                StructType.fromJson(table["schema"]),
                spec,
            )
        return self._scan(table, paths)

    def read_keys(self, name: str, keys: DataFrame) -> DataFrame:
        """Read only the buckets that may contain ``keys``. The result can also include rows with other keys."""
        table = self._tables[name]
        return self._scan(
            table,
            (
                table["folders"][bucket_id]
                for bucket_id in _get_affected_buckets(table, keys)
            ),
        )

    def replace(
        self, name: str, rows: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> DataFrame:
        """Replace a table with ``rows`` and read it back. With ``bucket_spec``, write one sorted file per bucket."""
        path = _new_path(name)
        table = {"folders": [path]}
        if bucket_spec:
            written_df = write_bucketed(
                rows.repartition(bucket_spec.count, *bucket_spec.key),
                f"{self.folder}/{path}",
                bucket_spec,
            )
            table["layout"] = [list(bucket_spec.key), bucket_spec.count]
        else:
            written_df = write_table(rows, f"{self.folder}/{path}")
        self._set(name, table | {"schema": written_df.schema.jsonValue()})
        return written_df

    def replace_by_key(
        self, name: str, rows: DataFrame, key: Sequence[str], expected_rows: int
    ) -> None:
        """Replace a table with ``rows``, bucketed by ``key`` for use with ``read_keys`` and ``upsert``."""
        folders = [None] * (
            self._buckets or max(1, math.ceil(expected_rows / BUCKET_ROWS))
        )
        self._write_buckets(
            name,
            {"schema": rows.schema.jsonValue(), "key": list(key), "folders": folders},
            rows,
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to an unbucketed table, creating it if needed, and read back the appended rows."""
        if name not in self:
            return self.replace(name, rows)
        table = self._checked(name, rows)
        path = _new_path(name)
        if table.keys() & {"key", "layout"}:
            raise ValueError(
                f"the table {name!r} lies in buckets, so rows cannot be appended"
            )
        written_df = write_table(rows, f"{self.folder}/{path}")
        self._set(name, table | {"folders": [*table["folders"], path]})
        return written_df

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        removing: DataFrame | None = None,
    ) -> None:
        """Delete existing rows whose key is in ``removing`` (which defaults to ``rows``), then insert ``rows``.

        Only the affected buckets are rewritten. Key matching is null-safe.
        """
        if name not in self:
            self.replace_by_key(name, rows, key, 0 if self._buckets else rows.count())
            return
        table = self._checked(name, rows)
        maybe_materialize = materialize if len(table["folders"]) > 1 else lambda df: df
        rows = maybe_materialize(rows)
        delete_keys_df = (
            rows.select(*key)
            if removing is None
            else maybe_materialize(removing.select(*key))
        )
        affected_buckets = _get_affected_buckets(
            table, delete_keys_df.union(rows.select(*key))
        )
        existing_df = self._scan(
            table, (table["folders"][bucket_id] for bucket_id in affected_buckets)
        )
        merged_df = null_safe_anti_join(existing_df, delete_keys_df).unionByName(rows)
        if "key" not in table:
            self.replace_by_key(name, merged_df, key, existing_df.count())
        elif affected_buckets:
            unchanged_paths = [
                None if i in affected_buckets else path
                for i, path in enumerate(table["folders"])
            ]
            self._write_buckets(name, table | {"folders": unchanged_paths}, merged_df)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table without moving its data files."""
        with self._lock:
            self._tables[new_name] = self._tables.pop(name)

    def forget(self, name: str) -> None:
        """Drop a table from the next version. It remains available in earlier versions."""
        with self._lock:
            del self._tables[name]

    def commit(self) -> None:
        """Publish the tables and ``state`` as the next version."""
        with self._lock:
            manifest = {"tables": self._tables, "state": self.state}
            files.write_json_atomically(
                self.spark, self._version_file(self.version + 1), manifest
            )
            self.version += 1

    def folders_in_use(self) -> set[str]:
        """Return this version's data directories. Those referenced only by earlier versions can be vacuumed."""
        return {
            f"{self.folder}/{path}"
            for table in self._tables.values()
            for path in table["folders"]
            if path
        }

    def _checked(self, name: str, rows: DataFrame) -> dict:
        expected_types = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(self._tables[name]["schema"])
        }
        if dict(rows.dtypes) != expected_types:
            raise ValueError(
                f"the table {name!r} has the columns {expected_types}, not {dict(rows.dtypes)}"
            )
        return self._tables[name]

    def _scan(self, table: dict, paths: Iterable[str | None]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table["schema"]))
        return reader.parquet(*(f"{self.folder}/{path}" for path in paths if path))

    def _write_buckets(self, name: str, table: dict, rows: DataFrame) -> None:
        folders = list(table["folders"])
        path = _new_path(name)
        if len(folders) == 1:
            rows.write.parquet(f"{self.folder}/{path}")
            folders[0] = path
        else:
            bucketed_df = rows.withColumn("bucket_no", _bucket_id(table)).hint(
                "rebalance", "bucket_no"
            )
            bucketed_df.write.partitionBy("bucket_no").parquet(f"{self.folder}/{path}")
            for entry in files.list_names(self.spark, f"{self.folder}/{path}"):
                if entry.startswith("bucket_no="):
                    folders[int(entry.partition("=")[2])] = f"{path}/{entry}"
        self._set(name, table | {"folders": folders})

    def _set(self, name: str, table: dict) -> None:
        with self._lock:
            self._tables[name] = table

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        lower_bound = upper_bound // 2
        return lower_bound + bisect_left(
            range(lower_bound + 1, upper_bound), True, key=is_missing
        )


def _new_path(name: str) -> str:
    return f"{name}/{uuid.uuid4().hex}"


def _bucket_id(table: dict) -> Column:
    return pmod(xxhash64(*table["key"]), lit(len(table["folders"])))


def _get_affected_buckets(table: dict, keys: DataFrame) -> set[int]:
    """Return the IDs of the buckets that may contain any of ``keys``."""
    if (
        len(table["folders"]) == 1
        or "key" not in table
        or not set(table["key"]) <= set(keys.columns)
    ):
        return set(range(len(table["folders"])))
    return {
        bucket_id
        for (bucket_id,) in keys.select(_bucket_id(table)).distinct().collect()
    }


def save_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Save ``rows`` as table ``name`` in the store at ``folder``, commit a new version, and return the saved data."""
    store = TableStore(rows.sparkSession, folder)
    written_df = store.replace(name, rows)
    store.commit()
    return written_df
