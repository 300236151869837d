"""Read and write bucketed Parquet data, so joins and aggregations on the bucket key avoid a shuffle.

Spark gets bucketing metadata from its catalog. The entry is needed only while writing or planning a read, so each
operation creates its own external table and drops it immediately afterwards, leaving the data files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grantloom.storage.files import absolute_path


class BucketSpec(NamedTuple):
    """A layout of ``count`` buckets hashed by ``key``, with each file sorted by that key."""

    key: Sequence[str]
    count: int


def get_max_buckets(spark: SparkSession) -> int:
    """Return the maximum number of buckets allowed by the session."""
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


def write_bucketed(
    df: DataFrame, path: str, bucket_spec: BucketSpec, **options: str
) -> DataFrame:
    """Write ``df`` to a new bucketed directory and read it back. Each task writes one file per bucket in its input."""
    with _temporary_table(df.sparkSession) as table:
        writer = df.write.bucketBy(bucket_spec.count, *bucket_spec.key).sortBy(
            *bucket_spec.key
        )
        writer.saveAsTable(
            table,
            format="parquet",
            path=absolute_path(df.sparkSession, path),
            **options,
        )
        return df.sparkSession.table(table)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, bucket_spec: BucketSpec
) -> DataFrame:
    """Read a Parquet directory that was written with ``bucket_spec``."""
    key_sql = ", ".join(f"`{name}`" for name in bucket_spec.key)
    location = absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table:
        spark.sql(
            f"""CREATE TABLE {table} ({schema.toDDL()}) USING parquet
            CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {bucket_spec.count} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"grantloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
