"""Range-partitioned database extraction with a shared connection limit per database."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from grantloom.session import run_concurrently
from grantloom.sources.dialects import RANDOM_SQL_BY_DIALECT
from grantloom.sources.sql import SqlIdentifier
from grantloom.storage.scratch import new_scratch_path, write_table

# Sampling this many keys per range gives range sizes that vary by about 10%.
SAMPLED_PER_RANGE = 100

_OPEN_CONNECTIONS: Counter[str] = Counter()
_CONNECTIONS_CHANGED = threading.Condition()


class ConnectionLimiter(NamedTuple):
    """A reader's limit on this application's concurrent connections to the database at ``address``."""

    address: str
    limit: int

    @contextmanager
    def up_to(self, wanted: int) -> Iterator[int]:
        """Block until a connection slot is free, acquire up to ``wanted`` slots, and yield the number acquired."""
        with _CONNECTIONS_CHANGED:
            _CONNECTIONS_CHANGED.wait_for(
                lambda: _OPEN_CONNECTIONS[self.address] < self.limit
            )
            acquired = min(wanted, self.limit - _OPEN_CONNECTIONS[self.address])
            _OPEN_CONNECTIONS[self.address] += acquired
        try:
            yield acquired
        finally:
            with _CONNECTIONS_CHANGED:
                _OPEN_CONNECTIONS[self.address] -= acquired
                _CONNECTIONS_CHANGED.notify_all()


def build_range_predicates(
    sql: str,
    split_on: str,
    kind: str,
    run_query: Callable[[str], Sequence[tuple]],
    min_ranges: int,
    rows_per_range: int,
    to_sql: Callable[[object], str],
) -> list[str]:
    """Build predicates that partition the result of ``sql`` into roughly equal ranges for any key distribution.

    ``split_on`` lists numeric or string columns. Later columns split rows that are tied or null in the first.
    Boundaries come from a sample sorted by the database, since its collation determines range membership.
    ``run_query`` executes the count and sample queries, and ``to_sql`` renders a boundary value as SQL.
    """

    def build_lower_bound(keys: list[str], bound: tuple) -> str:
        key, value = keys[0], to_sql(bound[0])
        return f"{key} >= {value}" + (
            f" AND ({key} > {value} OR {build_lower_bound(keys[1:], bound[1:])})"
            if keys[1:]
            else ""
        )

    def build_upper_bound(keys: list[str], bound: tuple) -> str:
        """Build an exclusive upper bound. Negating the lower bound would let index scans run to the end of the table."""
        key, value = keys[0], to_sql(bound[0])
        if not keys[1:]:
            return f"{key} < {value}"
        return f"{key} <= {value} AND ({key} < {value} OR {build_upper_bound(keys[1:], bound[1:])})"

    def build_predicates(
        keys: list[str], base_filter: str, min_range_count: int
    ) -> list[str]:
        if not keys:
            return [base_filter]
        not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        from_sql = f"FROM ({sql}\n) source_rows WHERE {base_filter} AND {not_null}"
        total = int(
            run_query(
                f"SELECT {'COUNT_BIG' if kind == 'sqlserver' else 'COUNT'}(*) AS total {from_sql}"
            )[0][0]
        )
        num_ranges, bounds = (
            min(total, max(min_range_count, -(-total // rows_per_range))),
            {},
        )
        if num_ranges > 1:
            sample_filter = f"{RANDOM_SQL_BY_DIALECT[kind]} < {num_ranges * SAMPLED_PER_RANGE / total:.15f}"
            sample = run_query(
                f"SELECT {', '.join(keys)} {from_sql} AND {sample_filter} ORDER BY {', '.join(keys)}"
            )
            bounds = dict.fromkeys(
                tuple(sample[len(sample) * n // num_ranges])
                for n in range(1, num_ranges)
                if sample
            )
        lows = ["1 = 1", *(build_lower_bound(keys, bound) for bound in bounds)]
        highs = [*(build_upper_bound(keys, bound) for bound in bounds), "1 = 1"]
        predicates = [
            f"{base_filter} AND {not_null} AND {low} AND {high}"
            for low, high in zip(lows, highs, strict=True)
        ]
        return [
            *predicates,
            *build_predicates(keys[1:], f"{base_filter} AND NOT ({not_null})", 1),
        ]

    return build_predicates(
        [SqlIdentifier(key.strip()).text for key in split_on.split(",")],
        "1 = 1",
        min_ranges,
    )


def stage_reads(
    spark: SparkSession,
    reads: Sequence[Callable[[], DataFrame]],
    budget: ConnectionLimiter,
    at_once: int,
) -> DataFrame:
    """Stage the results of single-connection ``reads`` in scratch storage and return them as one DataFrame.

    Staging keeps downstream work from querying the database or having its parallelism capped by the connection limit.
    A failed task rereads only its own range.
    """
    staging_path = new_scratch_path(spark, "extract")

    def stage_range(range_id: int) -> DataFrame:
        with budget.up_to(1):
            return write_table(reads[range_id](), f"{staging_path}/range-{range_id}")

    first_df, *_ = run_concurrently(
        spark,
        (partial(stage_range, range_id) for range_id in range(len(reads))),
        at_once,
    )
    return spark.read.schema(first_df.schema).parquet(
        staging_path, recursiveFileLookup=True
    )
