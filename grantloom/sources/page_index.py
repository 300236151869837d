"""Sparse index from row numbers to keys, so that offset pagination can seek without scanning preceding rows."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grantloom.operators.ordered import with_row_numbers
from grantloom.storage.store import TableStore

STRIDE = 1_000


class KeyRange(NamedTuple):
    """Half-open key range [``first``, ``beyond``) in which a page starts at offset ``skip``. None means unbounded."""

    first: Any
    beyond: Any
    skip: int


class PageIndex:
    """Sparse index stored in ``folder``, holding the key of every row whose offset is a multiple of the stride.

    Offsets reflect the data at indexing time. Rebuild the index when the data changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        store = TableStore(spark, folder)
        self._marks = store.read("marks")
        self.key, self.stride, self.rows = (
            store.state[name] for name in ("key", "stride", "rows")
        )

    @classmethod
    def build(
        cls, df: DataFrame, key: str, folder: str, stride: int = STRIDE
    ) -> "PageIndex":
        """Sort and number the keys of ``df`` once, in parallel, and save the index."""
        numbered_keys, row_count = with_row_numbers(
            df.select(col(key).alias("mark")), ["mark"], "row_place"
        )
        return cls.save(
            numbered_keys.filter(f"(row_place - 1) % {stride} = 0"),
            key,
            row_count,
            folder,
            stride,
        )

    @classmethod
    def save(
        cls, entries: DataFrame, key: str, row_count: int, folder: str, stride: int
    ) -> "PageIndex":
        """Save ``entries`` (keys and their 1-based row numbers) as the index of a dataset with ``row_count`` rows."""
        store = TableStore(entries.sparkSession, folder)
        index_df = entries.toDF("mark", "row_place").selectExpr(
            f"bigint(row_place - 1) div {stride} AS mark_no", "mark"
        )
        store.replace("marks", index_df.sortWithinPartitions("mark_no"))
        store.state |= {"key": key, "stride": stride, "rows": row_count}
        store.commit()
        return cls(entries.sparkSession, folder)

    def locate(self, key: str, offset: int, limit: int) -> KeyRange:
        """Return the key range covering ``limit`` rows from ``offset``, with fewer than two strides of extra rows."""
        if key.lower() != self.key.lower():
            raise ValueError(f"the index is on {self.key!r}, not on {key!r}")
        start_entry = min(offset, max(0, self.rows - 1)) // self.stride
        end_entry = -(-(offset + limit) // self.stride)
        keys = dict(
            self._marks.filter(
                f"mark_no IN ({start_entry}, {min(end_entry, self.rows + 1)})"
            ).collect()
        )
        return KeyRange(
            keys.get(start_entry),
            keys.get(end_entry),
            min(offset, self.rows) - start_entry * self.stride,
        )
