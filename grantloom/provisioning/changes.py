"""The net change that a batch of requests makes to a table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from grantloom.operators.joins import null_safe_anti_join


@dataclass(frozen=True)
class TableChange:
    """Deletes all rows matching the ``removed`` keys, then inserts the ``added`` rows. Key matching is null-safe.

    ``added`` has the table's columns plus ``_request_id``, the request that inserted each row; it is null for an
    existing row that was updated. ``lookup_key`` is the subset of ``key`` that later requests use to look up rows.
    """

    key: list[str]
    removed: DataFrame
    added: DataFrame
    lookup_key: list[str]

    def applied_to(self, table: DataFrame) -> DataFrame:
        """Return ``table`` with this change applied."""
        return null_safe_anti_join(table, self.removed).unionByName(
            self.added.select(table.columns)
        )
