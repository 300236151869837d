"""Emulate database auto-increment IDs for inserted rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from grantloom.operators.ordered import with_row_numbers
from grantloom.provisioning.changes import TableChange
from grantloom.storage.store import TableStore

_MAX_ID = 2**63 - 1


def insertions_table(table_name: str) -> str:
    """Return the name of the stored table that maps each generated ID in ``table_name`` to its request."""
    return f"{table_name}_insertions"


def with_generated_ids(
    store: TableStore, name: str, df: DataFrame, change: TableChange, id_col: str
) -> TableChange:
    """Assign inserted rows sequential IDs above the table's high-water mark, so that no ID is reused.

    ``df`` is the table before any requests were applied. If the IDs would overflow, an unused range is used instead.
    """
    state_key = f"highest_id/{name}"
    insertions = insertions_table(name)
    last_id = (
        store.state[state_key]
        if state_key in store.state
        else int(df.agg(F.max(id_col)).first()[0] or 0)
    )
    numbered, count = with_row_numbers(
        change.added.filter("_request_id IS NOT NULL"), ["_request_id"], "_number"
    )
    store.state[state_key] = min(last_id + count, _MAX_ID)
    if last_id + count > _MAX_ID:
        df = store.read(name) if name in store else df
        allocated_ids = store.read(insertions) if insertions in store else df.limit(0)
        last_id = (
            _find_free_id_range(
                df.select(id_col).union(allocated_ids.select(id_col)), count
            )
            - 1
        )

    inserted = numbered.withColumn(
        id_col, (col("_number") + last_id).cast(df.schema[id_col].dataType)
    )
    store.append(
        insertions, inserted.select(id_col, col("_request_id").alias("request_id"))
    )
    return replace(
        change,
        added=inserted.drop("_number").unionByName(
            change.added.filter("_request_id IS NULL")
        ),
    )


def _find_free_id_range(used_ids: DataFrame, size: int) -> int:
    """Return the start of a range of ``size`` consecutive unused positive IDs.

    With n blocks in use, at least one of n + 1 candidate blocks must be free.
    """
    used_blocks = used_ids.toDF("id").selectExpr(f"id div {size} AS id").distinct()
    candidate_blocks = used_ids.sparkSession.range(1, used_blocks.count() + 2)
    return (
        candidate_blocks.join(used_blocks, "id", "left_anti")
        .agg(F.min("id"))
        .first()[0]
        * size
    )
