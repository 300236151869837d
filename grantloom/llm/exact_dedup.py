"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into a run with one entry per distinct text. In each round, partitions whose IDs
differ only in that round's bits exchange and merge parts of their runs. This routes each entry up a binomial tree
to the partition its digest hashes to. Every partition is the root for an equal share of the digests, so runs do not
grow between rounds, and a text takes one entry per run no matter how many duplicates it has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from grantloom.llm.tables import (
    apply_dedup_decisions,
    text_or_empty,
    flag_duplicate_candidates,
)
from grantloom.operators.joins import lookup_join
from grantloom.session import get_shuffle_partitions
from grantloom.storage.scratch import materialize, materialize_measuring

# Entries with the same digest are merged only if their byte length and an independent checksum also match.
SIGNATURE_COLUMNS = ["digest", "n_bytes", "checksum"]


def group_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    bits_per_round: int = 2,
    compare_texts: bool = True,
) -> DataFrame:
    """Group by ``text`` and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``SIGNATURE_COLUMNS`` per row.

    Each group keeps its smallest ID, or its largest if ``keep_largest`` is set. Each round merges
    ``2 ** bits_per_round`` runs. With ``compare_texts``, every duplicate is also verified byte for byte against the
    retained text, which shuffles the duplicates' texts. ``digest`` is the SHA-256 of the text.

    Null text is treated as empty. A null ID is kept only if its group has no non-null ID. Repeated rows each count
    toward ``group_size`` and get the same ``kept`` value. Other columns are ignored. Empty input returns no rows.
    """
    hashed_docs = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        _signature(col("text"))
    )
    signatures = materialize(hashed_docs.drop("text"))
    dup_groups = materialize(
        aggregate_by_signature(signatures, keep_largest, bits_per_round).filter(
            "group_size > 1"
        )
    )
    assignments = lookup_join(signatures, dup_groups, SIGNATURE_COLUMNS, "left")
    if compare_texts:
        candidates = (
            flag_duplicate_candidates(
                hashed_docs, "checksum", dup_groups.select("checksum")
            )
            .filter("is_suspect")
            .drop("is_suspect")
        )
        assignments = _resolve_hash_collisions(
            assignments,
            materialize(lookup_join(candidates, dup_groups, SIGNATURE_COLUMNS)),
            keep_largest,
        )
    return assignments.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_id, doc_id) <=> doc_id AS kept",
        *SIGNATURE_COLUMNS,
    )


def drop_exact_duplicates(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Deduplicate on ``text``, keeping the row selected by ``group_exact_duplicates`` with all its columns."""
    duplicates = group_exact_duplicates(docs, keep_largest).filter("group_size > 1")
    return apply_dedup_decisions(
        docs, duplicates.withColumn("key", struct("doc_id", "checksum"))
    )


def aggregate_by_signature(
    signatures: DataFrame, keep_largest: bool, bits_per_round: int
) -> DataFrame:
    """Group by ``SIGNATURE_COLUMNS`` and return each group's retained ID and row count."""
    partition_bits = max(
        1, (get_shuffle_partitions(signatures.sparkSession) - 1).bit_length()
    )
    partition_id = spark_partition_id() % (1 << partition_bits)
    runs = _merge_groups(
        _init_singleton_groups(signatures).withColumn("holder", partition_id),
        ["holder", *SIGNATURE_COLUMNS],
        keep_largest,
    )
    for low_bit in range(0, partition_bits, bits_per_round):
        round_mask = (1 << min(partition_bits, low_bit + bits_per_round)) - (
            1 << low_bit
        )
        parent_partition = expr(
            f"(holder & {~round_mask}) | (hash(digest) & {round_mask})"
        )
        shuffled_runs = runs.withColumn("holder", parent_partition).repartitionById(
            1 << partition_bits, "holder"
        )
        runs = _merge_groups(
            shuffled_runs, ["holder", *SIGNATURE_COLUMNS], keep_largest
        )
    return runs.drop("holder")


def _signature(text: Column) -> dict[str, Column]:
    return {
        "digest": unhex(sha2(text, 256)),
        "n_bytes": octet_length(text),
        "checksum": xxhash64(text),
    }


def _init_singleton_groups(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )


def _merge_groups(groups: DataFrame, keys: list[str], keep_largest: bool) -> DataFrame:
    """Merge groups by ``keys``. Spark uses sort-based aggregation for ``min(struct)``, which yields a sorted run."""
    rank_expr = "~keep_id" if keep_largest else "keep_id"
    return groups.groupBy(*keys).agg(
        expr(
            f"min(struct(keep_id IS NULL, {rank_expr} AS rank, keep_id)).keep_id AS keep_id"
        ),
        F.sum("group_size").alias("group_size"),
    )


def _resolve_hash_collisions(
    assignments: DataFrame, duplicates: DataFrame, keep_largest: bool
) -> DataFrame:
    """Compare each duplicate with its group's retained text, and regroup by full text wherever there is a mismatch."""
    kept_texts = (
        duplicates.filter("doc_id <=> keep_id")
        .groupBy(*SIGNATURE_COLUMNS)
        .agg(F.min("text").alias("kept_text"))
    )
    mismatches = (
        lookup_join(duplicates, kept_texts, SIGNATURE_COLUMNS)
        .filter("text <> kept_text")
        .select(*SIGNATURE_COLUMNS)
        .distinct()
    )
    collisions, metrics = materialize_measuring(mismatches, found="count(*)")
    if not metrics["found"]:
        return assignments
    colliding_docs = lookup_join(
        duplicates, collisions, SIGNATURE_COLUMNS, "left_semi"
    ).drop("keep_id", "group_size")
    regrouped = lookup_join(
        colliding_docs,
        _merge_groups(_init_singleton_groups(colliding_docs), ["text"], keep_largest),
        "text",
    ).drop("text")
    return lookup_join(
        assignments, collisions, SIGNATURE_COLUMNS, "left_anti"
    ).unionByName(regrouped)
