"""Corpus tables read by the built-in queries, plus document key and deduplication helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)

from grantloom.operators.ordered import first_per_key
from grantloom.storage.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Maximum size of a broadcast Bloom filter, in 64-bit words.
FILTER_WORDS = 1 << 21


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``SCHEMAS`` columns of a corpus table in ``folder``, preserving their stored numeric types."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(
        [c.split()[0] for c in SCHEMAS[name].split(", ")]
    )


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(column, lit(""))


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and a text checksum, since the ID alone may be null or duplicated."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("checksum"))


def flag_duplicate_candidates(
    rows: DataFrame, checksum: str, checksums: DataFrame
) -> DataFrame:
    """Add ``is_suspect``, flagging rows whose checksum may be in the single-column DataFrame ``checksums``.

    Uses a size-bounded Bloom filter to avoid shuffling the rows. There are no false negatives, but the false positive
    rate rises as the filter fills up.
    """

    def word_index_and_mask(hash_expr: str) -> tuple[str, str]:
        bits = (
            f"shiftleft(1L, int(shiftrightunsigned({hash_expr}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        return f"{hash_expr} & {FILTER_WORDS - 1}", f"({' | '.join(bits)})"

    word, mask = word_index_and_mask("checksum")
    bloom_df = (
        checksums.toDF("checksum")
        .groupBy(expr(f"{word} AS _word"))
        .agg(expr(f"bit_or({mask}) AS _bits"))
    )
    word, mask = word_index_and_mask(checksum)
    joined = rows.join(broadcast(bloom_df), expr(f"_word = {word}"), "left")
    return joined.withColumn("is_suspect", expr(f"_bits & {mask} <=> {mask}")).drop(
        "_word", "_bits"
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using ``decisions``, which holds ``key`` and ``kept`` for every document with a duplicate.

    Rows that share a key are reduced to one. Rows that definitely have no decision pass through without a shuffle.
    """
    decisions = materialize(decisions.select("key", "kept"))
    keyed = docs.select(document_key().alias("key"), struct("*").alias("document"))
    flagged = flag_duplicate_candidates(
        keyed, "key.checksum", decisions.select("key.checksum")
    )
    deduplicated = first_per_key(
        flagged.filter("is_suspect"),
        ["key"],
        [to_json(col("document").dropFields("text"))],
    )
    retained = deduplicated.join(
        decisions.filter("NOT kept").select("key").distinct(), "key", "left_anti"
    )
    return flagged.filter("NOT is_suspect").unionByName(retained).select("document.*")
