"""Pack tokenized documents into fixed-length sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split. Spark builds a histogram of chunk lengths, a cutting-stock solver
turns it into packing patterns, and chunks of each length are ranked by document and assigned to the patterns' slots.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    expr,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from grantloom.llm.batches import (
    limit_batch_bytes,
    lengths_to_offsets,
    get_segment_positions,
    iter_text_slices,
)
from grantloom.llm.cutting_stock import solve_cutting_stock
from grantloom.llm.word_cache import (
    TOKEN_IDS_TYPE,
    WordCache,
    encode_distinct,
    broadcast_vocabulary,
)
from grantloom.operators.frames import constant_table
from grantloom.operators.ordered import running_sum, with_running_aggregates
from grantloom.storage.scratch import materialize

CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Run ``chunk_documents`` and add each chunk's ``sequence_id`` and ``offset`` from ``assign_chunks_to_sequences``.

    Texts are tokenized twice, once for lengths and once for token IDs, because that is cheaper than storing the IDs.
    Rows are deduplicated on document ID and tokens. An empty input returns an empty DataFrame.
    """
    join_key = concat_ws(" ", "doc_id", "start", "doc_tokens", xxhash64("ids"))
    chunks = chunk_documents(docs, tokenizer_path, eos_id, capacity).withColumn(
        "key", join_key
    )
    lengths = chunks.select("key", "doc_id", "length").distinct()
    assignments = assign_chunks_to_sequences(
        lengths, ["doc_id", "key"], capacity
    ).select("key", "sequence_id", "offset")
    return chunks.dropDuplicates(["key"]).join(assignments, "key").drop("key")


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split every ``capacity`` tokens into ``CHUNK_SCHEMA`` rows.

    ``ids`` holds little-endian unsigned 32-bit integers. Null or empty text yields only ``eos_id``. Rows are chunked
    independently, even if ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    get_tokenizer = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, TextTokenizer
    )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"]):
                yield _build_chunk_batch(
                    batch["doc_id"][offset : offset + len(texts)],
                    get_tokenizer().encode(texts),
                    eos_id,
                    capacity,
                )
                offset += len(texts)

    limit_batch_bytes(docs.sparkSession)
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        chunk_partition, CHUNK_SCHEMA
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, order_by: list[str], capacity: int = 4096, max_buckets: int = 512
) -> DataFrame:
    """Assign chunks by ``length``, adding or replacing ``sequence_id`` and ``offset`` (both contiguous from 0).

    Lengths must be between 1 and ``capacity``. They are rounded up into at most ``max_buckets`` equal-width buckets,
    which bounds the size of the histogram, the linear program and the broadcast plan. Within a bucket, chunks are
    ranked by ``order_by``, with ties broken arbitrarily. An empty input returns an empty DataFrame.
    """
    n_buckets = min(max_buckets, capacity)
    bucket_expr = expr(f"int((length * {n_buckets}L + {capacity - 1}) div {capacity})")
    bucketed = materialize(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("piece"), bucket_expr.alias("size")
        )
    )
    demand = np.zeros(n_buckets, np.int64)
    for bucket, count in (
        bucketed.groupBy(expr(f"if(size BETWEEN 1 AND {n_buckets}, size, 0)"))
        .count()
        .collect()
    ):
        if not bucket:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        demand[bucket - 1] = count

    slots = constant_table(
        chunks.sparkSession,
        "size int, first_rank bigint, last_rank bigint, first_sequence bigint, per_sequence int",
        list(_iter_plan_slots(solve_cutting_stock(demand), n_buckets)),
    )
    sort_columns = [col("piece")[name] for name in order_by]
    ranked = with_running_aggregates(
        bucketed, ["size"], sort_columns, rank=running_sum("1L")
    )
    matched = ranked.join(broadcast(slots), "size").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    assigned = matched.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    running_window = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("size"), "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.sum("piece.length").over(running_window) - col("piece.length")
    return assigned.select("piece.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Aggregate ``pack_documents`` output by ``sequence_id`` into ``pieces``, ``n_tokens`` and padded ``ids``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        expr(
            "array_sort(collect_list(struct(offset, doc_id, start, length, ids))) AS parts"
        ),
        F.sum("length").alias("n_tokens"),
    )
    pad_hex = np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()
    padding_expr = f"unhex(repeat('{pad_hex}', int(if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens))))"
    return sequences.selectExpr(
        "sequence_id",
        "transform(parts, p -> struct(p.doc_id AS doc_id, p.start AS start, p.length AS length)) AS pieces",
        "n_tokens",
        f"concat(aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)), {padding_expr}) AS ids",
    )


class TextTokenizer:
    """Wrapper around a serialized ``tokenizers`` tokenizer, with word-level caching.

    If probe texts show that the tokenizer drops whitespace, ignores case and splits punctuation from words, each
    distinct normalized word is encoded only once. Otherwise each text is passed to the tokenizer in full.
    """

    def __init__(self, tokenizer_json: bytes):
        # Each Spark task has a single core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_each)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = [
            " It's a\n\nBig,\t12 \x0b\x0c\r(c)  Word. ",
            *(f"{token} {token.swapcase()}." for token in added_tokens),
        ]
        self._is_wordwise = self._encode_by_word(
            pa.array(probe_texts)
        ).to_pylist() == self._encode_each(probe_texts)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token IDs of each text, without adding special tokens."""
        if self._is_wordwise:
            return self._encode_by_word(texts)
        return pa.array(
            (self._encode_each([text])[0] for text in texts.to_pylist()), TOKEN_IDS_TYPE
        )

    def _encode_by_word(self, texts: pa.StringArray) -> pa.ListArray:
        return encode_distinct(
            pc.ascii_split_whitespace(texts),
            lambda words: self._cache.encode(_normalize_words(words)),
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _normalize_words(words: pa.StringArray) -> pa.ListArray:
    """ASCII-lowercase alphabetic words and split off a trailing period or comma. Other words are left unchanged.

    The last letter must be Latin-1, as some other letters normalize to end in a mark that merges with the punctuation.
    """
    has_latin1_ending = pc.match_substring_regex(words, r"[A-Za-zÀ-ÿ][.,]?\z")
    can_normalize = pc.and_(
        pc.utf8_is_alpha(pc.ascii_rtrim(words, ".,")), has_latin1_ending
    )
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.split_pattern(pc.if_else(can_normalize, normalized, words), " ")


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    token_counts = token_ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.flatten().to_numpy().view(TOKEN_ID_DTYPE),
        np.cumsum(token_counts),
        eos_id,
    )
    doc_idx, chunk_idx = get_segment_positions(token_counts // capacity + 1)
    doc_tokens = token_counts[doc_idx] + 1
    starts = chunk_idx * capacity
    lengths = np.minimum(capacity, doc_tokens - starts)
    byte_offsets = (lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    ids = pa.Array.from_buffers(
        pa.binary(),
        len(doc_idx),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)],
    )
    column_names = [column.split()[0] for column in CHUNK_SCHEMA.split(", ")]
    return pa.record_batch(
        [doc_ids.take(doc_idx), starts, lengths, doc_tokens, ids], column_names
    )


def _iter_plan_slots(
    plan: list[tuple[np.ndarray, int]], n_buckets: int
) -> Iterator[dict[str, int]]:
    """Yield the range of chunk ranks assigned to each pattern's sequences, per length bucket in the pattern."""
    assigned_counts = [0] * n_buckets
    first_sequence = 0
    for pattern, n_sequences in plan:
        for bucket_idx in np.flatnonzero(pattern).tolist():
            first_rank = assigned_counts[bucket_idx] + 1
            per_sequence = int(pattern[bucket_idx])
            assigned_counts[bucket_idx] += n_sequences * per_sequence
            yield {
                "size": bucket_idx + 1,
                "first_rank": first_rank,
                "last_rank": assigned_counts[bucket_idx],
                "first_sequence": first_sequence,
                "per_sequence": per_sequence,
            }
        first_sequence += n_sequences
