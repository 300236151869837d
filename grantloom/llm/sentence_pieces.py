"""Encoding and decoding with a SentencePiece BPE vocabulary.

A word starts as single characters. A priority queue holds every adjacent pair of symbols that forms a piece, ordered
by highest score and then leftmost position, and pairs are merged until it is empty. In each Arrow batch, every word
encoded this way is validated against the sentencepiece library, and any mismatch fails the job.
"""

import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from grantloom.llm.batches import get_byte_view, text_udf
from grantloom.llm.word_cache import WordCache, broadcast_vocabulary

SPACE_MARK = "▁"
# A private-use character that never merges. Prepending it makes the library encode a word as it would mid-text.
BOUNDARY_SENTINEL = "\U0010fffd"


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add or replace the ``ids`` column with the piece IDs of the full ``text``, without BOS or EOS tokens.

    Null or empty text produces no IDs. Rows, including duplicates, are encoded independently and keep their other
    columns. Empty input returns an empty result. Each word is merged as a whole, so text without spaces takes about
    7 seconds and 200 MB per megabyte.
    """
    get_codec = broadcast_vocabulary(docs.sparkSession, model_path, SentencePieceCodec)
    return docs.withColumn(
        "ids",
        text_udf(lambda texts: get_codec().encode(texts), "array<int>")(col("text")),
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace the ``decoded`` column by decoding ``ids``. Null lists count as empty and null IDs are skipped."""
    get_codec = broadcast_vocabulary(df.sparkSession, model_path, SentencePieceCodec)
    return df.withColumn(
        "decoded", arrow_udf(lambda ids: get_codec().decode(ids), "string")(col("ids"))
    )


def round_trip_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Apply the equivalent of ``encode_pieces`` followed by ``decode_pieces`` in a single Python UDF."""
    get_codec = broadcast_vocabulary(docs.sparkSession, model_path, SentencePieceCodec)

    def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["ids", "decoded"]
        )

    result = text_udf(encode_and_decode, "ids array<int>, decoded string")(col("text"))
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class SentencePieceCodec:
    """A priority-queue BPE encoder paired with the sentencepiece library's decoder for one serialized model."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            n
            for n in range(processor.get_piece_size())
            if not any(check(n) for check in special_checks)
        ]
        self._ids = {processor.id_to_piece(n): n for n in normal_ids}
        score_ranks = {
            score: rank
            for rank, score in enumerate(
                sorted({*map(processor.get_score, normal_ids)}, reverse=True)
            )
        }
        self._ranks = {
            piece: score_ranks[processor.get_score(n)] for piece, n in self._ids.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not processor.is_byte(self._byte_ids[0]):
            raise ValueError("the vocabulary must fall back to bytes")
        if any(
            re.search(f"[^{SPACE_MARK}]{SPACE_MARK}|.\n|\n.", piece, re.DOTALL)
            for piece in self._ids
        ):
            raise ValueError("the vocabulary has pieces that span words or lines")
        self._cache = WordCache(self._encode_checked)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of piece IDs."""
        normalized = pa.array(
            [self._library.normalize(text) for text in texts.to_pylist()], pa.string()
        )
        return self._cache.encode(split_words(normalized))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of piece IDs to text."""
        non_null_ids = (
            row.values.drop_null().to_numpy() if row.is_valid else () for row in ids
        )
        return pa.array(
            [self._library.decode(row) if len(row) else "" for row in non_null_ids],
            pa.string(),
        )

    def encode_word(self, word: str) -> list[int]:
        """Encode one normalized word, using byte fallback for out-of-vocabulary characters."""
        encoded = []
        for symbol in self._merged_symbols(word):
            if symbol in self._ids:
                encoded.append(self._ids[symbol])
            else:
                encoded.extend(self._byte_ids[byte] for byte in symbol.encode())
        return encoded

    def _merged_symbols(self, word: str) -> list[str]:
        """Apply BPE merges. ``ends`` maps a symbol's start offset to its end, or to 0 once merged into its neighbor."""
        get_rank, size = self._ranks.get, len(word)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        initial_ranks = enumerate(map(get_rank, map(add, word, word[1:])))
        heap = [
            (rank, start, start + 2)
            for start, rank in initial_ranks
            if rank is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        return [
            word[start:end] for start, end in pairwise([0, *filter(None, ends[:size])])
        ]

    def _encode_checked(self, words: list[str]) -> list[list[int]]:
        encoded = [self.encode_word(word) for word in words]
        sentinel_ids, *prefixed_ids = self._library.encode(
            [BOUNDARY_SENTINEL, *(BOUNDARY_SENTINEL + word for word in words)],
            num_threads=1,
        )
        expected = [ids[len(sentinel_ids) :] for ids in prefixed_ids]
        if encoded != expected:
            word = next(
                word
                for word, ids, ref_ids in zip(words, encoded, expected, strict=True)
                if ids != ref_ids
            )
            raise ValueError(
                f"the sentencepiece library encodes {word!r} differently; is the model of the BPE type?"
            )
        return encoded


def split_words(normalized: pa.StringArray) -> pa.ListArray:
    """Split texts at boundaries no piece can span: before each run of space marks and on both sides of a newline."""
    data, offsets = get_byte_view(normalized)
    first, second, third = SPACE_MARK.encode()
    space_positions = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    newline_positions = np.flatnonzero(data == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = True
    is_boundary[space_positions + 3] = False
    is_boundary[np.concatenate([newline_positions, newline_positions + 1, offsets])] = (
        True
    )
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, offsets).astype(np.int32), words
    )
