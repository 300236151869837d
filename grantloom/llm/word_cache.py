"""Cache token IDs per Python worker. Most words in a corpus are repeats, so this avoids most encoding work."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from grantloom.llm.batches import lengths_to_offsets

TOKEN_IDS_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 1_000


class WordCache:
    """Cache of token IDs by word. When full, it evicts the newest half, because frequent words tend to appear early."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Encode each text, given as a list of words, into a flat list of token IDs."""
        return encode_distinct(texts, self._ids_of)

    def _ids_of(self, distinct_words: pa.StringArray) -> pa.ListArray:
        # Build the hash table from the batch's distinct words rather than from the much larger cache.
        batch_indices = pc.index_in(self._words, value_set=distinct_words)
        hit_indices = batch_indices.drop_null().to_numpy()
        is_miss = np.ones(len(distinct_words), bool)
        is_miss[hit_indices] = False
        misses = distinct_words.filter(is_miss)
        chunks = (
            misses[start : start + WORDS_PER_CALL]
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        encoded = (
            pa.array(
                self._encode_words(chunk.to_numpy(zero_copy_only=False).tolist()),
                TOKEN_IDS_TYPE,
            )
            for chunk in chunks
        )
        new_ids = pa.concat_arrays([pa.array([], TOKEN_IDS_TYPE), *encoded])
        token_ids = pa.concat_arrays(
            [*self._ids.filter(batch_indices.is_valid()).chunks, new_ids]
        )

        if len(misses):
            self._words = pa.chunked_array([*self._words.chunks, misses])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return token_ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )


def encode_distinct(
    texts: pa.ListArray, get_token_ids: Callable[[pa.StringArray], pa.ListArray]
) -> pa.ListArray:
    """Encode each word list into a flat list of token IDs, calling ``get_token_ids`` once on the distinct words."""
    dict_encoded = texts.flatten().dictionary_encode()
    ids_per_word = get_token_ids(dict_encoded.dictionary).take(dict_encoded.indices)
    offsets = ids_per_word.offsets.to_numpy()[
        lengths_to_offsets(texts.value_lengths().to_numpy())
    ]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids_per_word.values)


def broadcast_vocabulary[Loaded](
    spark: SparkSession, path: str, load: Callable[[bytes], Loaded]
) -> Callable[[], Loaded]:
    """Broadcast a local vocabulary file and return a getter that tasks call to lazily parse it with ``load``.

    Python workers retain broadcast values across tasks, so the loaded object and its cache are reused too.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_load() -> Loaded:
        if "loaded" not in broadcast.value:
            broadcast.value["loaded"] = load(broadcast.value["content"])
        return broadcast.value["loaded"]

    return get_or_load
