"""Tests for the priority-queue encoder against the sentencepiece library run on full texts."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from grantloom.llm import queries
from grantloom.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from grantloom.llm.word_cache import WordCache
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import column, make_df, rows


@pytest.fixture(scope="module")
def model():
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def codec(model):
    return SentencePieceCodec(Path(model).read_bytes())


def test_query_matches_sentencepiece(spark, corpus, corpus_texts, library):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    encoded = [(doc_id, library.encode(text)) for doc_id, text in corpus_texts.items()]
    expected = [
        (n, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for n, ids in encoded
    ]
    assert rows(queries.piece_round_trips(spark, corpus)) == expected


def test_edge_case_round_trips_match_sentencepiece(
    spark, like_a_cluster, model, library
):
    records = list(enumerate(EDGE_CASE_TEXTS)) * 2
    encoded_df = encode_pieces(
        with_clashing_columns(documents(spark, records), "ids", "decoded"), model
    )
    expected = sorted(
        (n, ids, library.decode(ids) or "")
        for n, text in records
        for ids in [library.encode(text or "")]
    )
    assert (
        rows(decode_pieces(encoded_df, model), "doc_id", "ids", "decoded") == expected
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("  \n\t▁aaeeinrstth.=-é日") | st.text(), max_size=5))
def test_encoding_of_arbitrary_text_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_raises_on_mismatch_with_sentencepiece(model, monkeypatch):
    monkeypatch.setattr(
        SentencePieceCodec, "_merged_symbols", lambda self, word: list(word)
    )
    with pytest.raises(ValueError, match="differently"):
        SentencePieceCodec(Path(model).read_bytes()).encode(pa.array(["hello"]))


def test_decoding_ignores_null_ids(spark, model, library):
    ids_df = make_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([None],), ([None, *library.encode("ok")],)],
    )
    assert column(decode_pieces(ids_df, model), "decoded") == ["", "", "", "ok"]


def test_empty_input_returns_no_rows(spark, model):
    assert round_trip_pieces(documents(spark, []), model).collect() == []


def test_cache_eviction_does_not_change_token_ids():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    cache = WordCache(encode_words, max_bytes=200)
    for texts in (
        [["the", "a", "the"], []],
        [[str(n) for n in range(50)], ["a"]],
        [["the", "49"]],
    ):
        assert cache.encode(pa.array(texts)).to_pylist() == [
            list("".join(words).encode()) for words in texts
        ]
    assert (cache_misses.count("the"), cache_misses.count("49")) == (1, 2)
