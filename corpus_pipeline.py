"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, then sequence packing.

Each stage takes ``(spark, docs, folder)``. Its output is written to Parquet and read back as the next stage's input.
All stages process texts without truncation and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from grantloom.llm.exact_dedup import drop_exact_duplicates
from grantloom.llm.language_id import fit_language_model, filter_by_language_score
from grantloom.llm.packing import pack_documents
from grantloom.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    WORD_TOKENIZER,
    get_tokenizer_path,
)
from grantloom.llm.simhash import drop_near_duplicates
from grantloom.llm.tables import read_corpus_table
from grantloom.storage.scratch import new_scratch_path, write_table

# Low enough to keep a document that is half in one language and half in another.
MIN_LANGUAGE_SCORE = 0.4


def filter_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the labelled training data.

    All columns are preserved, and duplicate rows are kept or dropped together. With no labels, any text with a letter
    is kept. About 100 labelled documents are needed to separate the trained languages from other languages and noise.
    """
    return filter_by_language_score(docs, fit_language_model(docs), MIN_LANGUAGE_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate by exact text, keeping the full row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep_largest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the full row with the smallest ID in each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack documents into sequences, returning each document's chunks with their token IDs and sequence positions.

    Null text yields only the end-of-document token. Rows with the same ID and tokens are packed once.
    """
    return pack_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to ``output/<stage name>``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output = output or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
