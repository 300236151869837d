"""Predefined queries, each of which applies one corpus operator to a full table in ``data_dir``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    sort_array,
    struct,
)

from grantloom.llm.chat import (
    make_content_part,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from grantloom.llm.exact_dedup import group_exact_duplicates
from grantloom.llm.fill_in_middle import apply_fill_in_middle, restore_text
from grantloom.llm.html_extraction import extract_main_text
from grantloom.llm.impact_search import build_index, quantize_vector, search
from grantloom.llm.kneser_ney import fit_ngrams, score_texts
from grantloom.llm.language_id import fit_language_model, identify_languages
from grantloom.llm.packing import chunk_documents, assign_chunks_to_sequences
from grantloom.llm.prefix_trie import Trie, compute_member_digests
from grantloom.llm.sentence_pieces import round_trip_pieces
from grantloom.llm.simhash import find_near_duplicate_groups
from grantloom.llm.substring_dedup import remove_duplicate_substrings
from grantloom.llm.tables import read_corpus_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 2


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold, out of ``num_folds``, that is held out from training."""
    return expr(f"crc32(cast(doc_id AS string)) % {num_folds} <=> 2")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication: the largest ID among identical texts."""
    groups = group_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep_largest=True
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbors for IDs divisible by 20, with embeddings quantized to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 64).alias("vector")
    )
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain ``text`` turns, parse the output, and hash each conversation and the text its loss mask selects.

    Partial SHA-256 digests cannot be combined, so unlike formatting, this collects each conversation into one row.
    """
    segments = format_conversations(
        turns.withColumn("parts", array(make_content_part("text", text=col("text"))))
    )
    parsed_segment = struct(
        "segment_no",
        parse_turns(col("text")).alias("turns"),
        concat_ws("", extract_loss_texts(col("text"), col("loss_spans"))).alias("loss"),
        length("text").alias("n_chars"),
    )
    short_convs = segments.filter("is_short").select(
        "conv_id", array(parsed_segment).alias("segments")
    )
    long_convs = (
        segments.filter("NOT is_short")
        .groupBy("conv_id")
        .agg(sort_array(collect_list(parsed_segment)))
    )
    concat_exprs = (
        "flatten(segments.turns) AS turns",
        "concat_ws('', segments.loss) AS loss",
    )
    conversations = short_convs.union(long_convs).selectExpr("*", *concat_exprs)
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(concat_ws('', transform(turns, t -> concat(t.role, '\n', t.text, '\n'))), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "aggregate(segments.n_chars, 0L, (sum, n) -> sum + n) AS formatted_chars",
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token IDs and the decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return round_trip_pieces(docs, model_path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's position and token ID checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = chunk_documents(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    chunk_checksums = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return assign_chunks_to_sequences(
        chunk_checksums, ["doc_id", "start", "ids_crc32"], SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a network trained with a quarter of the corpus held out."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood and perplexity under a trigram model trained with one seventh held out."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(7)
    )
    model = fit_ngrams(docs.filter("NOT held_out"), order=3)
    scored = score_texts(docs, model).withColumn(
        "train_tokens", lit(model.train_tokens).cast("bigint")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle form and split points, with digests of the output and restored text."""
    return apply_fill_in_middle(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_chars").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text("output", "form"), 256).alias("restored_sha256"),
    )


def build_trie_report(trie: Trie) -> DataFrame:
    """Return each trie node with a digest of the conversations that end at it."""
    nodes = trie.nodes.join(
        compute_member_digests(trie.ends), ["conv_id", "depth"], "left"
    )
    return nodes.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
