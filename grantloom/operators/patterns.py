"""Substring and wildcard joins backed by an inverted q-gram index.

A matching text contains every q-gram of the pattern's literal segments, so each distinct pattern is tested only against
texts that contain its rarest q-gram. The q-grams are byte sequences that include start and end sentinels. Several sizes
are used so that short segments still yield a q-gram and long segments yield a selective one. A pattern with no literals
constrains only the length and is evaluated with an interval join.

Every join accepts ``on``, an optional string equi-join key present on both sides. Q-grams are scoped to each key value.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sequence,
    split,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from grantloom.operators.frames import typed_literal, explode_non_null
from grantloom.operators.intervals import Bound, range_join
from grantloom.operators.joins import lookup_join
from grantloom.storage.scratch import materialize, materialize_measuring

# Powers of two, so a set of sizes can be stored as a bitmask.
GRAM_SIZES = (1, 2, 4, 8, 16)
# A frequent q-gram's posting list is salted into blocks of about this many texts, each with its own join key.
BLOCK_TEXTS = 1_000
# Sentinel bytes that never occur in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
_ANY_LENGTH = 2**31 - 1


class _PatternSyntax(NamedTuple):
    """A pattern's match criteria: binary literal ``pieces``, length bounds, and a ``fits`` predicate using ``test``."""

    pieces: Column
    shortest: Column
    longest: Column
    test: Column
    fits: Column


def substring_join(
    texts: DataFrame, text: str, parts: DataFrame, part: str, on: str | None = None
) -> DataFrame:
    """Join rows where ``text`` contains ``part``, returning the columns of both sides.

    All characters are literal. The empty string matches every text, and nulls never match.
    """
    return _pattern_join(texts, text, parts, part, _literal_syntax("contains"), on)


def prefix_join(
    texts: DataFrame, text: str, parts: DataFrame, part: str, on: str | None = None
) -> DataFrame:
    """Like ``substring_join``, but ``text`` must start with ``part``."""
    return _pattern_join(
        texts, text, parts, part, _literal_syntax("startswith", before=_START), on
    )


def suffix_join(
    texts: DataFrame, text: str, parts: DataFrame, part: str, on: str | None = None
) -> DataFrame:
    """Like ``substring_join``, but ``text`` must end with ``part``."""
    return _pattern_join(
        texts, text, parts, part, _literal_syntax("endswith", after=_END), on
    )


def wildcard_join(
    texts: DataFrame,
    text: str,
    patterns: DataFrame,
    pattern: str,
    on: str | None = None,
) -> DataFrame:
    """Join rows where the entire ``text`` matches ``pattern``, returning the columns of both sides.

    ``%`` matches any string and ``_`` one code point. Everything else, including backslash, is literal. Nulls never match.
    """
    pattern_col = col("pattern")
    literals = split(pattern_col, "[%_]+")

    def add_sentinels(literal: Column, index: Column) -> Column:
        start = when(index == 0, _START).otherwise(b"")
        end = when(index == F.size(literals) - 1, _END).otherwise(b"")
        return when(literal != "", concat(start, literal.cast("binary"), end))

    min_length = length(replace(pattern_col, lit("%")))
    max_length = when(pattern_col.contains("%"), _ANY_LENGTH).otherwise(min_length)
    segments = array_compact(transform(literals, add_sentinels))
    syntax = _PatternSyntax(
        segments,
        min_length,
        max_length,
        _like_to_regex(pattern_col),
        expr("text RLIKE test"),
    )
    return _pattern_join(texts, text, patterns, pattern, syntax, on)


def _literal_syntax(
    sql_function: str, before: bytes = b"", after: bytes = b""
) -> _PatternSyntax:
    """Build the syntax for a single literal wrapped in the given sentinels and matched with ``sql_function``."""
    pattern = col("pattern")
    segment = when(
        pattern != "", concat(lit(before), pattern.cast("binary"), lit(after))
    )
    is_match = expr(f"{sql_function}(text, test)")
    return _PatternSyntax(
        array_compact(array(segment)),
        length(pattern),
        lit(_ANY_LENGTH),
        pattern,
        is_match,
    )


def _like_to_regex(pattern: Column) -> Column:
    """Convert a LIKE pattern to a regex, using atomic groups between ``%`` wildcards to prevent backtracking."""
    escaped = translate(
        regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0"), "_", "."
    )
    atomic = regexp_replace(escaped, "%++([^%]++)(?=%)", "(?>.*?$1)")
    return concat(lit(r"(?s)\A"), regexp_replace(atomic, "%+", ".*"), lit(r"\z"))


def _pattern_join(
    texts: DataFrame,
    text: str,
    patterns: DataFrame,
    pattern: str,
    syntax: _PatternSyntax,
    on: str | None,
) -> DataFrame:
    corpus = materialize(
        _distinct_with_ids(texts, text, "text", on).withColumn("length", length("text"))
    )
    criteria = {
        name: column for name, column in syntax._asdict().items() if name != "fits"
    }
    queries = _distinct_with_ids(patterns, pattern, "pattern", on).withColumns(criteria)
    sizes = aggregate(
        "pieces", lit(0), lambda mask, segment: mask.bitwiseOR(_gram_size(segment))
    )
    queries, metrics = materialize_measuring(
        queries.withColumn("sizes", sizes),
        used_sizes="coalesce(bit_or(sizes), 0)",
        without_literal="count_if(sizes = 0)",
    )
    candidates = _candidates(
        corpus, queries, [size for size in GRAM_SIZES if size & metrics["used_sizes"]]
    )
    keys = [on] if on else []
    columns = [
        col("text").alias(text),
        col("pattern").alias(pattern),
        *(col("scope").alias(key) for key in keys),
    ]
    pairs = candidates.filter(
        expr("length BETWEEN shortest AND longest") & syntax.fits
    ).select(columns)
    if metrics["without_literal"]:
        by_length = range_join(
            corpus,
            "length",
            queries.filter("sizes = 0"),
            Bound("shortest"),
            Bound("longest"),
            "scope",
        )
        pairs = pairs.union(by_length.select(columns))
    return lookup_join(
        patterns, lookup_join(texts, pairs, [text, *keys]), [pattern, *keys]
    )


def _distinct_with_ids(
    rows: DataFrame, column: str, name: str, on: str | None
) -> DataFrame:
    distinct = (
        rows.select(column, on or lit("")).toDF(name, "scope").dropna().distinct()
    )
    return distinct.withColumn(f"{name}_no", monotonically_increasing_id())


def _gram_size(segment: Column) -> Column:
    return greatest(*(when(length(segment) >= size, size) for size in GRAM_SIZES))


def _qgram_hashes(data: Column, size: Column) -> Column:
    """Hash the distinct q-grams of length ``size`` with the row's scope. Return null if ``data`` is too short."""
    starts = when(length(data) >= size, sequence(lit(1), length(data) - size + 1))
    return array_distinct(
        transform(starts, lambda start: xxhash64("scope", substring(data, start, size)))
    )


def _candidates(known: DataFrame, asked: DataFrame, sizes: list[int]) -> DataFrame:
    """Pair each pattern with the texts containing its rarest q-gram. Only q-grams used by a pattern are indexed."""
    segments = asked.selectExpr(
        "pattern_no", "scope", "explode(pieces) AS piece"
    ).withColumn("size", _gram_size("piece"))
    grams = explode_non_null(
        segments, "gram", _qgram_hashes(col("piece"), col("size"))
    ).select("pattern_no", "gram")
    padded = concat(lit(_START), col("text").cast("binary"), lit(_END)).alias("marked")
    by_size = known.select(
        "text_no",
        "scope",
        padded,
        explode(typed_literal(sizes, "array<int>")).alias("size"),
    )
    postings = explode_non_null(
        by_size, "gram", _qgram_hashes(col("marked"), col("size"))
    ).select("text_no", "gram")
    postings = materialize(
        lookup_join(postings, grams.select("gram").distinct(), "gram", "left_semi")
    )

    gram_counts = lookup_join(grams, postings.groupBy("gram").count(), "gram", "left")
    rarest = gram_counts.groupBy("pattern_no").agg(
        expr("min((coalesce(count, 0) AS texts, gram)) AS rarest")
    )
    num_blocks = f"ceil(rarest.texts / {BLOCK_TEXTS}) AS blocks"
    probe_grams = materialize(
        rarest.filter("rarest.texts > 0").selectExpr(
            "pattern_no", "rarest.gram", num_blocks
        )
    )

    probes = probe_grams.join(asked, "pattern_no").selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    )
    index = lookup_join(
        postings, probe_grams.select("gram", "blocks").distinct(), "gram"
    )
    index = index.selectExpr(
        "text_no", "gram", "pmod(xxhash64(text_no), blocks) AS block"
    ).join(known, "text_no")
    return lookup_join(probes, index, ["gram", "block", "scope"])
