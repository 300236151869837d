"""Helpers for building small test corpora."""

from pyspark.sql.functions import lit

from grantloom.llm.tables import SCHEMAS
from tests.support import make_df

# Synthetic edge cases for tokenization and hashing. Some are deliberately garbled.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "  lead and trail  ",
    "line\n\n break \nhere\r\n",
    "É ß İ é ́x  nb sp\u0085 \x1c ΟΔΟΣ",
    "日本語のテキスト 😀😀 \U0010fffd � \x00",
    "▁ a▁b ▁▁ <s> <unk> <0x41> x<|endoftext|>y it's 'll 12345",
    " " * 37 + "x" + " " * 18,
    "a" * 5_000,
    "Long text, again and again. " * 12_000,
]


def documents(spark, rows):
    """Build a documents DataFrame from tuples that start with the document ID and text."""
    return make_df(spark, SCHEMAS["documents"], rows)


def with_clashing_columns(df, *column_names):
    """Add the given columns, plus columns whose names collide with those the operators use internally."""
    internal_names = (
        "key",
        "document",
        "size",
        "rank",
        "checksum",
        "digest",
        "piece",
        "_slice",
        "_word",
        "is_suspect",
        "a.b",
    )
    return df.withColumns(dict.fromkeys((*internal_names, *column_names), lit("extra")))
