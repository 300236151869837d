"""Fuzzy join on strings with an edit distance of one."""

from pyspark.sql import DataFrame

from grantloom.operators.joins import lookup_join


def join_on_single_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the pairs of strings that differ by one inserted, deleted or substituted code point.

    Each DataFrame has a single, differently named column of distinct strings. Two different strings are one edit apart
    if and only if deleting the same position from both makes them equal, or deleting a position from one gives the
    other. These deletions are the join key, so cost scales with string length and match count, not with all pairs.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    # Size estimates ignore that each string explodes into many rows, so hint a sort-merge join to prevent a broadcast.
    candidates = (
        _deletion_hashes(left, "left")
        .join(_deletion_hashes(right, "right").hint("merge"), "remainder")
        .filter("left_place = right_place OR left_place = 0 OR right_place = 0")
        .select("left_hash", "right_hash")
        .distinct()
    )
    for side, df in (("left", left), ("right", right)):
        hashed = df.selectExpr("*", f"xxhash64({df.columns[0]}) AS {side}_hash")
        candidates = lookup_join(candidates, hashed, f"{side}_hash")
    return candidates.filter(f"levenshtein({left_col}, {right_col}, 1) = 1").select(
        left_col, right_col
    )


def _deletion_hashes(df: DataFrame, side: str) -> DataFrame:
    """Hash every single-character deletion of each string; position 0 deletes nothing. Only hashes are shuffled."""
    (text_col,) = df.columns
    return df.selectExpr(
        text_col, f"explode(sequence(0, length({text_col}))) AS place"
    ).selectExpr(
        f"xxhash64(concat(left({text_col}, place - 1), substr({text_col}, place + 1))) AS remainder",
        f"place AS {side}_place",
        f"xxhash64({text_col}) AS {side}_hash",
    )
