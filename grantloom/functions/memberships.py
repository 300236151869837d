"""Convert between membership tables and columns of PHP-serialized arrays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    expr,
    posexplode_outer,
)

from grantloom.functions.helpers import register_helpers
from grantloom.operators.frames import with_columns_evaluated_once
from grantloom.operators.joins import lookup_join

# The meta key under which the content site stores a user's roles.
CAPABILITIES_KEY = "wp_capabilities"


def with_decoded_names(
    df: DataFrame, column: str, *, strict: bool = False
) -> DataFrame:
    """Replace ``column`` with ``names``, its sorted string keys. Malformed values yield null, or fail if ``strict``."""
    register_helpers(df.sparkSession)
    names = call_function("php_keys" if strict else "try_php_keys", column)
    return with_columns_evaluated_once(df, {"names": names}).drop(column)


def filter_capability_rows(usermeta: DataFrame) -> DataFrame:
    """Filter user metadata to the rows that store roles."""
    return usermeta.filter(col("meta_key") == CAPABILITIES_KEY).drop("meta_key")


def explode_memberships(
    df: DataFrame, column: str, *, strict: bool = False
) -> DataFrame:
    """Explode the serialized ``column`` into one row per name, with ``entry_no``, ``role_name`` and ``outcome``.

    A value with no names still produces a row, with outcome ``empty`` or ``malformed`` instead of ``ok``.
    With ``strict``, a malformed value fails the job.
    """
    other_cols = [name for name in df.columns if name != column]
    decoded = with_decoded_names(df, column, strict=strict).withColumn(
        "outcome",
        expr(
            "CASE WHEN names IS NULL THEN 'malformed' WHEN size(names) = 0 THEN 'empty' ELSE 'ok' END"
        ),
    )
    exploded = decoded.select(
        *other_cols, posexplode_outer("names").alias("entry_no", "role_name"), "outcome"
    )
    return exploded.fillna({"entry_no": 0})


def serialize_memberships(
    principals: DataFrame, memberships: DataFrame, join_key: str, name_col: str
) -> DataFrame:
    """Add ``role_count`` and ``serialized``, a PHP array of each principal's distinct membership names.

    The output stores all of a principal's names in one value, so they must be aggregated into a set. Duplicates and
    memberships with no match in ``principals`` are never collected.
    """
    register_helpers(principals.sparkSession)
    matched_memberships = lookup_join(
        memberships, principals.select(join_key), join_key, "left_semi"
    )
    name_sets = matched_memberships.groupBy(join_key).agg(
        collect_set(name_col).alias("_names")
    )
    joined = principals.join(name_sets, join_key, "left").withColumn(
        "_names", expr("coalesce(_names, array())")
    )
    serialized = joined.selectExpr(
        "*", "bigint(size(_names)) AS role_count", "php_array(_names) AS serialized"
    )
    return serialized.drop("_names")
