"""SQL helper functions that mappings and queries can call by name.

``to_upper``, ``to_lower``
    Apply full, locale-independent Unicode case mapping.
``title_case``
    Apply Unicode title case. Hyphens and brackets are word boundaries; apostrophes and underscores are not.
``slugify``
    Lowercase and keep ASCII letters and digits, collapsing spaces, underscores or hyphens between them to one hyphen.
``php_array``
    Serialize a list as a PHP array that maps each distinct name to true.
``php_keys``, ``try_php_keys``
    Return the sorted string keys of a PHP-serialized array. Malformed input fails; the ``try_`` variant returns null.
``try_flag``
    Parse a boolean string, returning null if it is not recognized.
``path_prefixes``
    Return a slash-separated path and all its ancestors, for matching rows to everything under a scope.

These are Spark SQL functions, which the optimizer inlines. Spark does not allow them directly inside a generator,
a sort order or a lambda; select the result into a column first.
"""

import threading

from pyspark.sql import SparkSession

from grantloom.functions.coercion import FALSE_STRINGS, TRUE_STRINGS
from grantloom.functions.php_arrays import decode_sql, encode_sql

# Function name -> (parameter type, return type, SQL body). The parameter is always named ``input``.
_HELPERS = {
    "to_upper": ("string", "string", "upper(input)"),
    "to_lower": ("string", "string", "lower(input)"),
    "title_case": (
        "string",
        "string",
        "CAST(initcap(collate(input, 'UNICODE')) AS string)",
    ),
    "slugify": (
        "string",
        "string",
        "btrim(regexp_replace(regexp_replace(translate(lower(input), ' _', '--'), '[^a-z0-9-]', ''), '-+', '-'), '-')",
    ),
    "php_array": ("array<string>", "string", encode_sql("input")),
    "php_keys": ("string", "array<string>", decode_sql("input", strict=True)),
    "try_php_keys": ("string", "array<string>", decode_sql("input", strict=False)),
    "try_flag": (
        "string",
        "boolean",
        f"CASE WHEN input IN {TRUE_STRINGS} THEN true WHEN input IN {FALSE_STRINGS} THEN false END",
    ),
    "path_prefixes": (
        "string",
        "array<string>",
        "transform(split(input, '/'), (piece, level) -> substring_index(input, '/', level + 1))",
    ),
}

_REGISTRATION_LOCK = threading.Lock()


def register_helpers(spark: SparkSession) -> None:
    """Register the helpers as temporary SQL functions in the session. Repeated calls are cheap no-ops."""
    with _REGISTRATION_LOCK:
        if spark.catalog.functionExists(next(reversed(_HELPERS))):
            return
        for name, (arg_type, ret_type, body) in _HELPERS.items():
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(input {arg_type}) RETURNS {ret_type} RETURN {body}"
            )
