"""Canonical values for user status, account type and entitlement purpose."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, try_element_at, when

from grantloom.operators.frames import typed_literal

# Canonical term -> aliases used in source data.
STATUS_ALIASES = {
    "enabled": ("active", "enabled"),
    "disabled": ("disabled", "inactive", "suspended", "locked"),
    "deleted": ("deleted",),
}
ACCOUNT_TYPE_ALIASES = {
    "human": ("user", "human"),
    "service": ("service",),
    "system": ("system",),
}
PURPOSES = ("assignment", "permission")
UNSPECIFIED = "unspecified"


def _lookup_canonical_term(
    value: Column | str, aliases_by_term: Mapping[str, Sequence[str]]
) -> Column:
    term_by_alias = {
        alias: term for term, aliases in aliases_by_term.items() for alias in aliases
    }
    return try_element_at(
        typed_literal(term_by_alias, "map<string,string>"), lower(value)
    )


def normalize_user_status(value: Column | str) -> Column:
    """Map a value to its canonical status, ignoring case. Unknown values and nulls become ``unspecified``."""
    return coalesce(_lookup_canonical_term(value, STATUS_ALIASES), lit(UNSPECIFIED))


def normalize_account_type(value: Column | str) -> Column:
    """Map a value to its canonical account type, ignoring case. Unknown values become null."""
    return _lookup_canonical_term(value, ACCOUNT_TYPE_ALIASES)


def account_type(value: Column | str) -> Column:
    """Return the canonical account type, defaulting to ``human`` if it is unknown."""
    return coalesce(normalize_account_type(value), lit("human"))


def purpose(value: Column) -> Column:
    """Return the value if it exactly matches a known purpose, otherwise ``unspecified``."""
    return when(value.isin(*PURPOSES), value).otherwise(UNSPECIFIED)
