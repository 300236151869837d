"""Build entitlement and grant IDs, and normalize emails and logins for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    size,
    split,
    substring_index,
    trim,
    when,
)

ENTITLEMENT_PARTS = ("resource_type", "resource_id", "entitlement_key")
GRANT_PARTS = (*ENTITLEMENT_PARTS, "principal_type", "principal_id")


def entitlement_id() -> Column:
    """Build the ``type:resource:key`` ID from the ``ENTITLEMENT_PARTS`` columns."""
    return concat_ws(":", *ENTITLEMENT_PARTS).alias("entitlement_id")


def grant_id() -> Column:
    """Build the grant ID from the ``GRANT_PARTS`` columns: the entitlement ID, then the principal type and ID."""
    return concat_ws(":", *GRANT_PARTS).alias("grant_id")


def split_entitlement_id(identifier: Column | str) -> dict[str, Column]:
    """Split an entitlement ID on its first two colons. All three parts are null if it has fewer than two colons."""
    parts = split(identifier, ":", 3)
    has_all_parts = size(parts) == 3
    return {
        name: when(has_all_parts, get(parts, index))
        for index, name in enumerate(ENTITLEMENT_PARTS)
    }


def normalize_contact(contact: Column | str) -> Column:
    """Trim and lowercase an email or login, returning null if the result is empty."""
    return nullif(lower(trim(contact)), lit(""))


def mailbox(email: Column | str) -> Column:
    """Return the local part of an email (before the first ``@``), or the whole string if it has no ``@``."""
    return substring_index(email, "@", 1)
