"""Resolve accounts into identities using shared emails and logins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, concat, count, lit

from grantloom.functions.identifiers import normalize_contact
from grantloom.operators.frames import explode_non_null
from grantloom.operators.graphs import connected_components
from grantloom.operators.joins import lookup_join
from grantloom.storage.scratch import materialize


def extract_account_identifiers(
    df: DataFrame,
    system: str,
    key_col: str,
    emails: Sequence[Column | str],
    logins: Sequence[Column | str],
) -> DataFrame:
    """Return each account's ``account_key`` and ``identifiers``, type-prefixed so emails never match logins."""
    identifiers = [
        concat(lit(f"{identifier_type}:"), normalize_contact(column))
        for identifier_type, columns in (("email", emails), ("login", logins))
        for column in columns
    ]
    return df.select(
        concat(lit(f"{system}:"), col(key_col).cast("string")).alias("account_key"),
        array_distinct(array(*identifiers)).alias("identifiers"),
    )


def resolve_identities(accounts: DataFrame, max_frequency: int = 10) -> DataFrame:
    """Link accounts by shared identifiers and use each connected component's smallest key as its identity ID.

    Identifiers shared by more than ``max_frequency`` accounts, such as team mailboxes, are ignored.
    """
    identifiers = materialize(
        explode_non_null(accounts, "identifier", col("identifiers")).drop("identifiers")
    )
    stats = identifiers.groupBy("identifier").agg(
        F.min("account_key").alias("target"), count("*").alias("sharing")
    )
    # Linking to each identifier's smallest account key connects all its accounts with only one edge per account.
    links = lookup_join(
        identifiers,
        stats.filter(f"sharing BETWEEN 2 AND {max_frequency}"),
        "identifier",
    )
    edges = materialize(
        links.filter("account_key <> target").selectExpr(
            "account_key AS source", "target"
        )
    )

    members = materialize(
        connected_components(edges).withColumnRenamed("node", "account_key")
    )
    components = members.groupBy("component").agg(
        F.min("account_key").alias("first"), count("*").alias("size")
    )
    return accounts.join(
        lookup_join(members, components, "component"), "account_key", "left"
    ).selectExpr(
        "account_key",
        "coalesce(first, account_key) AS identity_id",
        "coalesce(size, 1) AS identity_size",
    )
