"""Mapping rows to resources and their traits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    expr,
    lit,
    map_from_arrays,
    struct,
)

from grantloom.functions import vocabulary
from grantloom.functions.coercion import ExpressionCoercer
from grantloom.functions.helpers import register_helpers
from grantloom.mapping.schemas import TRAIT_COLUMNS
from grantloom.operators.ordered import first_per_key
from grantloom.plans.spec import AppTrait, Listing, ResourceMapping, Trait, UserTrait

# Sort columns that determine which row is kept when deduplicating by resource ID.
CANDIDATE_ORDER = ("_priority", "_content")


def map_resources(
    df: DataFrame,
    resource_type: str,
    mapping: ResourceMapping,
    *extra_cols: Column | str,
) -> DataFrame:
    """Map each row to a resource and append ``extra_cols``. Unmapped fields are null."""
    register_helpers(df.sparkSession)
    coercer = ExpressionCoercer(df)
    trait_name, trait = next(iter(mapping.traits().items()), (None, None))
    trait_fields = _trait_fields(coercer, trait) if trait else {}
    null_col = lit(None)
    return df.select(
        lit(resource_type).alias("resource_type"),
        coercer.text(mapping.id).alias("resource_id"),
        coercer.text(mapping.display_name).alias("display_name"),
        coercer.text(mapping.description).alias("description"),
        lit(trait_name).cast("string").alias("trait"),
        *(
            trait_fields.get(name, null_col).cast(data_type).alias(name)
            for name, data_type in TRAIT_COLUMNS.items()
        ),
        *extra_cols,
    )


def list_resources(df: DataFrame, resource_type: str, listing: Listing) -> DataFrame:
    """Return one resource per ID from the rows that the listing does not skip.

    Rows are deduplicated before the other fields are computed. Ties in ``prefer`` are broken by a content hash,
    so the result does not depend on input order.
    """
    df = _with_candidate_order(df, listing)
    if not listing.unique:
        df = first_per_key(
            df.withColumn("_id", ExpressionCoercer(df).text(listing.map.id)),
            ["_id"],
            CANDIDATE_ORDER,
        )
    return map_resources(df, resource_type, listing.map)


def resource_candidates(
    df: DataFrame, resource_type: str, listing: Listing, keep: Sequence[str]
) -> DataFrame:
    """Map non-skipped rows to resources, appending ``CANDIDATE_ORDER`` and ``keep`` (not used for tie-breaking)."""
    return map_resources(
        _with_candidate_order(df, listing, keep),
        resource_type,
        listing.map,
        *CANDIDATE_ORDER,
        *keep,
    )


def _with_candidate_order(
    df: DataFrame, listing: Listing, exclude_from_hash: Sequence[str] = ()
) -> DataFrame:
    register_helpers(df.sparkSession)
    if listing.skip_if:
        df = df.filter(ExpressionCoercer(df).not_skipped(listing.skip_if))
    hash_input = (
        f"* EXCEPT ({', '.join(exclude_from_hash)})" if exclude_from_hash else "*"
    )
    order_exprs = (listing.prefer or "0", f"xxhash64(string(struct({hash_input})))")
    return df.withColumns(
        dict(zip(CANDIDATE_ORDER, map(expr, order_exprs), strict=True))
    )


def _trait_fields(coercer: ExpressionCoercer, trait: Trait) -> dict[str, Column]:
    fields = _user_fields(coercer, trait) if isinstance(trait, UserTrait) else {}
    if isinstance(trait, AppTrait) and trait.help_url:
        fields["help_url"] = coercer.text(trait.help_url)
    if trait.profile:
        values = array(*map(coercer.text, trait.profile.values()))
        fields["profile"] = map_from_arrays(lit(list(trait.profile)), values)
    return fields


def _user_fields(coercer: ExpressionCoercer, user: UserTrait) -> dict[str, Column]:
    fields = {"account_type": vocabulary.account_type(coercer.text(user.account_type))}
    emails = [
        struct(
            coercer.text(email).alias("address"), lit(index == 0).alias("is_primary")
        )
        for index, email in enumerate(user.emails)
    ]
    if emails:
        fields["emails"] = F.filter(
            array(*emails), lambda email: email["address"] != ""
        )
    if user.status:
        fields["status"] = vocabulary.normalize_user_status(coercer.text(user.status))
        fields["status_details"] = coercer.text(user.status_details)
    if user.login:
        fields["login"] = coercer.text(user.login)
        fields["login_aliases"] = array_remove(
            array(*map(coercer.text, user.login_aliases)), ""
        )
    return fields
