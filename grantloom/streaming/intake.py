"""Ingest the raw request stream into validated tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from grantloom.functions.identifiers import ENTITLEMENT_PARTS, split_entitlement_id
from grantloom.operators.frames import union_all
from grantloom.session import run_concurrently
from grantloom.storage.store import TableStore
from grantloom.streaming.runner import build_exactly_once_writer

_DESTINATIONS = {"accepted": "reason IS NULL", "quarantine": "reason IS NOT NULL"}


def land_requests(requests: DataFrame, folder: str) -> DataStreamWriter:
    """Append each request, with all its columns and its parsed entitlement ID, to ``accepted`` or ``quarantine``."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        validated_df = batch_df.withColumns(
            split_entitlement_id("entitlement_id")
        ).selectExpr(
            "*",
            "date(ts) AS request_date",
            """CASE WHEN entitlement_key IS NULL THEN 'bad_id'
                    WHEN (action IN ('grant', 'revoke')) IS NOT TRUE THEN 'bad_action'
                    WHEN coalesce(principal_id, '') = '' THEN 'no_principal' END AS reason""",
        )
        writes = (
            partial(store.append, table, validated_df.filter(predicate))
            for table, predicate in _DESTINATIONS.items()
        )
        run_concurrently(store.spark, writes)

    return build_exactly_once_writer(requests, folder, process_batch)


def get_routed_requests(store: TableStore) -> DataFrame:
    """Return each request with its destination table and quarantine reason, if any."""
    columns = ("request_id", "request_date", *ENTITLEMENT_PARTS)
    return union_all(
        store.read(table).selectExpr(*columns, f"'{table}' AS destination", "reason")
        for table in _DESTINATIONS
    )
