"""Request deduplication for at-least-once delivery, where rows with the same ``request_id`` are exact duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from grantloom.storage.store import TableStore

# Sort keys for ordering requests by event time and by arrival time.
REQUEST_ORDER = ("ts", "request_id")
ARRIVAL_ORDER = ("received_at", "request_id")


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return distinct requests with ``request_id`` and the given columns, or all columns if none are given."""
    return (requests.select("request_id", *columns) if columns else requests).distinct()


def filter_new_requests(
    requests: DataFrame, store: TableStore, ledger_table: str
) -> DataFrame:
    """Deduplicate requests and drop those whose ID is already in the store's ``ledger_table``.

    A duplicate has the same ID and timestamp as the original, so only ledger files that overlap the requests' ID and
    timestamp ranges are read. This data skipping keeps the anti join cheap as the ledger grows.
    """
    if ledger_table not in store:
        return deduplicate_requests(requests)
    processed = store.read(ledger_table)
    fields = [field for field in processed.schema if field.name in REQUEST_ORDER]
    ranges = requests.agg(
        *(expr(f"array(string(min({f.name})), string(max({f.name})))") for f in fields)
    ).first()
    for field, bounds in zip(fields, ranges, strict=True):
        processed = processed.filter(
            col(field.name).between(
                *(lit(bound).cast(field.dataType) for bound in bounds)
            )
        )
    return deduplicate_requests(requests).join(processed, "request_id", "left_anti")
