"""Apply requests to a system's tables as they arrive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from grantloom.plans.rules import Rule, Target
from grantloom.plans.spec import App
from grantloom.provisioning.jobs import apply_to_store
from grantloom.provisioning.requests import ARRIVAL_ORDER
from grantloom.storage.store import TableStore
from grantloom.streaming.runner import build_exactly_once_writer

# Table of requests that were applied after a request that the queue received later.
OUT_OF_ORDER = "out_of_order"


def provision_stream(
    requests: DataFrame,
    app: App,
    tables: Mapping[str, DataFrame],
    folder: str,
    buckets: int | None = None,
) -> DataStreamWriter:
    """Call ``build_provisioning_stream`` on the requests that target ``app``, using its mapping's rules."""
    app_requests = requests.filter(col("target_system") == app.app_name)
    return build_provisioning_stream(
        app_requests, app.rules(), tables, folder, app.targets, buckets
    )


def build_provisioning_stream(
    requests: DataFrame,
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame],
    folder: str,
    targets: Mapping[str, Target] | None = None,
    buckets: int | None = None,
) -> DataStreamWriter:
    """Build a writer that updates stored copies of ``tables`` and writes one outcome per request, atomically per batch.

    Requests are applied in arrival order. A request whose file arrives after that of a later request is still applied,
    and is recorded in the ``OUT_OF_ORDER`` table. Each batch after the first reads only the buckets containing its keys
    and writes only those that change. Size ``buckets`` accordingly for tables expected to grow significantly.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        apply_to_store(store, batch_df, tables, rules, targets, ARRIVAL_ORDER)
        _record_out_of_order_requests(store, batch_df)

    return build_exactly_once_writer(requests, folder, process_batch, buckets)


def _record_out_of_order_requests(store: TableStore, batch_df: DataFrame) -> None:
    received_at, request_id = store.state.get("last_arrival", (None, None))
    last_arrival = struct(
        lit(received_at).cast("timestamp_ntz").alias("received_at"),
        lit(request_id).cast("bigint").alias("request_id"),
    )
    arrival = struct(*ARRIVAL_ORDER)
    summary = batch_df.agg(
        count_if(arrival < last_arrival).alias("overtaken"),
        greatest(F.max(arrival), last_arrival).alias("last"),
    )
    out_of_order_count, *max_arrival = summary.selectExpr(
        "overtaken", "string(last.received_at)", "last.request_id"
    ).first()
    store.state["last_arrival"] = max_arrival
    if out_of_order_count or OUT_OF_ORDER not in store:
        store.append(OUT_OF_ORDER, batch_df.filter(arrival < last_arrival))
