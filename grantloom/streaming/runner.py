"""Read request files as a stream and process each request exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from grantloom.provisioning.requests import filter_new_requests
from grantloom.sources.tables import SCHEMAS
from grantloom.storage.store import TableStore

# Table of all requests that a job has processed.
REQUEST_LOG = "request_log"


def read_request_stream(spark: SparkSession, input_path: str) -> DataFrame:
    """Stream requests from the Parquet files that arrive in ``input_path`` or its subdirectories.

    Each batch reads all available files, so an atomic delivery, such as a directory rename, stays in one batch.
    """
    return (
        spark.readStream.schema(SCHEMAS["access_requests"])
        .option("recursiveFileLookup", True)
        .parquet(input_path)
    )


def build_exactly_once_writer(
    requests: DataFrame,
    folder: str,
    process_batch: Callable[[TableStore, DataFrame], None],
    buckets: int | None = None,
) -> DataStreamWriter:
    """Build a writer that logs each batch's new requests, then passes them to ``process_batch`` with the store.

    The log and all writes from ``process_batch`` are committed atomically, so batches replayed after a restart and
    redelivered requests are deduplicated against the log and have no effect. A watermark would drop late data; the
    log allows requests to be processed however late they arrive. ``buckets`` is passed to the store.
    """
    spark = requests.sparkSession

    def process_and_commit(batch_df: DataFrame, _batch_id: int) -> None:
        store = TableStore(spark, folder, buckets=buckets)
        process_batch(
            store,
            store.append(
                REQUEST_LOG, filter_new_requests(batch_df, store, REQUEST_LOG)
            ),
        )
        store.commit()

    return requests.writeStream.foreachBatch(process_and_commit).option(
        "checkpointLocation", f"{folder}/_stream"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
