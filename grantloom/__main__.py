"""Command-line interface: ``python -m grantloom --help``. On a cluster, pass this file to ``spark-submit``."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from grantloom.mapping.connector import Connector
from grantloom.plans.loader import bundled_mapping, load_mapping
from grantloom.plans.rules import MappingError
from grantloom.plans.spec import App
from grantloom.provisioning.bulk_insert import bulk_insert_requests
from grantloom.provisioning.jobs import OUTCOMES_TABLE, provision
from grantloom.provisioning.queue import provision_queue, read_request_ledger
from grantloom.provisioning.writeback import write_back
from grantloom.session import build_session
from grantloom.sources.dbapi import SqlTarget
from grantloom.sources.tables import SYSTEM_TABLES, parquet_source
from grantloom.storage.scratch import write_table
from grantloom.streaming.provisioning import provision_stream
from grantloom.streaming.runner import run_available_now, read_request_stream
from grantloom.sync.full import SyncRun
from grantloom.sync.incremental import sync_new_rows
from grantloom.sync.resync import resync


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("grantloom").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="grantloom", description="Sync, provision and review access data."
    )
    subparsers = parser.add_subparsers(required=True)
    mapping_help = f"a mapping file, or one of {', '.join(SYSTEM_TABLES)}"
    tables_help = "a folder with one NAME.parquet per source table"

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.add_argument("--output", required=True, help="the folder to save in")
        cmd.set_defaults(run=handler)
        return cmd

    sync_cmd = add_command("sync", _run_sync)
    sync_cmd.add_argument(
        "--resume", action="store_true", help="keep what a stopped sync has saved"
    )
    sync_cmd.add_argument(
        "--check",
        action="store_true",
        help="only check the mappings against their sources",
    )
    resync_cmd = add_command("resync", _run_resync)
    for subparser in (sync_cmd, resync_cmd):
        subparser.add_argument("mappings", nargs="+", help=mapping_help)
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a row that would be quarantined",
        )

    catch_up_cmd = add_command("catch-up", _run_catch_up)
    catch_up_cmd.add_argument("mapping", help=mapping_help)
    catch_up_cmd.add_argument(
        "--type", required=True, help="the resource type whose grants are kept"
    )
    catch_up_cmd.add_argument(
        "--cursor",
        required=True,
        help="a column of its grant queries that rises with new rows",
    )
    for subparser in (sync_cmd, resync_cmd, catch_up_cmd):
        subparser.add_argument(
            "--tables",
            help=f"{tables_help}; without it, the mapping's database is read",
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=TEXT",
            help="a query parameter",
        )

    provision_cmd = add_command("provision", _run_provision)
    stream_cmd = add_command("stream", _run_stream)
    write_back_cmd = add_command("write-back", _run_write_back)
    for subparser in (provision_cmd, stream_cmd, write_back_cmd):
        subparser.add_argument("mapping", help=mapping_help)
    queue_cmd = add_command("queue", _run_queue)
    queue_cmd.add_argument("mappings", nargs="+", help=mapping_help)
    for subparser in (provision_cmd, stream_cmd, write_back_cmd, queue_cmd):
        subparser.add_argument(
            "--requests", required=True, help="a Parquet file or folder of requests"
        )
    stream_cmd.add_argument(
        "--once",
        action="store_true",
        help="stop when the requests that have arrived are applied",
    )
    write_back_cmd.add_argument(
        "--bulk",
        action="store_true",
        help="send requests that only insert in JDBC batches",
    )
    for subparser in (
        sync_cmd,
        resync_cmd,
        catch_up_cmd,
        provision_cmd,
        stream_cmd,
        queue_cmd,
    ):
        subparser.add_argument(
            "--buckets",
            type=int,
            help="the number of buckets for the tables that it creates",
        )

    report_cmd = add_command("report", _run_report)
    report_cmd.add_argument(
        "name",
        help="a report within the package, such as reviews.hygiene.orphan_accounts",
    )
    for subparser in (provision_cmd, stream_cmd, queue_cmd, report_cmd):
        subparser.add_argument("--tables", required=True, help=tables_help)
    return parser


def _resolve_mapping(name: str) -> App:
    return bundled_mapping(name) if name in SYSTEM_TABLES else load_mapping(name)


def _connector(
    spark: SparkSession, name: str, options: argparse.Namespace
) -> Connector:
    return Connector.open(
        spark,
        _resolve_mapping(name),
        options.tables,
        dict(param.split("=", 1) for param in options.set),
    )


def _run_sync(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save systems' resources, entitlements and grants as a snapshot."""
    connectors = [_connector(spark, name, options) for name in options.mappings]
    run = SyncRun(
        connectors,
        options.output,
        resume=options.resume,
        strict=options.strict,
        buckets=options.buckets,
    )
    if not options.check:
        run.finish().inventory().show(truncate=False)


def _run_resync(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a snapshot up to date, mapping only the source rows that were inserted, updated or deleted."""
    for name in options.mappings:
        connector = _connector(spark, name, options)
        result = resync(
            connector, options.output, strict=options.strict, buckets=options.buckets
        )
        print(f"{connector.app.app_name}: {result.mapped_rows} rows mapped")


def _run_catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add to stored grants those of the source rows after the saved cursor."""
    connector = _connector(spark, options.mapping, options)
    source_args = (connector.app, options.type, connector.source, options.cursor)
    store = sync_new_rows(
        *source_args, options.output, connector.parameters, buckets=options.buckets
    )
    print(f"the cursor is at {store.state['cursor']}")


def _run_provision(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply requests to a system's tables, and save the new tables with the outcomes."""
    app = _resolve_mapping(options.mapping)
    tables = parquet_source(spark, options.tables).tables
    requests = spark.read.parquet(options.requests).filter(
        col("target_system") == app.app_name
    )
    store = provision(
        requests, tables, app.rules(), options.output, app.targets, options.buckets
    )
    store.read(OUTCOMES_TABLE).groupBy("status", "reason").count().show()


def _run_queue(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply several systems' requests under one ledger, and send again those that met a missing table."""
    apps = list(map(_resolve_mapping, options.mappings))
    tables = parquet_source(spark, options.tables).tables
    store = provision_queue(
        spark.read.parquet(options.requests),
        apps,
        tables,
        options.output,
        options.buckets,
    )
    read_request_ledger(store).groupBy(
        "target_system", "status", "reason"
    ).count().show()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply requests to a system's tables as their files arrive."""
    tables = parquet_source(spark, options.tables).tables
    requests = read_request_stream(spark, options.requests)
    job = provision_stream(
        requests,
        _resolve_mapping(options.mapping),
        tables,
        options.output,
        options.buckets,
    )
    if options.once:
        run_available_now(job)
    else:
        job.start().awaitTermination()


def _run_write_back(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run requests' statements on the system's own database, and save the outcomes."""
    app = _resolve_mapping(options.mapping)
    if not getattr(app, section := "connect" if options.bulk else "write_back"):
        raise MappingError(f"{app.app_name} has no {section} section")
    requests = spark.read.parquet(options.requests).filter(
        col("target_system") == app.app_name
    )
    if options.bulk:
        outcomes = bulk_insert_requests(
            requests, app.rules(), app.connect, (app.write_back or SqlTarget).ledger
        )
    else:
        outcomes = write_back(requests, app.rules(), app.write_back)
    write_table(outcomes, options.output).groupBy("status", "reason").count().show()


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on the identity tables, and save its result as Parquet."""
    write_table(
        pkgutil.resolve_name(f"grantloom.{options.name}")(spark, options.tables),
        options.output,
    ).show()


if __name__ == "__main__":
    main()
