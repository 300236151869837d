"""Shared fixtures: one Spark session, and identity tables that both Spark and DuckDB read."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantloom.functions.helpers import register_helpers
from grantloom.session import build_session
from grantloom.sources.tables import SCHEMAS
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import connect_duckdb, session_settings

# On tables this small, full JIT optimization costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. Its time zone deliberately observes DST, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    register_helpers(session)
    return session


@pytest.fixture
def like_a_cluster(spark):
    """Make small inputs behave like large ones: many partitions, several Arrow batches each, and no broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def scratch(spark, tmp_path):
    """Per-test checkpoint directory, so the test can inspect a job's intermediate files."""
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(
            spark, {"spark.checkpoint.dir": str(tmp_path / "scratch")}
        ):
            yield tmp_path / "scratch"


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(sample_data, tmp_path_factory) -> str:
    """Directory containing the smallest sample tables with the edge-case rows appended."""
    folder = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        sample = pq.read_table(sample_data / "sf0.001" / f"{name}.parquet")
        edge_cases = [
            dict(zip(sample.column_names, row, strict=False))
            for row in EDGE_CASE_ROWS[name]
        ]
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_cases, sample.schema)]
        )
        pq.write_table(combined, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def duck(tables):
    """DuckDB connection for querying ``tables``."""
    return connect_duckdb(tables)
