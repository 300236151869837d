"""Sample corpus fixtures for Spark and DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantloom.llm.tables import SCHEMAS


@pytest.fixture(scope="session")
def corpus(sample_data, tmp_path_factory) -> str:
    """Directory containing the sample tables, plus synthetic near-duplicate documents created by appending a word."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in SCHEMAS:
        table = pq.read_table(sample_data / "sf0.01" / f"{name}.parquet")
        if name == "documents":
            near_duplicates = [
                row | {"doc_id": -1 - row["doc_id"], "text": f"{row['text']} x"}
                for row in table[:30].to_pylist()
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(near_duplicates, table.schema)]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def corpus_duck(corpus):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
    return connection


@pytest.fixture(scope="session")
def corpus_texts(corpus_duck) -> dict[int, str]:
    return dict(
        corpus_duck.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )
