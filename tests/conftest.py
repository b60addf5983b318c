"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

Test data folders are found through the TEST_DATA_DIR environment variable
(the folder holding sf0.001, sf0.01 and sf0.1).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from askwell.session import local_session

TABLES = ["questions", "answers", "search_requests", "sentiment_lexicon", "stop_words", "word_embeddings"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="askwell-test-")
    session = local_session(
        master="local[4]",
        shuffle_partitions=8,
        checkpoint_dir=f"{scratch}/shared",
        extra={
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con
