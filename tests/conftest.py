"""Shared fixtures: one local Spark session and DuckDB views over the extracts.

The folder holding the sf0.001, sf0.01 and sf0.1 extracts comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from basketry.session import build_session
from basketry.sources.schemas import TABLE_NAMES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 extracts")
    return root


def extract(name: str) -> str:
    """Path of one extract folder, e.g. ``extract('sf0.001')`` or ``extract('odd')``."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="basketry-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="basketry-test-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, list):
        return tuple(value)
    return value


def as_rows(rows) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def same_bag(left, right) -> bool:
    """Equal as multisets of rows, with floats compared to six decimals."""
    return sorted(as_rows(left), key=sort_key) == sorted(as_rows(right), key=sort_key)
