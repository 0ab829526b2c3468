"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from beamline.session import build_session
from beamline.sources.tables import SCHEMAS

SCALE = os.environ.get("TEST_SCALE", "sf0.001")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_root(), SCALE)


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app="beamline-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="beamline-tests-"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(tables_dir):
    return duck_for(tables_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)
