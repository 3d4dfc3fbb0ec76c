"""Shared fixtures: one local Spark session and the test data folders.

The folder that holds sf0.001, sf0.01 and sf0.1 comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from claimweave.session import build_session
from claimweave.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows):
    got = normalized([tuple(r) for r in df.collect()])
    exp = normalized(expected_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
