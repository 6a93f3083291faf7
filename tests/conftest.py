"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from riverlens.session import local_session

TABLES = ("water_samples", "sample_files", "monitoring_sites", "parameter_catalog", "parameter_limits")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="riverlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riverlens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def oracle_rows(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)) and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9):
    """Compare two row lists as multisets, with a tolerance on floats."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, re_)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (ra, re_)
            else:
                assert x == y, (ra, re_)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
