"""Shared fixtures: one local Spark session, the test tables, reference SQL."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from fraudframe.session import build_session
from fraudframe.sources.tables import RAW_TABLES


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    ckpt = tempfile.mkdtemp(prefix="fraudframe-test-ckpt-")
    session = build_session(
        "fraudframe-tests", master="local[4]",
        extra_conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false",
                    "spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Run reference SQL over the raw tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [tuple(r) for r in cur.fetchall()]


def _norm(v):
    import datetime

    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((v is None, round(v, 5) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-7) -> None:
    """Multiset equality of rows, with a relative tolerance on floating values."""
    g = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    w = sorted([tuple(_norm(v) for v in r) for r in want], key=_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if len(a) != len(b)
           or not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
