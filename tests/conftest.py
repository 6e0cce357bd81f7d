"""Shared fixtures: one local Spark session, the landed-table folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from silverbook.session import build_session

TABLES = ("sheet_rows", "release_manifest", "workbook_files", "customer", "orders", "nation")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        "silverbook-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="silverbook-tests-"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` on DuckDB with the landed tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _coarse(v):
    """Sort key: doubles rounded to 6 significant digits, so near-equal rows sort together."""
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else float(f"{v:.6g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_coarse(x) for x in v))
    return ("n", "") if v is None else ("v", str(type(v)), v)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(actual: list, expected: list, digits: int = 9) -> bool:
    """Multiset equality of row tuples; doubles agree to a relative ``10**-digits``."""
    rel = 10.0 ** -digits
    a = sorted(actual, key=lambda r: tuple(_coarse(x) for x in r))
    e = sorted(expected, key=lambda r: tuple(_coarse(x) for x in r))
    if len(a) != len(e):
        print("row counts differ:", len(a), len(e))
        ca, ce = Counter(map(_key, a)), Counter(map(_key, e))
        print("missing:", list((ce - ca).items())[:5])
        print("extra:", list((ca - ce).items())[:5])
        return False
    for x, y in zip(a, e):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            print("first difference:", x, y)
            return False
    return True


def _key(r):
    return tuple(_coarse(x) for x in r)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
