from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["raw_posts", "new_posts", "load_batches", "model_weights"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("reachlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(folder, "warehouse"))
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(sql: str, folder: str, tables=TABLES) -> list[dict]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def rows_of(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row: dict, cols):
    out = []
    for c in cols:
        v = row[c]
        if isinstance(v, float):
            v = round(v, 6)
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(out)


def assert_rows_match(actual: list[dict], expected: list[dict], tol: float = 1e-6, ordered: bool = False):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    cols = list(expected[0].keys())
    assert set(actual[0].keys()) == set(cols), f"columns {sorted(actual[0])} != {sorted(cols)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: _sort_key(r, cols))
        expected = sorted(expected, key=lambda r: _sort_key(r, cols))
    for i, (a, e) in enumerate(zip(actual, expected)):
        for c in cols:
            assert _close(a[c], e[c], tol), f"row {i} column {c}: {a[c]!r} != {e[c]!r}\n{a}\n{e}"
