import datetime as dt
import math
import os
import sys
from decimal import Decimal
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("wxframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        import tempfile

        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wxframe-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables():
    return lambda name: f"{data_root()}/{name}"


def norm(v):
    """Normalise a Spark or DuckDB value for order-insensitive comparison."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _coarse(v):
    if isinstance(v, float):
        return None
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _order(v):
    return (repr(_coarse(v)), repr(v))


def rows_of(df):
    return sorted((norm(r) for r in df.collect()), key=_order)


def close(a, b) -> bool:
    """Equal, with floats compared to a relative tolerance of 1e-9."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def duck_rows(sql: str, folder: str, tables=("observations",)):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=_order)


def assert_same(spark_df, sql: str, folder: str, tables=("observations",)):
    got = rows_of(spark_df)
    want = duck_rows(sql, folder, tables)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert close(a, b), (a, b)


def assert_rows_close(got, want):
    """Two sorted row lists from :func:`rows_of` are equal up to float tolerance."""
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert close(a, b), (a, b)
