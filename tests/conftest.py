"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the test data sets (sf0.001, sf0.01, sf0.1 and a small copy
with odd rows) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest

from ledgerlens.sources.tables import SOURCE_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from ledgerlens.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, driver_memory="8g", app="ledgerlens-tests")
    yield session
    session.stop()


def duck_for(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_norm(x) for x in v) + "]"
    return str(v)


def normalize(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str, drop: tuple[str, ...] = ()):
    """The Spark result and the SQL result hold the same rows (as multisets)."""
    cols = [c for c in spark_df.columns if c not in drop]
    got = normalize(spark_df.select(*cols).collect())
    rel = con.sql(sql)
    sql_cols = [c for c in rel.columns if c not in drop]
    assert sql_cols == cols, f"columns differ: {sql_cols} != {cols}"
    want = normalize(con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall())
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:3]
        extra = [r for r in got if r not in set(want)][:3]
        raise AssertionError(f"rows differ; in SQL only: {missing}; in Spark only: {extra}")
