"""Shared fixtures: one local Spark session and a DuckDB connection over the tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from quintal.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app="quintal-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="run-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_over(sf001)


def duck_over(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in ("transfers", "sheet_headers", "price_requests", "pattern_types", "use_types"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from '{path}'")
    return con


def _norm(v):
    import datetime as _dt

    if v is None:
        return ("null",)
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}"))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return _norm(float(v))
    except ImportError:
        pass
    return ("val", v)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows):
    """Compare as multisets of normalised rows."""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_a}; only in SQL: {only_b}"
        )


def interim_frame(spark, rows):
    """A frame with the interim schema; unspecified columns are null.

    The rows are made up for the test.
    """
    from quintal import schema as S

    base = {c: None for c in S.INTERIM_COLUMNS}
    full = []
    for i, r in enumerate(rows):
        d = dict(base)
        d.update({"source_file": "wb.xlsx", "source_sheet": "JAN-2025", "source_month": 1, "source_row": i + 1})
        d.update(r)
        full.append(tuple(d[c] for c in S.INTERIM_COLUMNS))
    return spark.createDataFrame(full, S.INTERIM_SCHEMA)


def sale(**kw):
    """An in-scope apartment sale of 2025 with plausible values, overridable."""
    import datetime as dt

    d = dict(
        nature="1.Compra e venda", use_code=20, transfer_pct=100.0, transaction_date=dt.date(2025, 3, 10),
        declared_value=500000.0, built_area=80.0, reference_value_prop=400000.0, postal_code=4571090,
        pattern_code=22, pattern_description="RESIDENCIAL VERTICAL", completion_year=2000, ideal_fraction=0.01,
    )
    d.update(kw)
    return d
