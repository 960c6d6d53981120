"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "complaint_records",
    "active_customer_counts",
    "service_cost_rates",
    "upload_lines",
    "report_requests",
    "complaint_customers",
    "channel_customer_counts",
)


def duckdb_result(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    df = con.execute(sql).fetch_df()
    con.close()
    return df.to_dict("records")


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if not hasattr(v, "__len__") or isinstance(v, str):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        return v.tolist()
    if type(v).__name__ == "NAType":
        return None
    return v


def _key(row: dict, cols: list[str]):
    out = []
    for c in cols:
        v = _norm(row[c])
        if isinstance(v, float):
            v = round(v, 4)
        out.append((v is None, str(type(v).__name__), repr(v)))
    return tuple(out)


def assert_same_rows(spark_rows: list[dict], sql_rows: list[dict], cols: list[str], tol: float = 1e-6):
    assert len(spark_rows) == len(sql_rows), f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}"
    a = sorted(spark_rows, key=lambda r: _key(r, cols))
    b = sorted(sql_rows, key=lambda r: _key(r, cols))
    for ra, rb in zip(a, b):
        for c in cols:
            va, vb = _norm(ra[c]), _norm(rb[c])
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, f"{c}: {va!r} vs {vb!r} in {ra}"
                elif math.isinf(va) or math.isinf(vb):
                    assert va == vb, f"{c}: {va!r} vs {vb!r}"
                else:
                    assert abs(float(va) - float(vb)) <= tol * max(1.0, abs(float(vb))), f"{c}: {va!r} vs {vb!r} in {ra}"
            elif isinstance(va, int) and isinstance(vb, int):
                assert va == vb, f"{c}: {va!r} vs {vb!r} in {ra}"
            else:
                if isinstance(va, dt.date) and not isinstance(va, dt.datetime) and isinstance(vb, dt.datetime):
                    vb = vb.date()
                assert va == vb, f"{c}: {va!r} vs {vb!r} in {ra}"


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
