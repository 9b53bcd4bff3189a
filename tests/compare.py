"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql.types import IntegralType

TABLES = ["card_txn", "card_identity", "txn_messages", "label_messages", "decision_log", "alert_log",
          "model_terms", "calibration_knots", "decision_policies", "policy_switches", "score_requests", "embeddings"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in list(v)]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return ts.to_pydatetime()
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, np.ndarray, dict)) and pd.isna(x) and not isinstance(x, float)) else x)
                         for x in rec))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def _fmt(x):
    if isinstance(x, float):
        return f"{x:.6g}"
    if isinstance(x, list):
        return "[" + ",".join(_fmt(y) for y in x) + "]"
    return str(x)


def _sort_key(row):
    return tuple((x is None, _fmt(x)) for x in row)


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-9,
                ignore: tuple[str, ...] = ()) -> None:
    got = spark_df.toPandas()
    # pandas shows a null among whole numbers as NaN; those columns cannot hold one.
    for field in spark_df.schema:
        if isinstance(field.dataType, IntegralType) and got[field.name].isna().any():
            got[field.name] = got[field.name].astype("Int64")
    want = duckdb_frame(sql, data_dir)
    cols = [c for c in got.columns if c not in ignore]
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"statement lacks columns {missing}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(_rows(got, cols), key=_sort_key)
    w = sorted(_rows(want, cols), key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: {x!r} != {y!r}\n got {a}\n want {b}"
