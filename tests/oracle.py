"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("bout_details", "bout_results", "fighter_profiles", "crawl_pages", "legacy_bouts",
          "matchup_requests", "custom_profiles", "model_scores")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if not hasattr(v, "__len__") and pd.isna(v) is True:
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
        if isinstance(v, list):
            return tuple(v)
        return _norm(v)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, _key(x)) for x in r))


def _key(x):
    if isinstance(x, float):
        return f"{x:.6g}"
    if hasattr(x, "isoformat"):
        return str(x)[:10]
    return str(x)


def _eq(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(spark_df, root: str, sql: str, tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    assert len(g) == len(w), (len(g), len(w))
    bad = [(x, y) for x, y in zip(g, w) if not all(_eq(a, b, tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
