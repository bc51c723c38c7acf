"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

LOAN_TABLES = ["loan_origination", "loan_performance", "performance_corrections", "fusion_weights", "lof_grid",
               "sentinel_codes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOAN_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v)
    return v


def duck_frame(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    """A DuckDB result as a frame of plain Python values (lists stay lists)."""
    rel = con.sql(sql)
    return pd.DataFrame(rel.fetchall(), columns=rel.columns)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys: list[str], rel: float = 1e-6,
            abs_: float = 1e-9) -> list[str]:
    """Differences between two results with the same columns, matched on ``keys``."""
    problems = []
    cols = list(spark_pdf.columns)
    if sorted(cols) != sorted(duck_pdf.columns):
        return [f"columns differ: {cols} vs {list(duck_pdf.columns)}"]
    a = {tuple(_norm(v) for v in r[:len(keys)]): r for r in rows_of(spark_pdf, keys + [c for c in cols if c not in keys])}
    b = {tuple(_norm(v) for v in r[:len(keys)]): r for r in rows_of(duck_pdf, keys + [c for c in cols if c not in keys])}
    if len(a) != len(spark_pdf):
        problems.append(f"spark result repeats a key ({len(spark_pdf)} rows, {len(a)} keys)")
    if len(b) != len(duck_pdf):
        problems.append(f"reference repeats a key ({len(duck_pdf)} rows, {len(b)} keys)")
    only_a = set(a) - set(b)
    only_b = set(b) - set(a)
    if only_a:
        problems.append(f"{len(only_a)} keys only in spark, e.g. {sorted(only_a, key=str)[:3]}")
    if only_b:
        problems.append(f"{len(only_b)} keys only in reference, e.g. {sorted(only_b, key=str)[:3]}")
    names = keys + [c for c in cols if c not in keys]
    bad = 0
    for k in set(a) & set(b):
        for name, x, y in zip(names, a[k], b[k]):
            if not _close(x, y, rel, abs_):
                bad += 1
                if bad <= 5:
                    problems.append(f"key {k} column {name}: spark {x!r} vs reference {y!r}")
    if bad > 5:
        problems.append(f"... {bad} differing values in all")
    return problems
