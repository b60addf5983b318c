"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return [_norm_value(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm_value(x) for x in v]
    if isinstance(v, np.generic):
        return v.item()
    return v


def to_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rel, key: list[str], tol: float = 1e-9, columns=None):
    """Compare as row sets keyed by ``key``; reports the first differences."""
    columns = columns or spark_df.columns
    left = spark_df.toPandas()
    right = duck_rel.df()
    assert list(right.columns) == list(spark_df.columns), (list(right.columns), spark_df.columns)
    idx = [columns.index(k) for k in key]

    def keyof(r):
        return tuple(r[i] for i in idx)

    lrows = to_rows(left, columns)
    rrows = to_rows(right, columns)
    lkeys = {keyof(r) for r in lrows}
    rkeys = {keyof(r) for r in rrows}
    assert len(lrows) == len(rrows), (
        f"row counts {len(lrows)} != {len(rrows)}; "
        f"only left {list(lkeys - rkeys)[:5]}, only right {list(rkeys - lkeys)[:5]}"
    )
    assert len(lkeys) == len(lrows), "duplicate keys in the result"
    rmap = {keyof(r): r for r in rrows}
    bad = []
    for r in lrows:
        other = rmap.get(keyof(r))
        if other is None or not all(_close(a, b, tol) for a, b in zip(r, other)):
            bad.append((r, other))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
