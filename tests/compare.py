"""Row-set comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel, abs_tol) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (bool,)) or isinstance(b, (bool,)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(frame: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in frame[cols].itertuples(index=False):
        out.append(tuple(_norm(v.item() if hasattr(v, "item") else v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def assert_same_rows(spark_df, duck_frame: pd.DataFrame, rel: float = 1e-7,
                     abs_tol: float = 1e-10) -> None:
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    assert set(cols) == set(duck_frame.columns), (cols, list(duck_frame.columns))
    a = sorted(rows_of(got, cols), key=_key)
    b = sorted(rows_of(duck_frame, cols), key=_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for ra, rb in zip(a, b):
        ok = all(_close(x, y, rel, abs_tol) for x, y in zip(ra, rb))
        assert ok, f"row differs:\n spark {ra}\n sql   {rb}"
