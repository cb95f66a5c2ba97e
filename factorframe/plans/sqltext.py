"""Building blocks of the reference SQL texts that state, in plain SQL over the
raw tables, what several jobs compute.  Tests run the texts on DuckDB and
compare them with the Spark jobs."""

from __future__ import annotations

from collections.abc import Sequence

from factorframe.functions.normal import NORMAL_SCORES
from factorframe.schema import SQUARE_SUFFIX


def is_nan(col: str) -> str:
    # Tested on the text form: DuckDB folds isnan() away using Parquet
    # statistics, which leave NaN out.
    return f"lower(CAST({col} AS VARCHAR)) LIKE '%nan'"


def clean(col: str) -> str:
    return f"CASE WHEN {is_nan(col)} THEN NULL ELSE CAST({col} AS DOUBLE) END AS {col}"


def clean_cte(cols: Sequence[str], name: str = "clean", with_target: bool = True) -> str:
    """One row per (timestamp, id) with NaN read as NULL and values as double."""
    values = list(cols) + (["y"] if with_target else [])
    body = ", ".join(["timestamp", "id"] + [clean(c) for c in values])
    return (f"{name} AS (SELECT DISTINCT {body} FROM panel "
            f"WHERE timestamp IS NOT NULL AND id IS NOT NULL)")


SPLIT_CTE = ("cut AS (SELECT timestamp AS cut FROM (SELECT timestamp, "
             "row_number() OVER (ORDER BY timestamp) - 1 AS pos, count(*) OVER () AS n "
             "FROM (SELECT DISTINCT timestamp FROM panel WHERE timestamp IS NOT NULL)) "
             "WHERE pos = n // 2)")


def train_cte(source: str = "clean", name: str = "train") -> str:
    return f"{name} AS (SELECT * FROM {source} WHERE timestamp < (SELECT cut FROM cut))"


def test_cte(source: str = "clean", name: str = "test") -> str:
    return f"{name} AS (SELECT * FROM {source} WHERE timestamp >= (SELECT cut FROM cut))"


def class_text(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN 'NA' WHEN {col} = 0 THEN '0' "
            f"ELSE regexp_replace(CAST({col} AS VARCHAR), '\\.0$', '') END")


def long_union(source: str, keys: Sequence[str], cols: Sequence[str],
               name: str = "factor", value: str = "value") -> str:
    """Long form of ``cols`` (NULLs kept) as a UNION ALL."""
    k = ", ".join(keys)
    parts = [f"SELECT {k}, '{c}' AS {name}, {c} AS {value} FROM {source}" for c in cols]
    return " UNION ALL ".join(parts)


SCORES_CTE = ("scores(bucket, z) AS (VALUES "
              + ", ".join(f"({b}, {v!r})" for b, v in enumerate(NORMAL_SCORES)) + ")")


def bucket_expr(value: str = "value", part: str = "factor") -> str:
    """floor(99·(average rank / n)) over the non-null values of each ``part``."""
    return (f"CAST(floor(99.0 * ((rank() OVER (PARTITION BY {part} ORDER BY {value}) "
            f"+ (count(*) OVER (PARTITION BY {part}, {value}) - 1) / 2.0) "
            f"/ count(*) OVER (PARTITION BY {part}))) AS INTEGER)")


def squared(f: str) -> str:
    return f + SQUARE_SUFFIX


def r_score_sql(y: str, f: str) -> str:
    """R-score of forecast ``f`` against ``y`` as a DuckDB aggregate expression."""
    sse = f"sum(({y} - {f}) * ({y} - {f}))"
    sst = f"(var_pop({y}) * count(*))"
    r2 = (f"(CASE WHEN {sst} > 0 THEN 1 - {sse} / {sst} "
          f"WHEN {sse} = 0 THEN 1.0 ELSE 0.0 END)")
    return f"greatest(-1.0, sign({r2}) * sqrt(abs({r2})))"


def pearson_sql(a: str, b: str) -> str:
    den = f"(stddev_samp({a}) * stddev_samp({b}))"
    return f"CASE WHEN {den} > 0 THEN covar_samp({a}, {b}) / {den} END"
