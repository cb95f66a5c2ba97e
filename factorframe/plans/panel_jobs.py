"""Jobs over the raw and clean panel: ingest, profiling, projections, the time
split and the class analysis.  Each job takes a session and the folder holding
the tables and returns a DataFrame; nothing is collected."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators import classes, monitoring
from factorframe.operators.split import find_split, period_slice, split_table
from factorframe.plans import sqltext as q
from factorframe.plans.context import PanelContext
from factorframe.schema import CLASS_PRIMARY, FACTORS, SEGMENTED_FACTORS
from factorframe.session import cut_lineage
from factorframe.sources.panel import (as_clean_double, as_mapped_panel, clean_panel,
                                       factor_map, ingest_panel, table_location)
from factorframe.sources.tables import Tables

SAMPLE_ROWS = 200_000
SAMPLE_SEED = 42


def panel_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean panel table (and a quarantine of unkeyed rows) under the
    shared checkpoint root and return it with factors as a map."""
    t = Tables(spark, root)
    table = table_location(spark, "panel_clean", t.path("panel"))
    stored = ingest_panel(t.panel(), table, table + "-quarantine")
    return as_mapped_panel(stored)


def panel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, repeats, distinct periods and entities of the stored panel."""
    raw = Tables(spark, root).panel()
    keyed = raw.groupBy("timestamp", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.when(~F.isnan("y") & F.col("y").isNotNull(), 1).otherwise(0)).alias("labelled"))
    return keyed.agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.countDistinct("timestamp").cast("bigint").alias("periods"),
        F.countDistinct("id").cast("bigint").alias("entities"),
        F.min("timestamp").alias("first_period"),
        F.max("timestamp").alias("last_period"),
        F.sum("labelled").cast("bigint").alias("labelled_rows"))


def factor_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per factor (and y) and period: clean rows, filled values and their share.

    One aggregation counts every column at once; the wide result (periods ×
    columns) is turned long afterwards.
    """
    clean = clean_panel(Tables(spark, root).panel())
    cols = FACTORS + ["y"]
    wide = clean.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(c) for c in cols])
    long = wide.unpivot(["timestamp", "rows"], cols, "factor", "filled")
    return long.select(
        "factor", "timestamp", F.col("rows").cast("bigint").alias("rows"),
        F.col("filled").cast("bigint").alias("filled"),
        (F.col("filled") / F.col("rows")).alias("filled_share"))


def factor_select(spark: SparkSession, root: str) -> DataFrame:
    """Keys, target and the segmented-model factors of every stored row."""
    raw = Tables(spark, root).panel()
    return raw.select("id", "timestamp", *[as_clean_double(c) for c in SEGMENTED_FACTORS + ["y"]])


def time_split(spark: SparkSession, root: str) -> DataFrame:
    return split_table(Tables(spark, root).panel())


def period_slice_features(spark: SparkSession, root: str) -> DataFrame:
    """The first test period's features (factors as a map), without y."""
    raw = Tables(spark, root).panel()
    split = find_split(raw)
    clean = clean_panel(raw)
    features, _ = period_slice(clean, split.cut)
    return features.select("id", "timestamp", factor_map())


def period_slice_template(spark: SparkSession, root: str) -> DataFrame:
    """The zero forecast template (id, y = 0.0) for the first test period."""
    raw = Tables(spark, root).panel()
    split = find_split(raw)
    _, template = period_slice(clean_panel(raw), split.cut)
    return template


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_panel(Tables(spark, root).panel())
    return as_mapped_panel(clean.where(F.col("y").isNotNull()))


def factor_stack(spark: SparkSession, root: str) -> DataFrame:
    """The segmented-model factors in long form, one row per row and factor."""
    clean = clean_panel(Tables(spark, root).panel(), SEGMENTED_FACTORS, with_target=False)
    return clean.unpivot(["timestamp", "id"], SEGMENTED_FACTORS, "factor", "value")


def segment_assign(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_panel(Tables(spark, root).panel(), [CLASS_PRIMARY], with_target=False)
    return classes.segment_assign(clean)


def class_label(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_panel(Tables(spark, root).panel(), classes.CLASS_PAIR, with_target=False)
    return classes.class_label_counts(clean)


def class_returns(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_panel(Tables(spark, root).panel(), classes.CLASS_PAIR)
    return classes.class_returns(clean)


def class_pivot(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_panel(Tables(spark, root).panel(), [CLASS_PRIMARY])
    return classes.class_pivot(clean)


def class_correlation(spark: SparkSession, root: str) -> DataFrame:
    return classes.class_correlation(class_returns(spark, root))


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    return classes.equity_curve(class_returns(spark, root))


def sample_panel(panel: DataFrame, rows: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded two-stage development sample: periods first, then entities.

    With N keys over T periods keep round(sqrt(rows/N)·T) periods, then
    round(rows/N2·I) of the I entities seen in them (N2 keys).  The draw orders
    keys by a seeded hash, so it depends only on the seed and the data.

    Periods and entities are drawn from the two key columns alone; the panel's
    other columns are read once, for the chosen rows.  Repeated rows count once
    in the draw and are returned as they are; rows without a key are left out.
    """
    keys = cut_lineage(panel.select("timestamp", "id").dropna().distinct(), "keys")

    def drawn(found: DataFrame, column: str, count: int) -> DataFrame:
        return cut_lineage(found.select(column).distinct().orderBy(
            F.xxhash64(F.lit(seed), column), column).limit(count), "drawn")

    stats = keys.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("timestamp").alias("t")).first()
    chosen = panel.dropna(subset=["timestamp", "id"])
    if stats.n == 0:
        return chosen
    k = round(math.sqrt(rows / stats.n) * stats.t)
    if k < stats.t:
        periods = drawn(keys, "timestamp", k)
        keys = keys.join(periods, "timestamp", "left_semi")
        chosen = chosen.join(periods, "timestamp", "left_semi")
    stats = keys.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("i")).first()
    m = round(rows / stats.n * stats.i) if stats.n else 0
    return chosen if m >= stats.i else chosen.join(drawn(keys, "id", m), "id", "left_semi")


def panel_sample(spark: SparkSession, root: str) -> DataFrame:
    """A development sample of about 200,000 clean panel rows."""
    return as_mapped_panel(clean_panel(sample_panel(Tables(spark, root).panel())))


# ---------------------------------------------------------------- watching factors

def factor_screen(spark: SparkSession, root: str) -> DataFrame:
    """How well each factor orders returns within the training periods."""
    return monitoring.factor_screen(PanelContext(spark, root).labelled_train(FACTORS), FACTORS)


def factor_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each factor has moved from the training half, per test period."""
    ctx = PanelContext(spark, root)
    return monitoring.factor_drift(ctx.train(FACTORS, with_target=False),
                                   ctx.test(FACTORS, with_target=False), FACTORS)


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what the jobs above return.


_PAIR = ["technical_22", "technical_34"]
_T22 = q.class_text("technical_22")
_T34 = q.class_text("technical_34")

SEGMENT_ASSIGN_SQL = f"""
WITH {q.clean_cte(['technical_22'], with_target=False)}
SELECT timestamp, id, 'pooled' AS segment,
       CASE WHEN technical_22 < 0 THEN 'neg' WHEN technical_22 = 0 THEN 'zero'
            WHEN technical_22 > 0 THEN 'pos' END AS sign_segment
FROM clean
UNION ALL
SELECT timestamp, id, {_T22} AS segment,
       CASE WHEN technical_22 < 0 THEN 'neg' WHEN technical_22 = 0 THEN 'zero'
            WHEN technical_22 > 0 THEN 'pos' END AS sign_segment
FROM clean WHERE technical_22 IN (-0.5, 0.0, 0.5)
"""

CLASS_LABEL_SQL = f"""
WITH {q.clean_cte(_PAIR, with_target=False)}
SELECT technical_22, technical_34, {_T22} || ' & ' || {_T34} AS label, count(*) AS rows
FROM clean GROUP BY technical_22, technical_34
"""

CLASS_RETURNS_SQL = f"""
WITH {q.clean_cte(_PAIR)},
tagged AS (
  SELECT 'technical_22' AS grouping, {_T22} AS class, timestamp, y FROM clean WHERE y IS NOT NULL
  UNION ALL SELECT 'technical_34', {_T34}, timestamp, y FROM clean WHERE y IS NOT NULL
  UNION ALL SELECT 'both', {_T22} || ' & ' || {_T34}, timestamp, y FROM clean WHERE y IS NOT NULL)
SELECT grouping, class, timestamp, avg(y) AS mean_y, count(*) AS rows
FROM tagged GROUP BY grouping, class, timestamp
"""

CLASS_PIVOT_SQL = f"""
WITH {q.clean_cte(['technical_22'])}
SELECT timestamp,
       avg(y) FILTER (WHERE technical_22 = -0.5) AS m_neg,
       avg(y) FILTER (WHERE technical_22 = 0) AS m_zero,
       avg(y) FILTER (WHERE technical_22 = 0.5) AS m_pos,
       avg(y) FILTER (WHERE technical_22 IS NULL) AS m_na
FROM clean WHERE y IS NOT NULL GROUP BY timestamp
"""

_RETURNS_CTE = CLASS_RETURNS_SQL.strip()[len("WITH "):].split("\nSELECT grouping, class, timestamp, avg")[0]

CLASS_CORRELATION_SQL = f"""
WITH {_RETURNS_CTE},
r AS (SELECT grouping, class, timestamp, avg(y) AS mean_y FROM tagged GROUP BY ALL),
p AS (SELECT grouping, count(DISTINCT timestamp) AS periods FROM r GROUP BY grouping),
c AS (SELECT grouping, class, count(mean_y) AS present FROM r GROUP BY ALL),
pairs AS (SELECT a.grouping, a.class AS class_a, b.class AS class_b,
                 a.present AS pa, b.present AS pb
          FROM c a JOIN c b ON a.grouping = b.grouping),
corr AS (SELECT a.grouping, a.class AS class_a, b.class AS class_b,
                {q.pearson_sql('a.mean_y', 'b.mean_y')} AS r
         FROM r a JOIN r b ON a.grouping = b.grouping AND a.timestamp = b.timestamp
         GROUP BY ALL)
SELECT pairs.grouping, pairs.class_a, pairs.class_b,
       CASE WHEN pa = p.periods AND pb = p.periods THEN corr.r END AS correlation,
       p.periods
FROM pairs JOIN p USING (grouping)
LEFT JOIN corr ON corr.grouping = pairs.grouping AND corr.class_a = pairs.class_a
              AND corr.class_b = pairs.class_b
"""

EQUITY_CURVE_SQL = f"""
WITH {_RETURNS_CTE},
r AS (SELECT grouping, class, timestamp, avg(y) AS mean_y FROM tagged GROUP BY ALL)
SELECT grouping, class, timestamp, mean_y,
       sum(mean_y) OVER (PARTITION BY grouping, class ORDER BY timestamp
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
FROM r
"""

PANEL_PROFILE_SQL = f"""
WITH k AS (SELECT timestamp, id, count(*) AS copies,
                  max(CASE WHEN y IS NOT NULL AND NOT ({q.is_nan('y')}) THEN 1 ELSE 0 END) AS labelled
           FROM panel GROUP BY timestamp, id)
SELECT sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(DISTINCT timestamp)::BIGINT AS periods, count(DISTINCT id)::BIGINT AS entities,
       min(timestamp) AS first_period, max(timestamp) AS last_period,
       sum(labelled)::BIGINT AS labelled_rows
FROM k
"""

_COVERAGE_COLS = FACTORS + ["y"]
FACTOR_COVERAGE_SQL = f"""
WITH {q.clean_cte(FACTORS)},
w AS (SELECT timestamp, count(*) AS rows, {", ".join(f"count({c}) AS {c}" for c in _COVERAGE_COLS)}
      FROM clean GROUP BY timestamp),
l AS ({q.long_union("w", ["timestamp", "rows"], _COVERAGE_COLS, "factor", "filled")})
SELECT factor, timestamp, rows, filled, filled / rows AS filled_share FROM l
"""

FACTOR_SELECT_SQL = f"""
SELECT id, timestamp, {", ".join(q.clean(c) for c in SEGMENTED_FACTORS + ["y"])} FROM panel
"""

TIME_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT timestamp FROM panel WHERE timestamp IS NOT NULL),
p AS (SELECT timestamp, CAST(row_number() OVER (ORDER BY timestamp) - 1 AS INTEGER) AS position,
             count(*) OVER () AS n FROM d)
SELECT timestamp, position, CASE WHEN position < n // 2 THEN 'train' ELSE 'test' END AS half FROM p
"""

FACTOR_STACK_SQL = f"""
WITH {q.clean_cte(SEGMENTED_FACTORS, with_target=False)}
{q.long_union("clean", ["timestamp", "id"], SEGMENTED_FACTORS)}
"""

FACTOR_SCREEN_SQL = f"""WITH {q.clean_cte(FACTORS)}, {q.SPLIT_CTE}, {q.train_cte()},
l AS ({q.long_union('(SELECT * FROM train WHERE y IS NOT NULL)', ['timestamp', 'y'], FACTORS)}),
r AS (SELECT factor, timestamp, rank() OVER (PARTITION BY factor, timestamp ORDER BY value)
             + (count(*) OVER (PARTITION BY factor, timestamp, value) - 1) / 2.0 AS a,
             rank() OVER (PARTITION BY factor, timestamp ORDER BY y)
             + (count(*) OVER (PARTITION BY factor, timestamp, y) - 1) / 2.0 AS b
      FROM l WHERE value IS NOT NULL),
c AS (SELECT factor, timestamp, covar_pop(a, b) / sqrt(var_pop(a) * var_pop(b)) AS ic FROM r
      GROUP BY ALL HAVING min(a) < max(a) AND min(b) < max(b)),
f AS (SELECT factor, count(*) AS periods, avg(ic) AS mean_ic, stddev_samp(ic) AS sd_ic,
             avg(CASE WHEN ic > 1e-9 THEN 1.0 ELSE 0.0 END) AS positive_share FROM c GROUP BY factor)
SELECT factor, coalesce(periods, 0) AS periods, mean_ic, sd_ic,
       CASE WHEN sd_ic >= 1e-9 THEN mean_ic / sd_ic * sqrt(periods) END AS t_stat, positive_share
FROM (SELECT unnest({FACTORS}) AS factor) LEFT JOIN f USING (factor)"""

# Each period's distribution is compared with the training one at all values of both.
FACTOR_DRIFT_SQL = f"""WITH {q.clean_cte(FACTORS, with_target=False)}, {q.SPLIT_CTE}, {q.train_cte()}, {q.test_cte()},
a AS ({q.long_union('train', ['timestamp'], FACTORS)}), b AS ({q.long_union('test', ['timestamp'], FACTORS)}),
ta AS (SELECT factor, count(*) AS n, count(value) AS present, min(value) AS lo, max(value) AS hi FROM a GROUP BY factor),
tb AS (SELECT factor, timestamp, count(*) AS rows, count(value) AS present FROM b GROUP BY ALL),
o AS (SELECT factor, timestamp, count(*) AS outside FROM b JOIN ta USING (factor) WHERE value < lo OR value > hi GROUP BY ALL),
u AS (SELECT factor, t.timestamp, value, count(*) AS ka, 0 AS kb FROM a JOIN (SELECT DISTINCT timestamp FROM test) t ON true
      WHERE value IS NOT NULL GROUP BY ALL
      UNION ALL SELECT factor, timestamp, value, 0, count(*) FROM b WHERE value IS NOT NULL GROUP BY ALL),
v AS (SELECT factor, timestamp, value, sum(ka) AS ka, sum(kb) AS kb FROM u GROUP BY ALL),
w AS (SELECT factor, timestamp, sum(ka) OVER s AS ca, sum(kb) OVER s AS cb FROM v
      WINDOW s AS (PARTITION BY factor, timestamp ORDER BY value)),
d AS (SELECT factor, timestamp, max(abs(ca / ta.present - cb / tb.present)) AS distance
      FROM w JOIN ta USING (factor) JOIN tb USING (factor, timestamp) WHERE ta.present > 0 AND tb.present > 0 GROUP BY ALL)
SELECT factor, timestamp, tb.rows, 1 - tb.present / tb.rows AS missing_share, 1 - ta.present / ta.n AS train_missing_share,
       CASE WHEN ta.present > 0 AND tb.present > 0 THEN coalesce(outside, 0) / tb.present END AS outside_share, distance
FROM tb JOIN ta USING (factor) LEFT JOIN o USING (factor, timestamp) LEFT JOIN d USING (factor, timestamp)"""
