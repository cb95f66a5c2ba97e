"""Jobs of the normalisation stage: class medians and imputation, percentile
buckets and normal scores, range lookups, cross-sectional scaling, and the
prepared feature sets of both forecasting models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.functions.labels import class_text
from factorframe.functions.normal import centred_square, score_of_bucket
from factorframe.operators import normalize as nz
from factorframe.operators import ranks
from factorframe.operators.classes import POOLED
from factorframe.plans import sqltext as q
from factorframe.plans.context import PanelContext
from factorframe.schema import (CLASS_PRIMARY, CLASS_VALUES, ENSEMBLE_FACTORS,
                                SEGMENTED_FACTORS, squared_name)
from factorframe.session import cut_lineage, scratch_path

A = SEGMENTED_FACTORS
B = ENSEMBLE_FACTORS
KEYS = ["timestamp", "id"]


def _long(df: DataFrame, factors: Sequence[str], value: str, suffix: str = "") -> DataFrame:
    cols = [F.col(f + suffix).alias(f) for f in factors] if suffix else [F.col(f) for f in factors]
    return df.select(*KEYS, *cols).unpivot(KEYS, list(factors), "factor", value)


# ---------------------------------------------------------------- medians and imputation

def group_median(spark: SparkSession, root: str) -> DataFrame:
    ctx = PanelContext(spark, root)
    return nz.group_medians(ctx.train(A, with_target=False), A)


def approx_group_median(spark: SparkSession, root: str) -> DataFrame:
    ctx = PanelContext(spark, root)
    return nz.group_medians(ctx.train(A, with_target=False), A, exact=False)


def imputed_panel(ctx: PanelContext, factors: Sequence[str] = A) -> DataFrame:
    """Every clean row of both halves with missing factors filled from the
    training medians of its class pair."""
    medians = nz.group_medians(ctx.train(factors, with_target=False), factors)
    return nz.impute_medians(ctx.clean(factors), medians, factors)


def impute_group_median(spark: SparkSession, root: str) -> DataFrame:
    ctx = PanelContext(spark, root)
    return imputed_panel(ctx).select(*KEYS, *A, "y")


# ---------------------------------------------------------------- buckets and scores

def training_lookup(ctx: PanelContext, factors: Sequence[str] = A) -> tuple[DataFrame, nz.RangeLookup]:
    table = nz.fit_ranges(ctx.train(factors, with_target=False), factors)
    lookup = nz.RangeLookup.from_table(table, ["factor"])
    return lookup.table(ctx.spark), lookup


def percentile_bucket(spark: SparkSession, root: str) -> DataFrame:
    ctx = PanelContext(spark, root)
    _, lookup = training_lookup(ctx)
    rows = nz.bucket_columns(ctx.train(A, with_target=False), lookup, A)
    return _long(rows, A, "bucket", "_bucket")


def rank_gaussianize(spark: SparkSession, root: str) -> DataFrame:
    ctx = PanelContext(spark, root)
    _, lookup = training_lookup(ctx)
    rows = nz.bucket_columns(ctx.train(A, with_target=False), lookup, A)
    return _long(rows, A, "bucket", "_bucket").withColumn("z", score_of_bucket(F.col("bucket")))


def bucket_ranges(spark: SparkSession, root: str) -> DataFrame:
    ctx = PanelContext(spark, root)
    table, _ = training_lookup(ctx)
    return table


def bucket_lookup(spark: SparkSession, root: str) -> DataFrame:
    ctx = PanelContext(spark, root)
    _, lookup = training_lookup(ctx)
    rows = nz.bucket_columns(ctx.test(A, with_target=False), lookup, A)
    return _long(rows, A, "bucket", "_bucket").withColumn("z", score_of_bucket(F.col("bucket")))


def approx_percentile_bucket(spark: SparkSession, root: str) -> DataFrame:
    ctx = PanelContext(spark, root)
    long = _long(ctx.train(A, with_target=False), A, "value")
    return ranks.approx_buckets(long, ["factor"]).select(*KEYS, "factor", "bucket")


# ---------------------------------------------------------------- cross-sections

def gaussianized_training(ctx: PanelContext, factors: Sequence[str] = A) -> DataFrame:
    """Training rows with every factor replaced by its normal score, and y."""
    _, lookup = training_lookup(ctx, factors)
    return nz.gaussianize(ctx.train(factors), lookup, factors)


def _period_stat(ctx: PanelContext, stat: str) -> DataFrame:
    z = gaussianized_training(ctx)
    moments = nz.period_moments(z, A + ["y"])
    cols = A + ["y"]
    return moments.select("timestamp", *[F.col(f"{c}_{stat}").alias(c) for c in cols]) \
        .unpivot(["timestamp"], cols, "column", "mean" if stat == "mean" else "sd")


def period_mean(spark: SparkSession, root: str) -> DataFrame:
    return _period_stat(PanelContext(spark, root), "mean")


def period_std(spark: SparkSession, root: str) -> DataFrame:
    return _period_stat(PanelContext(spark, root), "sd")


def _zscored(ctx: PanelContext) -> DataFrame:
    return nz.scale_cross_sections(gaussianized_training(ctx), A)


def cross_section_zscore(spark: SparkSession, root: str) -> DataFrame:
    return _long(_zscored(PanelContext(spark, root)), A, "value")


def square_features(spark: SparkSession, root: str) -> DataFrame:
    scaled = _zscored(PanelContext(spark, root))
    squares = scaled.select(*KEYS, *[centred_square(F.col(f)).alias(squared_name(f)) for f in A])
    return _long(squares, [squared_name(f) for f in A], "value")


def ensemble_scores(ctx: PanelContext) -> DataFrame:
    """Normal scores of the class-ensemble factors, missing set to 0; y kept."""
    z = gaussianized_training(ctx, B)
    return z.fillna(0.0, subset=B)


def impute_constant(spark: SparkSession, root: str) -> DataFrame:
    return _long(ensemble_scores(PanelContext(spark, root)), B, "z")


# ---------------------------------------------------------------- segmented-model features

def normalized_training(ctx: PanelContext, medians: DataFrame | None = None) -> tuple[DataFrame, nz.RangeLookup]:
    """The 34 training features of the segmented model, wide: imputed,
    gaussianised over the whole training half, scaled per period, squared.
    Raw class columns are kept as ``raw_technical_22`` / ``raw_technical_34``."""
    train = ctx.train(A)
    if medians is None:
        medians = nz.collected(nz.group_medians(ctx.train(A, with_target=False), A))
    imputed = nz.impute_medians(train, medians, A)
    imputed = cut_lineage(imputed.withColumn("raw_" + CLASS_PRIMARY, F.col(CLASS_PRIMARY)), "imputed")
    lookup = nz.RangeLookup.from_table(nz.fit_ranges(imputed, A), ["factor"])
    z = nz.gaussianize(imputed, lookup, A)
    scaled = nz.scale_cross_sections(z, A)
    return nz.add_squares(scaled, A), lookup


def _features_long(wide: DataFrame) -> DataFrame:
    values = _long(wide, A, "value")
    squares = wide.select(*KEYS, *[F.col(squared_name(f)).alias(f) for f in A])
    squares = squares.unpivot(KEYS, A, "factor", "zsq")
    return values.join(squares, KEYS + ["factor"])


def normalize_panel(spark: SparkSession, root: str) -> DataFrame:
    wide, _ = normalized_training(PanelContext(spark, root))
    return _long_pair(wide)


def _long_pair(wide: DataFrame) -> DataFrame:
    """value and zsq per row and factor in one unpivot (no self-join)."""
    structs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value"),
                                 F.col(squared_name(f)).alias("zsq")) for f in A])
    return wide.select(*KEYS, F.inline(structs))


def prepare_scoring(test: DataFrame, medians: DataFrame, lookup: nz.RangeLookup,
                    factors: Sequence[str] = A) -> DataFrame:
    """Normalise test rows with training lookups: impute, normal score,
    scale per test period, square.  Test rows never touch a lookup."""
    imputed = nz.impute_medians(test, medians, factors)
    imputed = imputed.withColumn("raw_" + CLASS_PRIMARY, F.col(CLASS_PRIMARY))
    z = nz.gaussianize(imputed, lookup, factors)
    scaled = nz.scale_cross_sections(z, factors)
    return nz.add_squares(scaled, factors)


def score_prepare(spark: SparkSession, root: str) -> DataFrame:
    ctx = PanelContext(spark, root)
    train = ctx.train(A, with_target=False)
    medians = nz.collected(nz.group_medians(train, A))
    ranges = nz.fit_ranges(nz.impute_medians(train, medians, A), A)
    return _long_pair(prepare_scoring(ctx.test(A), medians, nz.RangeLookup.from_table(ranges, ["factor"])))


def write_bundle(medians: DataFrame, ranges: DataFrame, path: str) -> None:
    """Store the fitted lookups as two Parquet tables (infinite ends included)."""
    medians.write.mode("overwrite").parquet(f"{path}/medians")
    ranges.write.mode("overwrite").parquet(f"{path}/ranges")


def read_bundle(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/medians"), spark.read.parquet(f"{path}/ranges")


def bundle_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    ctx = PanelContext(spark, root)
    medians = nz.group_medians(ctx.train(A, with_target=False), A)
    ranges, _ = training_lookup(ctx)
    path = scratch_path(spark, "bundle")
    write_bundle(medians, ranges, path)
    _, ranges_back = read_bundle(spark, path)
    return ranges_back


# ---------------------------------------------------------------- class-ensemble features

CLASS_SEGMENTS = [POOLED] + ["-0.5", "0", "0.5"]


def with_class_segments(df: DataFrame, col: str = CLASS_PRIMARY) -> DataFrame:
    """Each row once in 'pooled' and once in its own class segment."""
    own = F.when(F.col(col).isin(*CLASS_VALUES), class_text(col))
    segs = F.filter(F.array(F.lit(POOLED), own), lambda s: s.isNotNull())
    return df.withColumn("segment", F.explode(segs))


def ensemble_segment_scores(ctx: PanelContext, factors: Sequence[str] = B):
    """Normal scores ranked within each class segment, missing set to 0."""
    rows = with_class_segments(ctx.train(factors))
    lookup = nz.RangeLookup.from_table(nz.fit_ranges(rows, factors, segment="segment"),
                                       ["segment", "factor"])
    z = nz.gaussianize(rows, lookup, factors, segment="segment")
    return z.fillna(0.0, subset=list(factors)), lookup


def class_ensemble_prepare(spark: SparkSession, root: str) -> DataFrame:
    z, _ = ensemble_segment_scores(PanelContext(spark, root))
    long = z.select("segment", *KEYS, *B).unpivot(["segment"] + KEYS, B, "factor", "z")
    return long.where((F.col("segment") == POOLED) | (F.col("factor") != CLASS_PRIMARY))


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what the jobs above return.

def _sql_medians(factors: Sequence[str]) -> str:
    both = "technical_22 IS NOT NULL AND technical_34 IS NOT NULL"
    return (f"paired AS (SELECT * FROM train WHERE {both}), "
            f"plong AS ({q.long_union('paired', ['technical_22', 'technical_34'], factors)}), "
            "med AS (SELECT technical_22, technical_34, factor, median(value) AS median, "
            "count(value) AS n FROM plong GROUP BY ALL)")


def _sql_imputed(factors: Sequence[str], source: str = "clean", name: str = "imputed") -> str:
    pivot = ", ".join(f"max(median) FILTER (WHERE factor = '{f}') AS m_{f}" for f in factors)
    filled = ", ".join(f"coalesce(c.{f}, mw.m_{f}) AS {f}" for f in factors)
    return (f"mw AS (SELECT technical_22 AS k22, technical_34 AS k34, {pivot} FROM med GROUP BY ALL), "
            f"{name} AS (SELECT c.timestamp, c.id, {filled}, c.y FROM {source} c LEFT JOIN mw "
            "ON c.technical_22 = mw.k22 AND c.technical_34 = mw.k34)")


def _sql_buckets(source: str, factors: Sequence[str], name: str, part: str = "factor",
                 extra_keys: Sequence[str] = ()) -> str:
    """Long rows of ``source`` with bucket and z (NULL for missing values)."""
    keys = list(extra_keys) + ["timestamp", "id"]
    k = ", ".join(keys)
    on = " AND ".join(f"l.{c} = b.{c}" for c in keys + ["factor"])
    return (f"{name}_l AS ({q.long_union(source, keys, factors)}), "
            f"{name}_b AS (SELECT {k}, factor, value, {q.bucket_expr('value', part)} AS bucket "
            f"FROM {name}_l WHERE value IS NOT NULL), "
            f"{name} AS (SELECT l.*, b.bucket, s.z FROM {name}_l l LEFT JOIN {name}_b b ON {on} "
            f"LEFT JOIN scores s ON s.bucket = b.bucket)")


def _sql_ranges(buckets: str) -> str:
    return ("lows AS (SELECT factor, bucket, min(value) AS lo FROM "
            f"{buckets} WHERE bucket IS NOT NULL GROUP BY ALL), "
            "ranges AS (SELECT factor, bucket, "
            "CASE WHEN row_number() OVER (PARTITION BY factor ORDER BY bucket) = 1 "
            "THEN CAST('-Infinity' AS DOUBLE) ELSE lo END AS lo, "
            "coalesce(lead(lo) OVER (PARTITION BY factor ORDER BY bucket), "
            "CAST('Infinity' AS DOUBLE)) AS hi, s.z FROM lows JOIN scores s USING (bucket))")


def _sql_scaled(zrows: str, name: str, by: str = "timestamp, factor") -> str:
    return (f"{name}_m AS (SELECT {by}, coalesce(avg(z), 0) AS mean, "
            "CASE WHEN stddev_samp(z) IS NULL OR stddev_samp(z) < 1e-12 THEN 1.0 "
            f"ELSE stddev_samp(z) END AS sd FROM {zrows} GROUP BY ALL), "
            f"{name} AS (SELECT r.timestamp, r.id, r.factor, (r.z - m.mean) / m.sd AS value, "
            "((r.z - m.mean) / m.sd * (r.z - m.mean) / m.sd - 1) / sqrt(2) AS zsq "
            f"FROM {zrows} r JOIN {name}_m m USING ({by}))")


_BASE = f"{q.clean_cte(A)}, {q.SPLIT_CTE}, {q.train_cte()}, {q.test_cte()}, {q.SCORES_CTE}"

GROUP_MEDIAN_SQL = f"""
WITH {_BASE}, {_sql_medians(A)}
SELECT technical_22, technical_34, factor, median, n FROM med
"""

IMPUTE_GROUP_MEDIAN_SQL = f"""
WITH {_BASE}, {_sql_medians(A)}, {_sql_imputed(A)}
SELECT * FROM imputed
"""

PERCENTILE_BUCKET_SQL = f"""
WITH {_BASE}, {_sql_buckets('train', A, 'tb')}
SELECT timestamp, id, factor, bucket FROM tb
"""

RANK_GAUSSIANIZE_SQL = f"""
WITH {_BASE}, {_sql_buckets('train', A, 'tb')}
SELECT timestamp, id, factor, bucket, z FROM tb
"""

BUCKET_RANGES_SQL = f"""
WITH {_BASE}, {_sql_buckets('train', A, 'tb')}, {_sql_ranges('tb')}
SELECT factor, bucket, lo, hi, z FROM ranges
"""

_LOOKUP = ("test_l AS ({long}), "
           "looked AS (SELECT t.timestamp, t.id, t.factor, t.value, r.bucket, r.z FROM test_l t "
           "LEFT JOIN ranges r ON r.factor = t.factor AND t.value >= r.lo AND t.value < r.hi)")

BUCKET_LOOKUP_SQL = f"""
WITH {_BASE}, {_sql_buckets('train', A, 'tb')}, {_sql_ranges('tb')},
{_LOOKUP.format(long=q.long_union('test', ['timestamp', 'id'], A))}
SELECT timestamp, id, factor, bucket, z FROM looked
"""

_PERIOD = (f"ycol AS (SELECT timestamp, 'y' AS factor, y AS z FROM train), "
           "zrows AS (SELECT timestamp, factor, z FROM tb UNION ALL SELECT * FROM ycol), "
           "pm AS (SELECT timestamp, factor AS \"column\", coalesce(avg(z), 0) AS mean, "
           "CASE WHEN stddev_samp(z) IS NULL OR stddev_samp(z) < 1e-12 THEN 1.0 "
           "ELSE stddev_samp(z) END AS sd FROM zrows GROUP BY ALL)")

PERIOD_MEAN_SQL = f"""
WITH {_BASE}, {_sql_buckets('train', A, 'tb')}, {_PERIOD}
SELECT timestamp, "column", mean FROM pm
"""

PERIOD_STD_SQL = f"""
WITH {_BASE}, {_sql_buckets('train', A, 'tb')}, {_PERIOD}
SELECT timestamp, "column", sd FROM pm
"""

CROSS_SECTION_ZSCORE_SQL = f"""
WITH {_BASE}, {_sql_buckets('train', A, 'tb')}, {_sql_scaled('tb', 'sc')}
SELECT timestamp, id, factor, value FROM sc
"""

SQUARE_FEATURES_SQL = f"""
WITH {_BASE}, {_sql_buckets('train', A, 'tb')}, {_sql_scaled('tb', 'sc')}
SELECT timestamp, id, factor || '_Sqr' AS factor, (value * value - 1) / sqrt(2) AS value FROM sc
"""

_BASE_B = f"{q.clean_cte(B)}, {q.SPLIT_CTE}, {q.train_cte()}, {q.SCORES_CTE}"

IMPUTE_CONSTANT_SQL = f"""
WITH {_BASE_B}, {_sql_buckets('train', B, 'tb')}
SELECT timestamp, id, factor, coalesce(z, 0.0) AS z FROM tb
"""

NORMALIZE_PANEL_SQL = f"""
WITH {_BASE}, {_sql_medians(A)}, {_sql_imputed(A, 'train', 'itrain')},
{_sql_buckets('itrain', A, 'ib')}, {_sql_scaled('ib', 'sc')}
SELECT timestamp, id, factor, value, zsq FROM sc
"""

SCORE_PREPARE_SQL = f"""
WITH {_BASE}, {_sql_medians(A)}, {_sql_imputed(A, 'test', 'itest')},
{_sql_imputed(A, 'train', 'itrain').replace('mw', 'mt')}, {_sql_buckets('itrain', A, 'tb')}, {_sql_ranges('tb')},
{_LOOKUP.format(long=q.long_union('itest', ['timestamp', 'id'], A))},
{_sql_scaled('looked', 'sc')}
SELECT timestamp, id, factor, value, zsq FROM sc
"""

BUNDLE_ROUNDTRIP_SQL = BUCKET_RANGES_SQL

_SEGMENT_ROWS = ("segrows AS (SELECT 'pooled' AS segment, * FROM train UNION ALL "
                 f"SELECT {q.class_text('technical_22')} AS segment, * FROM train "
                 "WHERE technical_22 IN (-0.5, 0.0, 0.5))")

CLASS_ENSEMBLE_PREPARE_SQL = f"""
WITH {_BASE_B}, {_SEGMENT_ROWS},
{_sql_buckets('segrows', B, 'sb', part='segment, factor', extra_keys=['segment'])}
SELECT segment, timestamp, id, factor, coalesce(z, 0.0) AS z FROM sb
WHERE segment = 'pooled' OR factor <> 'technical_22'
"""
