"""Class analysis: routing rows to class segments, mean return per class and
period, the class pivot, correlation of class series and equity curves.

Per-period class means are a single aggregation with map-side combining, so a
class holding a third of all rows costs no more than any other.  Everything
after that works on the per-period series, whose size is classes × periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.labels import class_label, class_text, sign_label
from factorframe.functions.stats import pearson
from factorframe.schema import CLASS_PRIMARY, CLASS_SECONDARY, CLASS_VALUES

POOLED = "pooled"
CLASS_PAIR = [CLASS_PRIMARY, CLASS_SECONDARY]


def segment_assign(clean: DataFrame, col: str = CLASS_PRIMARY) -> DataFrame:
    """Each row once in the pooled segment and once in its own class segment
    (when its class is exactly one of the class values), with its sign segment."""
    own = F.when(F.col(col).isin(*CLASS_VALUES), class_text(col))
    segments = F.filter(F.array(F.lit(POOLED), own), lambda s: s.isNotNull())
    return clean.select(
        "timestamp", "id",
        F.explode(segments).alias("segment"),
        sign_label(col).alias("sign_segment"))


def class_label_counts(clean: DataFrame, keys=(CLASS_PRIMARY, CLASS_SECONDARY)) -> DataFrame:
    """Distinct class pairs with their printed label and row count."""
    keys = list(keys)
    return (clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .select(*keys, class_label(keys).alias("label"), "rows"))


def class_returns(clean: DataFrame, first: str = CLASS_PRIMARY,
                  second: str = CLASS_SECONDARY) -> DataFrame:
    """Mean y per grouping, class and period for each class column and the pair.

    Each labelled row is tagged with its three (grouping, class) memberships and
    aggregated once, instead of three scans and a union.
    """
    tags = F.array(
        F.struct(F.lit(first).alias("grouping"), class_text(first).alias("class")),
        F.struct(F.lit(second).alias("grouping"), class_text(second).alias("class")),
        F.struct(F.lit("both").alias("grouping"), class_label([first, second]).alias("class")),
    )
    return (clean.where(F.col("y").isNotNull())
            .select("timestamp", "y", F.inline(tags))
            .groupBy("grouping", "class", "timestamp")
            .agg(F.avg("y").alias("mean_y"), F.count(F.lit(1)).alias("rows")))


def class_pivot(clean: DataFrame, col: str = CLASS_PRIMARY) -> DataFrame:
    """One row per period with the mean y of each class side by side.

    Conditional averages in one aggregation replace a pivot, so no extra job is
    needed to discover the pivot values.
    """
    c = F.col(col)
    labelled = clean.where(F.col("y").isNotNull())
    return labelled.groupBy("timestamp").agg(
        F.avg(F.when(c == -0.5, F.col("y"))).alias("m_neg"),
        F.avg(F.when(c == 0.0, F.col("y"))).alias("m_zero"),
        F.avg(F.when(c == 0.5, F.col("y"))).alias("m_pos"),
        F.avg(F.when(c.isNull(), F.col("y"))).alias("m_na"),
    )


def class_correlation(returns: DataFrame, pairwise: bool = False) -> DataFrame:
    """Pearson matrix of the class series within each grouping, in long form.

    The periods of a grouping are those where any of its classes has a mean.  A
    series with a gap in them gives NULL (unless ``pairwise``).  The pairing join
    runs on (grouping, timestamp) over the per-period series only.
    """
    series = returns.select("grouping", "class", "timestamp", "mean_y")
    periods = series.groupBy("grouping").agg(F.countDistinct("timestamp").alias("periods"))
    coverage = (series.groupBy("grouping", "class")
                .agg(F.count("mean_y").alias("present"))
                .join(periods, "grouping"))
    classes_a = coverage.select("grouping", F.col("class").alias("class_a"),
                                F.col("present").alias("present_a"), "periods")
    classes_b = coverage.select("grouping", F.col("class").alias("class_b"),
                                F.col("present").alias("present_b"))
    pairs = classes_a.join(classes_b, "grouping")
    a = series.select("grouping", F.col("class").alias("class_a"), "timestamp",
                      F.col("mean_y").alias("ya"))
    b = series.select("grouping", F.col("class").alias("class_b"), "timestamp",
                      F.col("mean_y").alias("yb"))
    corr = (a.join(b, ["grouping", "timestamp"])
            .groupBy("grouping", "class_a", "class_b")
            .agg(pearson("ya", "yb").alias("r")))
    complete = (F.col("present_a") == F.col("periods")) & (F.col("present_b") == F.col("periods"))
    value = F.col("r") if pairwise else F.when(complete, F.col("r"))
    return (pairs.join(corr, ["grouping", "class_a", "class_b"], "left")
            .select("grouping", "class_a", "class_b", value.alias("correlation"),
                    F.col("periods").cast("bigint").alias("periods")))


def equity_curve(returns: DataFrame) -> DataFrame:
    """Running (uncompounded) sum of each class's mean return over periods."""
    w = (Window.partitionBy("grouping", "class").orderBy("timestamp")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return returns.select("grouping", "class", "timestamp", "mean_y",
                          F.sum("mean_y").over(w).alias("equity"))
