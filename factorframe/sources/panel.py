"""Cleaning and ingest of the raw panel.

The raw panel arrives as 32-bit floats with NaN for a missing factor, some rows
delivered twice, and rows out of period order.  The clean panel widens every
factor and the target to double, turns NaN into null and keeps one row per
(timestamp, id).  Repeated rows are equal in every column, so keeping any copy
is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.schema import FACTORS, KEYS, TARGET
from factorframe.session import require_checkpoint_root


def as_clean_double(name: str) -> Column:
    """Widen to double and read NaN as missing."""
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")).alias(name)


def key_is_present() -> Column:
    return F.col("timestamp").isNotNull() & F.col("id").isNotNull()


def clean_panel(raw: DataFrame, factors: Sequence[str] | None = None,
                with_target: bool = True, copies_only: bool = True) -> DataFrame:
    """One row per (timestamp, id) with the listed factors (all by default) and y.

    Only the requested columns are read and shuffled: the projection sits below
    the de-duplication, so the Parquet scan prunes every other column.  Rows
    repeated under one key are delivered as exact copies, so a plain DISTINCT
    (no per-column ``first`` buffers) removes them; ``copies_only=False``
    de-duplicates on the key alone for inputs without that guarantee.
    """
    factors = list(FACTORS if factors is None else factors)
    values = factors + ([TARGET] if with_target else [])
    exprs = ["timestamp", "id"] + [
        f"nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)) AS `{c}`" for c in values]
    projected = raw.where("timestamp IS NOT NULL AND id IS NOT NULL").selectExpr(*exprs)
    return projected.distinct() if copies_only else projected.dropDuplicates(KEYS)


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows that cannot be keyed: a null id or timestamp."""
    return raw.where(~key_is_present())


def factor_map(factors: Sequence[str] | None = None) -> Column:
    """All factors of a wide row as a map from column name to value."""
    factors = list(FACTORS if factors is None else factors)
    pairs = []
    for name in factors:
        pairs += [F.lit(name), F.col(name)]
    return F.create_map(*pairs).alias("factors")


def as_mapped_panel(wide: DataFrame, factors: Sequence[str] | None = None,
                    with_target: bool = True) -> DataFrame:
    cols = [F.col("timestamp"), F.col("id"), factor_map(factors)]
    if with_target:
        cols.append(F.col(TARGET))
    return wide.select(*cols)


def table_location(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder under the shared checkpoint root for a table derived from
    ``source``; reruns on the same source reuse (and replace) it."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{require_checkpoint_root(spark)}/factorframe/tables/{name}-{tag}"


def ingest_panel(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean panel as a Parquet table and quarantine unkeyed rows.

    A rerun replaces both tables.  Rows are sorted by period inside each file, so
    row-group statistics let later readers skip whole files when they filter on
    the time split.
    """
    quarantined_rows(raw).write.mode("overwrite").parquet(quarantine_path)
    (clean_panel(raw, copies_only=False)
     .sortWithinPartitions("timestamp")
     .write.mode("overwrite").parquet(table_path))
    spark = raw.sparkSession
    return spark.read.parquet(table_path)
