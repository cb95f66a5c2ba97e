"""Shared starting point of the panel jobs: the raw panel, its time split and
clean projections of it."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators.split import TimeSplit, find_split
from factorframe.schema import FACTORS, KEYS, TARGET
from factorframe.session import cut_lineage
from factorframe.sources.panel import clean_panel
from factorframe.sources.tables import Tables


class PanelContext:
    """The panel of a folder.  A given ``split`` and ``last`` period replace the panel's own.
    ``written`` are its clean rows, if a table has them already."""

    def __init__(self, spark: SparkSession, root: str, split: TimeSplit | None = None,
                 last: int | None = None, written: DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.last = last
        self.written = written if last is None or written is None else written.where(F.col("timestamp") <= last)
        if split:
            self.split = split

    @cached_property
    def raw(self) -> DataFrame:
        panel = self.tables.panel()
        return panel if self.last is None else panel.where(F.col("timestamp") <= self.last)

    @cached_property
    def split(self) -> TimeSplit:
        return find_split(self.raw)

    def stored(self, factors: Sequence[str]) -> PanelContext:
        """The same panel with the clean rows of these factors written once.  Every stage of
        a fit reads them again, and would clean them again."""
        found = copy(self)
        found.written = cut_lineage(self.clean(list(dict.fromkeys(factors))), "clean-panel")
        return found

    def clean(self, factors: Sequence[str] | None = None, with_target: bool = True) -> DataFrame:
        if self.written is None:
            return clean_panel(self.raw, factors, with_target)
        return self.written.select(*KEYS, *(FACTORS if factors is None else factors),
                                   *([TARGET] if with_target else []))

    def train(self, factors: Sequence[str] | None = None, with_target: bool = True) -> DataFrame:
        return self.split.train(self.clean(factors, with_target))

    def test(self, factors: Sequence[str] | None = None, with_target: bool = True) -> DataFrame:
        return self.split.test(self.clean(factors, with_target))

    def labelled_train(self, factors: Sequence[str] | None = None) -> DataFrame:
        return self.train(factors).where(F.col("y").isNotNull())


class TrainingRows(PanelContext):
    """A panel given as rows that are all for training.  The factors that models need are
    written once, since every stage of a fit reads them again."""

    def __init__(self, rows: DataFrame, factors: Sequence[str]):
        self.spark = rows.sparkSession
        self.raw = self.written = cut_lineage(clean_panel(rows, factors), "training-rows")
        count, first, last = self.raw.agg(
            F.count_distinct("timestamp"), F.min("timestamp"), F.max("timestamp")).first()
        if not count:
            raise ValueError("no training rows with an id and a timestamp")
        self.split = TimeSplit(count, last + 1, first, last)
