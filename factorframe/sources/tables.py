"""Readers for the four tables of the panel forecasting domain.

Every reader applies the declared schema: no inference, so a new file with a
drifted type fails loudly instead of silently changing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorframe.schema import (FORECASTS_SCHEMA, MODEL_TERMS_SCHEMA, PANEL_SCHEMA,
                                RUNS_SCHEMA)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FORECASTS_SCHEMA).parquet(path)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUNS_SCHEMA).parquet(path)


def read_model_terms(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_TERMS_SCHEMA).parquet(path)


class Tables:
    """The tables of one data folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def panel(self) -> DataFrame:
        return read_panel(self.spark, self.path("panel"))

    def forecasts(self) -> DataFrame:
        return read_forecasts(self.spark, self.path("forecasts"))

    def runs(self) -> DataFrame:
        return read_runs(self.spark, self.path("runs"))

    def model_terms(self) -> DataFrame:
        return read_model_terms(self.spark, self.path("model_terms"))
