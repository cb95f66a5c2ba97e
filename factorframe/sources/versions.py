"""Tables that change all at once.

New files are written beside the old ones, and then one small note says which of
them count.  Readers follow the latest note.  A job that stops before its note is
there leaves everything as it was, so nothing is lost or half replaced.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(spark: SparkSession, path: str):
    """The path's file system and a function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def new_version() -> str:
    return f"v{uuid.uuid4().hex[:16]}"


def _notes(spark: SparkSession, path: str) -> list[str]:
    files, make = _files(spark, path)
    folder = make(f"{path}/_notes")
    if not files.exists(folder):
        return []
    names = (status.getPath().getName() for status in files.listStatus(folder))
    return sorted(name for name in names if not name.startswith("."))


def publish(spark: SparkSession, path: str, note: str) -> None:
    """Make ``note`` the latest one.  It appears whole or not at all."""
    files, make = _files(spark, path)
    last = _notes(spark, path)
    draft = make(f"{path}/_notes/.{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(bytearray(note.encode()))
    stream.close()
    if not files.rename(draft, make(f"{path}/_notes/{int(last[-1]) + 1 if last else 0:012d}")):
        raise RuntimeError(f"another job has changed {path} at the same time")


def published(spark: SparkSession, path: str) -> str | None:
    """The latest note, or None before the first."""
    last = _notes(spark, path)
    if not last:
        return None
    return "\n".join(row[0] for row in spark.read.text(f"{path}/_notes/{last[-1]}").collect())


class VersionedTable:
    """A Parquet table in parts (periods, say) of which some are replaced at a time."""

    def __init__(self, spark: SparkSession, path: str, part: str = "timestamp"):
        self.spark, self.path, self.part = spark, path, part

    def versions(self) -> dict[str, str]:
        """The version that counts, by part."""
        return json.loads(published(self.spark, self.path) or "{}")

    def read(self) -> DataFrame | None:
        """All parts, or None before the first rows.  Files of other versions are
        ruled out by their folders' names, before they are opened."""
        versions = self.versions()
        if not versions:
            return None
        current = F.create_map(*[F.lit(x) for pair in versions.items() for x in pair])
        return (self.spark.read.parquet(f"{self.path}/data")
                .where(F.col("version") == F.try_element_at(current, F.col(self.part).cast("string")))
                .drop("version"))

    def parts_of(self, rows: DataFrame) -> DataFrame | None:
        """The table's rows in those parts that ``rows`` has, too."""
        table = self.read()
        return None if table is None else table.where(F.col(self.part).isin(self.list_parts(rows)))

    def list_parts(self, rows: DataFrame) -> list:
        return [row[0] for row in rows.select(self.part).distinct().collect()]

    def replace(self, rows: DataFrame, parts: list | None = None) -> None:
        """Put ``rows`` in place of the given parts, or of all that they belong to.  Rows may
        be made from the table itself.  A given part without rows is emptied."""
        version = new_version()
        folder = f"{self.path}/data/version={version}"
        rows.hint("rebalance", self.part).write.partitionBy(self.part).parquet(folder)
        if parts is None:
            written = self.spark.read.schema(rows.schema).parquet(folder)
            parts = self.list_parts(written)
        if parts:
            publish(self.spark, self.path, json.dumps(
                self.versions() | {str(part): version for part in parts}))
