"""Stream sources over Parquet folders (or a single delivered file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_path(path: str) -> str:
    """File streams watch a folder; a table delivered as one ``.parquet`` file
    is watched through a glob that matches that file only."""
    trimmed = path.rstrip("/")
    if trimmed.endswith(".parquet"):
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return trimmed


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches through ``handler``
    (a foreachBatch function), checkpointed so a restart resumes where the
    last committed batch ended."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
