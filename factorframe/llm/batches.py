"""Small helpers for code that runs on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.session import share_package

ROWS_AT_ONCE = 256
BATCH_BYTES = 4 << 20


def prepare_session(spark: SparkSession) -> None:
    """Make a session ready for jobs that read texts in Python: its tasks can
    import this package, and they get the rows in batches of about 4 MB.  Spark's
    own 64 MB are held several times over by the JVM and by Python, for every task.
    A session with a limit of its own keeps it."""
    share_package(spark)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting) == f"{64 << 20}b":
        spark.conf.set(setting, f"{BATCH_BYTES}b")


@lru_cache(maxsize=1)
def kept(make: Callable, *arguments) -> Any:
    """What ``make`` returns, kept by a Python worker from one task to the next.
    Only the latest is kept, so one job's word memory makes room for the next."""
    return make(*arguments)


def values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """The column's Python values, converted a few rows at a time so that very
    long texts are not all held twice."""
    for start in range(0, len(column), ROWS_AT_ONCE):
        yield from column.slice(start, ROWS_AT_ONCE).to_pylist()


def keep_rows(documents: DataFrame, wanted: Callable[[str | None], bool]) -> DataFrame:
    """The documents whose ``text`` is wanted, with all their columns.  Only the
    texts go to Python, and one truth value for each comes back."""
    @F.arrow_udf("boolean")
    def is_wanted(texts: pa.Array) -> pa.Array:
        return pa.array(map(wanted, values(texts)), pa.bool_())

    return documents.where(is_wanted("text"))
