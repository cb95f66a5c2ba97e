"""Session helpers: building a session, locating shared storage, cutting lineage."""

from __future__ import annotations

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "factorframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    return None


def require_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint root.  A session in local mode, where one process
    does everything, gets a fresh private folder if it has none; on any cluster
    the setting is required, because streaming state and written tables must live
    where every executor can reach them."""
    root = checkpoint_root(spark)
    if root is not None:
        return root
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="factorframe-"))
        return checkpoint_root(spark)
    raise RuntimeError(
        "spark.checkpoint.dir is not set: streaming state and written tables need a "
        "shared folder that every executor can reach")


def share_package(spark: SparkSession) -> None:
    """Let Python workers also look for packages where this one lies, so that
    functions that run in tasks can be imported there.  Executors on machines
    without that folder need the package installed or sent along."""
    environment = spark.sparkContext.environment
    folder = str(Path(__file__).resolve().parent.parent)
    paths = [path for path in environment.get("PYTHONPATH", "").split(":") if path]
    if folder not in paths:
        environment["PYTHONPATH"] = ":".join([*paths, folder])


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{require_checkpoint_root(spark)}/factorframe/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise a stage as a Parquet table under the shared checkpoint root
    and continue from the written table.

    Later stages then reuse the result instead of recomputing its plan, and a
    lost executor replays only from the written table.  One write job, no
    double computation (a reliable RDD checkpoint of an unpersisted plan
    computes it twice), and the read-back is columnar, so later projections
    prune columns.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
