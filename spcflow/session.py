"""Session helpers: the settings every job relies on, and where lineage cuts go."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the reports depend on: UTC dates, adaptive execution for runtime
# re-planning (partition coalescing, skew splits, broadcast conversion).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "spcflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create or get a session with the library defaults; extra settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All day buckets are UTC dates; pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reads the setting from the session (or the SparkContext's checkpoint dir) and
    raises when neither is set: machine-local temporary folders do not survive the
    loss of an executor, so the library never invents one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def use_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> None:
    """For tests and local runs: point checkpoints at ``folder`` only when the
    session names no checkpoint folder of its own."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if not jdir.isDefined():
            spark.sparkContext.setCheckpointDir(folder)


def materialize(df, purpose: str = "stage"):
    """Write ``df`` once as a Parquet table in a fresh folder under the checkpoint
    root and continue from the written copy: lineage is cut, the copy survives
    executor loss, and later reads are columnar scans."""
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
