"""Session helpers: a sensible builder and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session tuned for these jobs; cluster deployments pass their own settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName("uptake")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` itself, so that later sessions find the same
    folder: the context's own checkpoint folder lies below it under a new name for
    each session, and is used only where the setting is absent. It must be on storage every
    executor can reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    root = root or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def job_folder(spark: SparkSession, root: str, job: str) -> str:
    """A stable folder under the checkpoint root for one job over one input folder.

    Stable so that a later step (evaluation, scoring) finds what an earlier step
    (training) saved for the same inputs.
    """
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/uptake/{digest}/{job}"


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/uptake/runs/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, job: str, *partition: str) -> str:
    """Write a table to a fresh shared folder; its path."""
    path = scratch_folder(df.sparkSession, job)
    df.write.partitionBy(*partition).parquet(path)
    return path
