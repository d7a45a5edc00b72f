"""Session helpers: a tuned SparkSession and per-run folders for written results."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on.  ANSI mode makes overflow, division by
# zero and failed casts errors, which is how the jobs reject bad input.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "bizframe", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession configured for the jobs in this library."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.setdefault("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # An existing session keeps its static settings; runtime SQL settings are applied.
    for key, value in conf.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their snapshots and stream checkpoints below it, so every
    executor and a restarted driver see the same files.  The folder is read
    from the session; it is never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def store_dir(spark: SparkSession, label: str) -> str:
    """The lasting folder of a stored report under the shared folder, the same on every run."""
    return f"{shared_dir(spark)}/bizframe/stores/{label}"


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/bizframe/{label}/{uuid.uuid4().hex}"
