"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the funnel jobs on a large cluster.  Adaptive
# execution re-plans joins from measured sizes (a join side is broadcast
# only when it is measured to be small), coalesces small shuffle
# partitions and splits skewed ones: one house lead holds a large share of
# the call log.  The shuffle starts wide and is coalesced down to about
# 256 MB per partition, and scans read about 256 MB per task.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "leadflow", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # One machine: a shuffle as wide as a cluster's only adds tasks.
            settings["spark.sql.shuffle.partitions"] = "16"
    for key, value in {**settings, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), so
    every executor and a restarted driver see the same files.  When that
    is not set, the session's warehouse folder (``spark.sql.warehouse.dir``),
    where the catalog keeps its tables, is used instead.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir") + "/leadflow-work"
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/leadflow/{job}/run-{uuid.uuid4().hex}"
