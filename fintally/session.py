"""Spark session and shared-storage helpers."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "fintally",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session tuned for the library's plans.

    AQE stays on so that joins against small dimensions become broadcast joins
    only after their real size is known, skewed join partitions are split, and
    small shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables written by the jobs and streaming checkpoints live below it. When the
    setting is missing and Spark runs in local mode a fresh folder is created
    and registered; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="fintally-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/fintally/{job}/run-{uuid.uuid4().hex}"


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when they are sent to executors.

    Functions run on executors (``mapInPandas``, ``applyInPandas``) then need no
    installed copy of this package on the workers.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
