"""Spark session settings and the shared working folder of a job run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (event times are UTC),
# adaptive execution for skewed joins and partition coalescing.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Shuffled megabytes that one task takes, unless the cluster sets its own. A task that sorts its rows for several windows and
# joins holds them some twenty times over in memory, and Spark's usual 64 MB then take gigabytes.
PARTITION_SIZE = "8m"


def local_session(cpus: int = 8, shuffle_partitions: int | None = None, app: str = "timefeat") -> SparkSession:
    """A local session with the settings the jobs expect (tests, laptops)."""
    b = SparkSession.builder.master(f"local[{cpus}]").appName(app)
    for k, v in SESSION_SETTINGS.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cpus))
    b = b.config("spark.driver.memory", os.environ.get("TIMEFEAT_DRIVER_MEMORY", "8g"))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session clock setting jobs depend on, and a partition size where none is set; the rest is left to the cluster."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, PARTITION_SIZE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be configured. Only when it is unset and Spark runs
    in local mode is a private folder created and registered for the session.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="timefeat-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/runs/{name}-{uuid.uuid4().hex[:12]}"


def utc_jobs(namespace: dict) -> None:
    """Make every ``*_job`` function of a module prepare the session first (see ``prepare``).

    Jobs parse and bucket event times as UTC; a session left on another time
    zone would shift day boundaries and text parsing.
    """
    import functools

    for name, fn in list(namespace.items()):
        if name.endswith("_job") and callable(fn) and not getattr(fn, "_utc", False):

            @functools.wraps(fn)
            def wrapped(spark, *args, _fn=fn, **kwargs):
                prepare(spark)
                return _fn(spark, *args, **kwargs)

            wrapped._utc = True
            namespace[name] = wrapped
