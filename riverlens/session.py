"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "riverlens") -> SparkSession:
    """A local session tuned for small data; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``. Only when that is unset and
    the session runs in local mode is a fresh temporary folder created and
    registered; a cluster session without the setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="riverlens-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unique folder below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def materialize(df):
    """Reliable checkpoint into the shared folder: cuts lineage and fixes results.

    Used where a plan is read more than once and must give the same rows each
    time (sampled range bounds, iterative fits), and where recomputing a long
    lineage after a lost executor would be costly.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
