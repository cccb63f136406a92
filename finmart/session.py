"""Session settings the jobs are written for, and the shared work folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a session should carry for these jobs: adaptive execution (runtime broadcast, partition
# coalescing, skew-join splitting), UTC times, Arrow transfer for the few Python steps, no web UI.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "finmart", **conf: str) -> SparkSession:
    """Create (or reuse) a session with ``RECOMMENDED_CONF`` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    It is ``spark.checkpoint.dir`` as the session was configured, or the directory set later with
    ``SparkContext.setCheckpointDir``. Only a local-mode session without either gets a fresh local
    folder; on a cluster the job fails rather than write to one machine's disk.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with; a fresh local folder serves.
        local = tempfile.mkdtemp(prefix="finmart-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder configured: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
        "to a folder that every executor can reach"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the cluster's shared store and read it from there.

    It is computed once, its lineage ends, lost executors cost nothing of it, and Spark knows its real size
    when it plans the joins that follow.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
