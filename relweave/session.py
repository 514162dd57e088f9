"""Spark session set-up and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock for timestamp arithmetic,
# ANSI errors on bad casts (jobs use try_ variants where data is dirty),
# adaptive execution for partition coalescing and skewed joins.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "relweave",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    A cluster names it in ``spark.checkpoint.dir``; that value is used as is.
    Only a local session without one (a test, a notebook) gets a fresh local
    folder; on a cluster a missing setting is an error, since a folder on one
    machine is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on the shared file system")
        configured = tempfile.mkdtemp(prefix="relweave-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of a job, under the shared checkpoint folder.

    ``relweave.warehouse`` overrides the parent folder. Each call returns a
    path that did not exist before, so runs never overwrite each other.
    """
    parent = spark.conf.get("relweave.warehouse", None)
    if not parent:
        parent = os.path.join(ensure_checkpoint_dir(spark), "relweave-work")
    return f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` as Parquet into a new folder of the shared work area and continue from that copy.

    Used before a result is read several times (for example sized first, then
    numbered), so the work behind it runs once, later passes read only the
    columns they need, and a lost executor does not replay the whole lineage.
    The copy is removed when the application ends, so results that are still
    lazy can be read until then and a finished job leaves only its tables.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop)
    return spark.read.schema(df.schema).parquet(path)
