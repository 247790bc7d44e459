"""Session helpers: where jobs keep their working tables, and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins and splits skewed partitions at run
# time; the hot product and the walk-in customer make skew joins the normal case.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # At large scale: many shuffle partitions, which AQE coalesces to about this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, if the session names one."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None  # sessions without a SparkContext handle (Spark Connect)
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def application_id(spark: SparkSession) -> str:
    """Identifier of the running Spark application."""
    return spark.conf.get("spark.app.id", None) or spark.sparkContext.applicationId


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a writing job.

    Every run gets its own folder, so a job never has to clear what another run left. A
    single-machine (``local``) session without a checkpoint folder gets a temporary one, since
    there every task sees the same disk; any other session must name a shared folder.
    """
    base = checkpoint_dir(spark)
    if not base and spark.conf.get("spark.master", "").startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="possum-"))
        base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return f"{base.rstrip('/')}/possum/{purpose}-{uuid.uuid4().hex}"
