"""Session settings the library relies on, and where it may write.

All times are UTC; the session zone is set to UTC on whatever session is
passed in, so that casting ISO text, ``to_date`` and hour buckets agree with
the wire format.

Stateful jobs (sinks, snapshots, streaming checkpoints) need a folder that
every executor can reach. The library takes it from the session's
``spark.checkpoint.dir``. Only on a local master, when nothing is set, does
it create a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). On a
    local master with neither set, a fresh temporary folder is used and set
    as the checkpoint dir; on a cluster that is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stateful jobs need a shared folder"
        )
    local = tempfile.mkdtemp(prefix="bazaarlake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/bazaarlake/{name}-{uuid.uuid4().hex[:12]}"


# Settings worth having on a large cluster. Adaptive execution re-plans
# joins and shuffle sizes from run-time statistics (a join side that turns
# out small is broadcast) and splits skewed join partitions, which covers hot
# keys such as a dealer or scraper account; the cost-based optimizer uses the
# column statistics that publishing gold computes.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.cbo.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}
