"""Session settings for word-statistics jobs, and the shared folder they write scratch data to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit aggregation-heavy text jobs at any scale: adaptive query
# execution re-plans shuffles from their measured sizes (coalescing small
# partitions, splitting skewed ones), timestamps are read in UTC, and running
# counts keep their per-word state in RocksDB (off the JVM heap, with only
# the changes written at each checkpoint) since that state grows with the
# vocabulary.  The files that a stream reads next are looked up in a bounded
# number of tasks; by default each file would get a task of its own.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "lexicount", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A SparkSession with :data:`RECOMMENDED_CONF` plus ``conf``.

    Without ``master`` the cluster manager chosen by ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, for checkpoints and scratch output.

    On a cluster this must be a file system every executor sees (HDFS, S3,
    a shared mount).  Raises when the session names none.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return folder


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, not yet existing path under :func:`shared_dir`, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under :func:`shared_dir` and read again.

    This cuts lineage, survives lost executors, and lets Spark see the table's size before
    it plans a join.  A local session that names no shared folder gets a temporary
    one; on a cluster a missing setting is an error, since executors share no local disk.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    named = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not named and re.match(r"local(\[|$)", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lexicount-shared-"))
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
