"""Session settings and shared work folders.

Jobs never create their own session; callers pass one in.  ``local_session``
is a convenience for tests, benchmarks and single-machine runs.  On a
cluster, build the session as usual and make sure ``spark.checkpoint.dir``
names a folder every executor can reach: jobs that must cut lineage or keep
restartable stages write there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution (coalesces small
# shuffle partitions, splits skewed join partitions at run time), UTC as the
# session zone so calendar dates do not depend on the machine, and the
# RocksDB state store, which keeps per-id stream state (one entry per post or
# request id, growing with the feed) on disk instead of in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "askwell",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is applied only when the session does not name one
    already, so a cluster-wide setting always wins.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not _conf(spark, "spark.checkpoint.dir"):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    Uses ``spark.checkpoint.dir``.  When it is unset, a local session uses its
    warehouse folder; on a cluster that may be a folder of one machine, so
    there the setting is required.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/askwell/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared root if nothing is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = f"{shared_root(spark)}/askwell/checkpoints"
    sc.setCheckpointDir(target)
    return target
