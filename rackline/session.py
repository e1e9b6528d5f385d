"""Session settings and shared-storage helpers.

``build_session`` is a convenience for local runs and tests; on a cluster the
session comes from the platform and the jobs only read settings from it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state (per-product stock and prices, seen line ids) lives in
    # RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str = "local[*]",
    app_name: str = "rackline",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is applied only when the session has none yet, so a
    cluster-wide shared folder always wins.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any.

    A local-mode session without one gets a fresh temporary folder: all its
    tasks run on this machine, so a local folder is shared by every task.
    A cluster session must name a shared folder itself.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="run-rackline-", dir="/tmp")
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value
    return None


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

    Iterative jobs call this between rounds so that a lost executor only
    recomputes from the last written table and plans stay small.  Writing
    Parquet computes ``df`` once; an eager ``checkpoint()`` without a cache
    computes it twice (once to count, once to write).  A cluster session
    without a shared folder is an error: rounds would be computed again and
    again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for job outputs."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit output path"
        )
    return f"{root.rstrip('/')}/rackline/{name}/{uuid.uuid4().hex}"
