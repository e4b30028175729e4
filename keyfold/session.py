"""A Spark session configured for catalog jobs.

Settings that matter at scale: adaptive execution (coalesces small shuffle partitions, splits
skewed join partitions, picks broadcast joins from measured sizes), an advisory partition size
that keeps shuffle partitions in memory, the RocksDB state store for the stream's dedup state
(which never expires), and a shared checkpoint folder.  Values already set on the cluster win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def catalog_session(app_name: str = "keyfold", checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings, unless the cluster set them already.

    ``checkpoint_dir`` is used only when ``spark.checkpoint.dir`` is not configured.
    """
    builder = SparkSession.builder.appName(app_name)
    for k, v in conf.items():
        builder = builder.config(k.replace("_", "."), v)
    spark = builder.getOrCreate()
    for k, v in RECOMMENDED.items():
        if spark.conf.get(k, None) in (None, ""):
            try:
                spark.conf.set(k, v)
            except Exception:  # some settings are fixed once the session runs
                pass
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
