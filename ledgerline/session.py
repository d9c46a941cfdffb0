"""Session settings and the shared working folder.

Jobs that write intermediate or final files put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never under a machine-local
temporary folder, so a lost executor or a restarted driver finds them again.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Splits an oversized join partition even if the next join must then shuffle again.
SPLIT_HOT_KEYS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Settings every job relies on. AQE re-plans joins and coalesces shuffle
# partitions from runtime sizes and splits skewed join partitions; the session
# time zone is pinned so dates never shift.
RECOMMENDED_CONF = {
    **SPLIT_HOT_KEYS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state lives in RocksDB on local disk, checkpointed to the shared
    # folder, instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the session
    names one; otherwise a folder under the session's warehouse directory, which a
    cluster keeps on shared storage, is set as the checkpoint folder and used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_ledgerline_work"
        spark.sparkContext.setCheckpointDir(configured + "/checkpoints")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes into the shared folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later stages read the checkpoint files; a lost executor costs a re-read, not a
    recomputation of every upstream join.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


class Workspace:
    """Intermediate tables of one run, as compressed Parquet in the shared folder.

    Like ``materialize`` it computes a result once and cuts its lineage, in less space
    and with each table deleted as soon as its job says so.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.paths = spark, run_dir(spark, job), {}

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(kept)] = (path, kept)
        return kept

    def drop(self, *kept: DataFrame) -> None:
        """Delete tables that ``keep`` returned; nothing may read them any more."""
        for df in kept:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(df))[0])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def drop_all_but(self, *needed: DataFrame) -> None:
        """Delete the tables of this run, except those given."""
        self.drop(*(df for _, df in list(self.paths.values()) if all(df is not other for other in needed)))


@contextmanager
def scoped_conf(spark: SparkSession, **settings: str):
    """Apply SQL settings for the duration of a block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield spark
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
