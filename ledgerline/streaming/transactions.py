"""Transactions arriving as a stream: a live account profile and a clean load.

Both jobs read new transaction files as they land (Structured Streaming file
source, declared schema, optional ``max_files_per_trigger``) and keep their
progress in a checkpoint folder, so a stopped job restarts where it left off
without losing or double counting rows.

* :func:`start_account_profile` keeps the per-account profile as streaming
  aggregation state (no watermark: late rows count in full). Every micro-batch
  writes only the accounts it changed, into its own partition of a change log
  (dynamic partition overwrite, so a replayed batch rewrites its partition).
  :func:`current_profile` reads the newest change of every account.
* :func:`start_dedup_load` appends each transaction id once to a target table.
  Every micro-batch drops ids seen in the batch before or in any committed
  batch, then writes its rows into the batch's own partition with dynamic
  partition overwrite, so a replayed batch replaces its partition rather than
  duplicating it. Lateness is unbounded and no id set is kept as state: a
  batch of bounded size probes the committed table with its broadcast ids, a
  larger one anti-joins it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.operators.profile import profile_aggregates
from ledgerline.session import scoped_conf
from ledgerline.sources import table_io
from ledgerline.sources.schemas import TRANS

BATCH_COLUMN = "load_batch"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A micro-batch with at most this many distinct ids is checked against the
# committed table by broadcasting its ids (8 bytes each, about 40 MB).
BROADCAST_IDS = 5_000_000


def read_transactions(spark: SparkSession, source: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New transaction Parquet files under ``source`` as a stream, in arrival order.

    ``source`` is a folder that files land in; a single file is streamed through a
    glob matching just that file.
    """
    if table_io.is_file(spark, source):
        parent, _, name = source.rstrip("/").rpartition("/")
        source = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(TRANS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_account_profile(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the streaming profile; its change log is at ``target``."""
    profile = read_transactions(spark, source, max_files_per_trigger).groupBy(
        "account_id").agg(*profile_aggregates())

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(target))

    writer = (profile.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_changes))
    # One state row per account: kept in RocksDB on local disk (and in the
    # checkpoint), not on the JVM heap. The choice is recorded with the
    # checkpoint at the first start.
    with scoped_conf(spark, **{"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE}):
        return _trigger(writer, available_now).start()


def current_profile(spark: SparkSession, target: str) -> DataFrame:
    """The latest profile row of every account in the change log at ``target``."""
    log = spark.read.parquet(target)
    columns = [c for c in log.columns if c not in ("account_id", BATCH_COLUMN)]
    latest = log.groupBy("account_id").agg(
        F.max_by(F.struct(*columns), F.col(BATCH_COLUMN)).alias("latest"))
    return latest.select("account_id", *[F.col("latest")[c].alias(c) for c in columns])


def start_dedup_load(spark: SparkSession, source: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start loading each transaction id once into the table at ``target``."""
    stream = read_transactions(spark, source, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = batch.dropDuplicates(["trans_id"])
        if table_io.exists(session, target):
            # Declared, as a table whose first batches were empty has no file to tell its columns.
            columns = StructType([*TRANS.fields, StructField(BATCH_COLUMN, LongType())])
            committed = (session.read.schema(columns).parquet(target)
                         .where(F.col(BATCH_COLUMN) < batch_id).select("trans_id"))
            ids = fresh.select("trans_id")
            if ids.count() <= BROADCAST_IDS:
                # The batch's ids are few: probe the committed table with them
                # (a scan, no shuffle of the large side), then drop the hits.
                seen = committed.join(F.broadcast(ids), "trans_id", "left_semi")
                fresh = fresh.join(seen.distinct(), "trans_id", "left_anti")
            else:
                fresh = fresh.join(committed, "trans_id", "left_anti")
        (fresh.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(target))

    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(load))
    return _trigger(writer, available_now).start()


def loaded_transactions(spark: SparkSession, target: str) -> DataFrame:
    """The clean table's rows, with the declared transaction columns."""
    return spark.read.schema(TRANS).parquet(target).select(*TRANS.names)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop (fails if the query failed)."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
