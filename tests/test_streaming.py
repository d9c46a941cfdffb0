"""Streaming jobs: stopped and restarted mid-stream, they end equal to the batch jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.streaming import transactions as stream_tx
from tests.helpers import normalise


def _arrivals(spark, tables_dir, parts=4):
    """The transaction table cut into files that arrive one after another, in file order."""
    trans = jobs.read_table(spark, tables_dir, "trans").withColumn(
        "__pos", F.monotonically_increasing_id())
    bounds = trans.approxQuantile("__pos", [i / parts for i in range(1, parts)], 0.0)
    edges = [-1, *bounds, float("inf")]
    return [trans.where((F.col("__pos") > lo) & (F.col("__pos") <= hi)).drop("__pos")
            for lo, hi in zip(edges, edges[1:])]


def _run(spark, start, source, target, checkpoint, files, landing):
    for i, part in enumerate(files):
        part.coalesce(1).write.parquet(f"{landing}/part{i}")
    query = start(spark, f"{landing}/part*", target, checkpoint, max_files_per_trigger=1)
    stream_tx.run_to_end(query)


def test_profile_survives_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    files = _arrivals(spark, odd_dir)
    target, ckpt, landing = f"{work}/profile", f"{work}/ckpt", f"{work}/in"
    _run(spark, stream_tx.start_account_profile, None, target, ckpt, files[:2], landing)
    for i, part in enumerate(files[2:], start=2):
        part.coalesce(1).write.parquet(f"{landing}/part{i}")
    stream_tx.run_to_end(stream_tx.start_account_profile(
        spark, f"{landing}/part*", target, ckpt, max_files_per_trigger=1))
    got = sorted(normalise(stream_tx.current_profile(spark, target).collect()))
    want = sorted(normalise(jobs.account_transaction_profile(spark, odd_dir).collect()))
    assert got == want


def test_dedup_load_survives_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    files = _arrivals(spark, odd_dir)
    target, ckpt, landing = f"{work}/trans", f"{work}/ckpt", f"{work}/in"
    _run(spark, stream_tx.start_dedup_load, None, target, ckpt, files[:3], landing)
    for i, part in enumerate(files[3:], start=3):
        part.coalesce(1).write.parquet(f"{landing}/part{i}")
    stream_tx.run_to_end(stream_tx.start_dedup_load(
        spark, f"{landing}/part*", target, ckpt, max_files_per_trigger=1))
    loaded = stream_tx.loaded_transactions(spark, target)
    trans = jobs.read_table(spark, odd_dir, "trans")
    assert loaded.count() == trans.select("trans_id").distinct().count()
    assert loaded.groupBy("trans_id").count().where("count > 1").count() == 0
    assert sorted(normalise(loaded.collect())) == sorted(normalise(trans.distinct().collect()))
