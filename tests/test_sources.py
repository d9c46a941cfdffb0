"""Sources and sinks: lossless round trips, inferred reads, exports and replacement."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter

import pytest

from ledgerline import jobs
from ledgerline.sources import  schemas
from tests.helpers import normalise


def _same(a, b):
    return Counter(normalise(a.collect())) == Counter(normalise(b.collect()))


def test_comma_roundtrip_keeps_everything(spark, odd_dir):
    assert _same(jobs.comma_csv_roundtrip(spark, odd_dir), jobs.read_table(spark, odd_dir, "orderlist"))


def test_semicolon_roundtrip_keeps_everything(spark, odd_dir):
    back = jobs.semicolon_csv_roundtrip(spark, odd_dir)
    assert back.schema == schemas.TRANS
    assert _same(back, jobs.read_table(spark, odd_dir, "trans"))


def test_keyless_export(spark, odd_dir):
    back = jobs.keyless_csv_export(spark, odd_dir)
    assert back.columns == ["district_id", "frequency", "date"]
    assert _same(back, jobs.read_table(spark, odd_dir, "account").drop("account_id"))


def test_numbered_export(spark, odd_dir):
    rows = jobs.numbered_csv_export(spark, odd_dir).orderBy("index").collect()
    assert [r["index"] for r in rows] == list(range(len(rows)))
    assert [r.district_id for r in rows] == sorted(r.district_id for r in rows)


def test_table_replace(spark, odd_dir):
    assert _same(jobs.table_replace_write(spark, odd_dir), jobs.read_table(spark, odd_dir, "loan"))


def test_sql_over_registered_views(spark, sf001):
    from ledgerline.sources.tables import register_views
    register_views(spark, sf001)
    by_sql = spark.sql("SELECT account_id, count(*) AS n FROM trans GROUP BY account_id")
    by_job = jobs.account_transaction_profile(spark, sf001).select("account_id", "num_trans")
    assert Counter(map(tuple, by_sql.collect())) == Counter(map(tuple, by_job.collect()))
