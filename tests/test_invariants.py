"""Jobs against invariants that must hold between them and their tables."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.sources.tables import read_table

# Jobs that write a table and read it back, with the table and columns they return.
ROUNDTRIPS = {
    jobs.comma_csv_roundtrip: ("orderlist", None),
    jobs.semicolon_csv_roundtrip: ("trans", None),
    jobs.keyless_csv_export: ("account", ["district_id", "frequency", "date"]),
    jobs.table_replace_write: ("loan", None),
    jobs.jdbc_table_roundtrip: ("client", None),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ROUNDTRIPS, ids=lambda job: job.__name__)
def test_roundtrip_loses_nothing(spark, data_root, folder, job):
    name, columns = ROUNDTRIPS[job]
    want = read_table(spark, f"{data_root}/{folder}", name)
    want, got = want.select(columns or want.columns), job(spark, f"{data_root}/{folder}")
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streams_end_like_the_batch_jobs(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    profile, streamed = jobs.account_transaction_profile(spark, tables_dir), jobs.streaming_account_profile(spark, tables_dir)
    assert sorted(map(str, profile.select(streamed.columns).collect())) == sorted(map(str, streamed.collect()))
    loaded = jobs.streaming_trans_dedup_load(spark, tables_dir)
    distinct = read_table(spark, tables_dir, "trans").distinct()
    assert loaded.exceptAll(distinct).count() == 0 and distinct.exceptAll(loaded).count() == 0


def test_loan_features_row_count_is_sum_of_multiplicities(spark, sf001):
    total = jobs.loan_row_multiplicity(spark, sf001).agg({"rows": "sum"}).first()[0]
    assert jobs.loan_features(spark, sf001).count() == total


def test_approx_top_district_within_bound(spark, sf001):
    exact = jobs.top_district_by_clients(spark, sf001).first()
    approx = jobs.approx_top_district_by_clients(spark, sf001).first()
    assert abs(approx.customer_count - exact.customer_count) <= 0.02 * exact.customer_count + 1
