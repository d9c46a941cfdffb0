"""Plan shapes: built-in expressions only, pruned scans, no single-task windows."""

from __future__ import annotations

import re

import pytest

from ledgerline import jobs

SQL_ONLY = ["top_district_by_clients", "clients_by_gender", "client_age", "card_holder_profile",
            "cards_by_gender_type", "cards_by_age_group_type", "cards_by_region_type",
            "card_issuance_trend", "reference_orphan_counts", "transaction_flags",
            "account_transaction_profile", "amount_match_transactions", "loan_features",
            "loan_features_account_join", "loan_features_without_amount_join",
            "loan_row_multiplicity", "card_issuance_by_region_year",
            "account_balance_extremes", "loan_profile_before_grant"]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SQL_ONLY)
def test_reports_and_features_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    # Every window is partitioned: no window puts all rows into one task.
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), plan


def test_profile_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(jobs.account_transaction_profile(spark, sf001))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    read = {field.split("#")[0] for field in scanned.split(",")}
    assert read == {"account_id", "type", "operation", "amount", "balance", "bank"}


def test_dimension_joins_can_broadcast(spark, sf001):
    plan = _plan(jobs.card_holder_profile(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
