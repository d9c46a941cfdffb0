"""The command line runs a job and writes its result."""

from __future__ import annotations

import tempfile

from ledgerline.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "loan_features:" in out and "clients_by_gender:" in out
    assert "loan_features" in available_jobs()


def test_runs_a_job(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/gender"
    assert main(["clients_by_gender", sf001, out]) == 0
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert [g for g, _ in rows] == ["MAN", "WOMEN"]
