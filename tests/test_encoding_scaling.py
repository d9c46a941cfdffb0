"""Column roles, vocabulary, assembly and the scalers, on the bank tables and tiny inputs."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline import jobs
from ledgerline.operators import encoding

TINY = [([10.0, 5.0], 0.0), ([12.0, 5.0], 1.0), ([14.0, 5.0], 0.0)]


def _tiny(spark):
    return spark.createDataFrame(TINY, "features array<double>, Defaulter double")


def test_model_column_roles(spark, sf001):
    roles = {r.column_name: (r.role, r.position)
             for r in jobs.model_column_roles(spark, sf001).collect()}
    assert len(roles) == 45
    assert roles["account_id"] == ("key", 1)
    assert roles["Defaulter"] == ("label", 45)
    assert {c for c, (role, _) in roles.items() if role == "dropped"} == {
        "acc_create_date", "loan_date", "loan_status", "client_birthdate"}
    assert sum(role == "numeric" for role, _ in roles.values()) == 31
    assert sum(role == "categorical" for role, _ in roles.values()) == 8


def test_assemble_matches_encoded_table(spark, sf001):
    prepared = jobs._prepared(spark, sf001)
    vocab = prepared.levels
    assembled = prepared.assembled().collect()
    encoded = prepared.encoded().collect()
    assert len(assembled) == len(encoded)
    width = 31 + len(vocab)
    for row in assembled:
        assert len(row.features) == width
        dummies = row.features[31:]
        for column in {lv.column for lv in vocab}:
            assert sum(d for d, lv in zip(dummies, vocab) if lv.column == column) <= 1.0
    as_rows = sorted(tuple(r.features) + (r.Defaulter,) for r in assembled)
    names = prepared.feature_names
    from_encoded = sorted(tuple(float(r[i]) for i in range(len(names) + 1) if i != 31)
                          + (r[31],) for r in encoded)
    assert as_rows == from_encoded


def test_vocabulary_clash_fails(spark):
    rows = spark.createDataFrame([("a b",), ("ab",)], "c string")
    with pytest.raises(Exception):
        encoding.collect_vocabulary(encoding.fit_vocabulary(rows, ["c"]))


def test_dummy_name():
    assert encoding.dummy_name("district_name", "St. Alder") == "district_name_StAlder"


def test_pca_matches_numpy(spark, sf001):
    rows = jobs.assemble_features(spark, sf001).collect()
    x = np.array([r.features for r in rows])
    got = np.array([r.pca for r in jobs.pca_projection(spark, sf001).collect()])
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vectors[:, np.argsort(values)[::-1][:2]]
    want = x @ top
    # Row order is not promised: compare the sorted projections, each up to sign.
    for j in range(2):
        a = np.sort(got[:, j])
        b = np.sort(want[:, j])
        assert np.allclose(a, b, rtol=1e-6, atol=1e-3) or np.allclose(a, np.sort(-want[:, j]),
                                                                        rtol=1e-6, atol=1e-3)


def test_scalers_match_numpy(spark, sf001):
    x = np.array([r.features for r in jobs.assemble_features(spark, sf001).collect()])
    std = np.array(sorted(map(tuple, (r.scaled for r in jobs.standard_scale(spark, sf001).collect()))))
    s = x.std(axis=0, ddof=1)
    want = np.array(sorted(map(tuple, np.where(s > 0, x / np.where(s > 0, s, 1), 0.0))))
    assert np.allclose(std, want, rtol=1e-9, atol=1e-9)
    mm = np.array(sorted(map(tuple, (r.scaled for r in jobs.minmax_scale(spark, sf001).collect()))))
    lo, hi = x.min(axis=0), x.max(axis=0)
    span = np.where(hi > lo, hi - lo, 1)
    want = np.array(sorted(map(tuple, np.where(hi > lo, (x - lo) / span, 0.5))))
    assert np.allclose(mm, want, rtol=1e-9, atol=1e-9)
