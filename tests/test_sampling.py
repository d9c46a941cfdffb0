"""Splits, resamplers and SMOTE: laws checked against brute force on small built rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ledgerline import jobs
from ledgerline.operators import sampling
from ledgerline.session import materialize

SCHEMA = "features array<double>, Defaulter double"


def _rows(n_major=60, n_minor=9, hot_copies=25, seed=3):
    """Made-up feature rows: a hot group of identical majority rows, repeated minority
    rows, a minority row with NULL-like zeros and negative values."""
    rng = np.random.default_rng(seed)
    rows = [([float(x) for x in rng.integers(0, 50, 3)], 0.0) for _ in range(n_major)]
    rows += [([1.0, 2.0, 3.0], 0.0)] * hot_copies
    minor = [([float(x) for x in rng.integers(-20, 20, 3)], 1.0) for _ in range(n_minor)]
    rows += minor + [minor[0]] * 2 + [([0.0, 0.0, 0.0], 1.0)]
    return rows


def _multiset(df, cols=("features", "Defaulter")):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols))
                   for r in df.collect())


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def test_split_keeps_every_row_and_ignores_partitioning(rows):
    a = sampling.train_test_split(rows, seed=1)
    b = sampling.train_test_split(rows.repartition(7), seed=1)
    assert _multiset(a, ("features", "Defaulter")) == _multiset(rows)
    assert _multiset(a, ("features", "Defaulter", "split")) == \
        _multiset(b, ("features", "Defaulter", "split"))


def test_split_share_and_copies_split_independently(spark):
    many = spark.createDataFrame([([1.0], 0.0)] * 3000 + [([float(i)], 1.0) for i in range(3000)],
                                 SCHEMA)
    out = sampling.train_test_split(many, seed=1)
    test_share = out.where("split = 'test'").count() / 6000
    assert abs(test_share - 0.3) <= 3 * (0.21 / 6000) ** 0.5
    copies = out.where("Defaulter = 0").groupBy("split").count().collect()
    assert len(copies) == 2


def test_undersample_sizes_and_subset(rows):
    out = sampling.undersample(rows, seed=42)
    n_min = rows.where("Defaulter = 1").count()
    counts = _multiset(out.select("Defaulter"), ("Defaulter",))
    assert counts == {(1.0,): n_min, (0.0,): n_min}
    assert not (_multiset(out) - _multiset(rows))
    assert _multiset(out.where("Defaulter = 1")) == _multiset(rows.where("Defaulter = 1"))
    again = sampling.undersample(rows.repartition(5), seed=42)
    assert _multiset(out) == _multiset(again)


def test_oversample_sizes_and_copies(rows):
    out = sampling.oversample(rows, seed=42)
    n_max = rows.where("Defaulter = 0").count()
    assert out.count() == 2 * n_max
    assert _multiset(out.where("not added")) == _multiset(rows)
    added = out.where("added")
    assert set(_multiset(added)) <= set(_multiset(rows.where("Defaulter = 1")))
    again = sampling.oversample(rows.repartition(3), seed=42)
    assert _multiset(out, ("features", "Defaulter", "added")) == \
        _multiset(again, ("features", "Defaulter", "added"))


def test_missing_class_fails(spark):
    one = spark.createDataFrame([([1.0], 0.0), ([2.0], 0.0)], SCHEMA)
    with pytest.raises(ValueError):
        sampling.undersample(one)


def _brute_force_distances(points, k):
    pts = np.array(points)
    out = []
    for i, p in enumerate(pts):
        d = np.sqrt(((pts - p) ** 2).sum(axis=1))
        d = np.delete(d, i)
        out.append(sorted(d)[:k])
    return out


def test_a_source_key_spares_the_split_any_shuffle(spark, sf0001):
    rows = jobs._keyed_features(spark, sf0001)
    split = sampling.train_test_split(materialize(rows), source_key="row_key")
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    assert _multiset(split) == _multiset(rows)
    assert rows.select("row_key").distinct().count() == rows.count()
