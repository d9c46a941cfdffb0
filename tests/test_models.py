"""The four classifiers: the majority-class bar on a large test split, and refits
that repeat their predictions."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ledgerline import jobs
from ledgerline.plans import feature_sets as fs

MODELS = ["decision_tree_default_model", "logistic_regression_default_model",
          "random_forest_default_model", "gbt_default_model"]


def _key(r):
    return (tuple(r.features), r.Defaulter, r.prediction)


@pytest.mark.parametrize("name", MODELS)
def test_accuracy_bar(spark, data_root, name):
    # The sf0.1 split has about 4,100 test rows of both classes.
    rows = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.1")).collect()
    assert rows and all(r.prediction in (0.0, 1.0) for r in rows)
    majority = max(Counter(r.Defaulter for r in rows).values()) / len(rows)
    accuracy = sum(r.prediction == r.Defaulter for r in rows) / len(rows)
    assert accuracy >= majority - 0.02


@pytest.mark.parametrize("name", MODELS)
def test_refit_repeats(spark, sf001, name):
    job = getattr(jobs, name)
    first = sorted(map(_key, job(spark, sf001).collect()))
    assert first == sorted(map(_key, job(spark, sf001).collect()))
