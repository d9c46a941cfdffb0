"""Resampler laws on random small inputs full of repeated rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators import sampling

SCHEMA = "features array<double>, Defaulter double"

# Made-up rows: few distinct vectors, so copies are common.
row = st.tuples(st.lists(st.sampled_from([0.0, 1.0, 2.5]), min_size=2, max_size=2),
                st.sampled_from([0.0, 1.0]))


def _bag(df, cols=("features", "Defaulter")):
    return Counter(tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols)
                   for r in df.collect())


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(row, min_size=2, max_size=40))
def test_laws(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    labels = Counter(y for _, y in rows)
    split = sampling.train_test_split(df, seed=1)
    assert _bag(split) == _bag(df)
    if len(labels) < 2:
        return
    n_min, n_max = min(labels.values()), max(labels.values())
    under = sampling.undersample(df, seed=42)
    if n_min == n_max:
        assert _bag(under) == _bag(df)
    else:
        per_label = Counter(r.Defaulter for r in under.collect())
        assert sorted(per_label.values()) == [n_min, n_min]
    assert not (_bag(under) - _bag(df))
    over = sampling.oversample(df, seed=42)
    assert Counter(r.Defaulter for r in over.collect()) == {0.0: n_max, 1.0: n_max}
    assert _bag(over.where("not added")) == _bag(df)
