"""The splittable left join returns exactly the rows of Spark's left outer join."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators.joins import left_join_splittable

keys = st.one_of(st.none(), st.integers(0, 4))


@settings(max_examples=15, deadline=None)
@given(left=st.lists(st.tuples(keys, st.integers(0, 9)), max_size=12),
       right=st.lists(st.tuples(keys, st.text(max_size=2)), max_size=12))
def test_same_rows_as_left_outer_join(spark, left, right):
    a = spark.createDataFrame(left, "lk int, lv int")
    b = spark.createDataFrame(right, "rk int, rv string")
    cond = a.lk == b.rk
    want = Counter(map(tuple, a.join(b, cond, "left").collect()))
    got = Counter(map(tuple, left_join_splittable(a, b, "lk", "rk").select("lk", "lv", "rk", "rv")
                      .collect()))
    assert got == want


def test_hot_right_key(spark):
    # A made-up right side where one key holds most rows.
    a = spark.createDataFrame([(1, 0), (2, 0), (None, 0)], "lk int, lv int")
    b = spark.createDataFrame([(1, "x")] * 500 + [(3, "y")], "rk int, rv string")
    out = left_join_splittable(a, b, "lk", "rk")
    assert out.count() == 500 + 2
