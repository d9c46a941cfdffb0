"""Values that a careless read or cast would change."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions.codes import clean_measure
from ledgerline.operators.encoding import collect_vocabulary, fit_vocabulary, one_hot_encode


def test_only_decimal_text_is_a_measure(spark):
    texts = ["NaN", "inf", "12d", "0x1p3", "", "?", " 1.5", "-2", "3e2"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(clean_measure("t")).collect()]
    assert got == [None, None, None, None, None, 0.0, 1.5, -2.0, 300.0]


def test_levels_that_differ_in_case_get_their_own_columns(spark, tmp_path):
    rows = spark.createDataFrame([("OWNER", 1.0), ("owner", 0.0)], "type string, Defaulter double")
    encoded = one_hot_encode(rows, [], collect_vocabulary(fit_vocabulary(rows, ["type"])))
    encoded.write.parquet(str(tmp_path / "t"))
    back = spark.read.parquet(str(tmp_path / "t"))
    assert len({c.lower() for c in back.columns}) == 3
    assert back.select(F.sum(F.col(back.columns[1])), F.sum(F.col(back.columns[2]))).first() == (1, 1)
