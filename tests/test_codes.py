"""Edge cases of the code decoders: NULLs, letter case, spaces, short birth numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions import codes


def _one(spark, expr, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr).collect()]


def test_clean_measure(spark):
    got = _one(spark, codes.clean_measure("v"), [" 3.5 ", "?", " ?", "abc", None, "12"], "string")
    assert got == [3.5, 0.0, None, None, None, 12.0]


def test_birth_number_decoding(spark):
    values = [776213, 55101, None, 365703]
    assert _one(spark, codes.gender("v"), values, "bigint") == ["WOMEN", "WOMEN", "MAN", "WOMEN"]
    assert _one(spark, codes.birth_year("v"), values, "bigint") == ["1977", "1905", None, "1936"]
    assert _one(spark, codes.age(2026, "v"), values, "bigint") == [49, 121, None, 90]


def test_age_bands(spark):
    ages = [29, 49, 50, 69, 70, 89, 90, None]
    got = _one(spark, codes.age_group(F.col("v")),
               ages, "int")
    assert got == ["Age 30-50", "Age 30-50", "Age 50-70", "Age 50-70", "Age 70-90", "Age 70-90",
                   "Age 90 and above", "Age 90 and above"]


def test_codes_match_whole_value_ignoring_case(spark):
    values = ["POPLATEK MESICNE", "poplatek tydne", " POPLATEK MESICNE", "UNKNOWN", None]
    assert _one(spark, codes.statement_frequency_label("v"), values, "string") == [
        "monthly issuance", "weekly issuance", None, None, None]
    purposes = ["SIPO", "uver", "Uver ", " ", None]
    assert _one(spark, codes.order_purpose_label("v"), purposes, "string") == [
        "household payment", "loan payment", "others", "others", "others"]


def test_default_label_is_case_sensitive(spark):
    assert _one(spark, codes.default_label("v"), ["A", "B", "C", "D", "a", "X", None], "string") == [
        0.0, 1.0, 0.0, 1.0, None, None, None]


def test_issue_year(spark):
    assert _one(spark, codes.issue_year("v"), ["931107 00:00:00", None, "xx"], "string") == [
        1993, None, None]
