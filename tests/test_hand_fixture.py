"""A small hand-made bank, with the answers worked out by hand.

All rows below are made up for the test. They cover '?' measures, dots and
spaces in names, mixed-case and unknown codes, ages on both sides of each band
edge, a five-digit birth number, a client with an unknown district (7), a loan
whose account does not exist (500), an account without orders (30), one without
transactions (40), and two transactions whose amount equals account id 20.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerline.functions import codes
from ledgerline.plans import loan_features as lf
from ledgerline.sources import schemas

D = Decimal

DISTRICT = [
    (1, "St. Alder", "north hills", 120000, 10, 5, 2, 1, 3, 80.0, 11000, "1.5", 2.0, 140, "4000", 4100),
    (2, "Birch - town", "south plain", 45000, 4, 12, 3, 0, 2, 48.5, 8200, "?", 5.5, 110, "?", 1300),
    (3, "Cedar", "south plain", 70000, 20, 8, 1, 1, 4, 55.0, 9000, "3.25", 3.5, 120, "2100", 2000),
]
CLIENT = [(1, 776213, 1), (2, 760204, 1), (3, 575109, 2), (4, 561201, 2), (5, 365703, 3),
          (6, 370919, 3), (7, 55101, 99)]
ACCOUNT = [(10, 1, "POPLATEK MESICNE", 930101), (20, 2, "Poplatek Tydne", 940215),
           (30, 3, "POPLATEK PO OBRATU", 950330), (40, 3, "UNKNOWN", 960401)]
RELATIONSHIP = [(1, 1, 10, "OWNER"), (2, 2, 10, "DISPONENT"), (3, 3, 20, "OWNER"),
                (4, 4, 30, "OWNER"), (5, 5, 40, "OWNER"), (6, 6, 40, "DISPONENT"),
                (7, 7, 30, "DISPONENT")]
CARD = [(1, 1, "gold", "931107 00:00:00"), (2, 2, "classic", "940119 00:00:00"),
        (3, 3, "classic", "950205 00:00:00"), (4, 4, "classic", "950808 00:00:00"),
        (5, 5, "junior", "970424 00:00:00"), (6, 7, "gold", "980611 00:00:00")]
LOAN = [(100, 10, 940105, 12000, 12, D("1000.00"), "A"), (200, 20, 950610, 48000, 24, D("2000.00"), "B"),
        (300, 30, 960720, 36000, 36, D("1000.00"), "C"), (400, 40, 970801, 60000, 60, D("1000.00"), "D"),
        (500, 50, 980901, 6000, 12, D("500.00"), "X")]
ORDERLIST = [(1, 10, "AB", 111, D("500.00"), "SIPO"), (2, 10, "CD", 222, D("1000.00"), "UVER"),
             (3, 20, "AB", 333, D("75.50"), " "), (4, 40, "EF", 444, D("300.00"), "POJISTNE"),
             (5, 40, "EF", 555, D("900.00"), "LEASING")]
TRANS = [
    (1, 10, 930105, "PRIJEM", "VKLAD", D("1000.00"), D("1000.00"), None, None, None),
    (2, 10, 930106, "VYDAJ", "PREVOD NA UCET", D("500.00"), D("500.00"), None, "AB", None),
    (3, 10, 930107, "PRIJEM", None, D("20.00"), D("520.00"), None, None, None),
    (4, 20, 940301, "prijem", "PREVOD Z UCTU", D("300.00"), D("300.00"), None, "CD", None),
    (5, 20, 940302, "VYBER", "VYBER", D("400.00"), D("-100.00"), None, None, None),
    (6, 30, 950401, "PRIJEM", "VKLAD", D("700.00"), D("700.00"), None, None, None),
    (7, 30, 950402, "VYDAJ", "VYBER KARTOU", D("20.00"), D("680.00"), None, None, None),
]


@pytest.fixture(scope="module")
def bank(spark):
    data = {"district": DISTRICT, "client": CLIENT, "account": ACCOUNT,
            "relationship": RELATIONSHIP, "card": CARD, "loan": LOAN, "orderlist": ORDERLIST,
            "trans": TRANS}
    return {name: spark.createDataFrame(rows, schemas.SCHEMAS[name]) for name, rows in data.items()}


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("trans_join,total", [("amount", 13), ("account", 23), ("none", 12)])
def test_feature_rows_per_loan(bank, trans_join, total):
    features = lf.loan_features(bank, trans_join=trans_join, keep_loan_id=True)
    assert features.count() == total
    if trans_join == "amount":
        per_loan = dict(features.groupBy("loan_id").count().collect())
        assert per_loan == {100: 4, 200: 2, 300: 2, 400: 4, 500: 1}
        labels = [r[0] for r in features.select(codes.default_label("loan_status")).collect()]
        assert labels.count(0.0) == 6 and labels.count(1.0) == 6 and labels.count(None) == 1


def test_multiplicity_matches_features(bank):
    rows = dict((r.loan_id, r.rows) for r in lf.loan_row_multiplicity(bank).collect())
    assert rows == {100: 4, 200: 2, 300: 2, 400: 4, 500: 1}
