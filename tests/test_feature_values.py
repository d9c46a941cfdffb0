"""Values of the loan feature table and of the jobs that feed it, worked out by hand.

They use the hand-made bank of ``test_hand_fixture``.
"""

from __future__ import annotations

from decimal import Decimal as D

from ledgerline.operators import encoding
from ledgerline.plans import feature_sets as fs
from ledgerline.plans import loan_features as lf
from tests.test_hand_fixture import bank

ALDER = ("St. Alder", "north hills", 120000, 10, 5, 2, 1, 3, 80.0, 11000, 1.5, 2.0, 140, 4000.0, 4100)
BIRCH = ("Birch - town", "south plain", 45000, 4, 12, 3, 0, 2, 48.5, 8200, 0.0, 5.5, 110, 0.0, 1300)
CEDAR = ("Cedar", "south plain", 70000, 20, 8, 1, 1, 4, 55.0, 9000, 3.25, 3.5, 120, 2100.0, 2000)
NO_TRANS, ZERO = (None,) * 12, D("0.00")

# Per loan: the columns before the transaction's, then those of each order, disposition and transaction.
LOANS = {
    100: ((10, 930101, "monthly issuance", 940105, 12000, 12, D("1000.00"), "A", *ALDER,
           3, D("520.00"), D("500.00"), 2, 1, 0, 1, 0, 0, 1, 1, "Partner"),
          [("AB", 111, D("500.00"), "household payment"), ("CD", 222, D("1000.00"), "loan payment")],
          [("OWNER", 776213, "card issued"), ("DISPONENT", 760204, "card issued")], [(ZERO, ZERO)]),
    200: ((20, 940215, "weekly issuance", 950610, 48000, 24, D("2000.00"), "B", *BIRCH,
           2, D("-100.00"), D("-100.00"), 1, 0, 0, 0, 1, 1, 0, 0, "Partner"),
          [("AB", 333, D("75.50"), "others")], [("OWNER", 575109, "card issued")],
          [(D("20.00"), D("520.00")), (D("20.00"), D("680.00"))]),
    300: ((30, 950330, "issuance after transaction", 960720, 36000, 36, D("1000.00"), "C", *CEDAR,
           2, D("680.00"), D("680.00"), 1, 1, 1, 1, 0, 0, 0, 0, "Single"),
          [(None, None, None, "others")],
          [("OWNER", 561201, "card issued"), ("DISPONENT", 55101, "card issued")], [(ZERO, ZERO)]),
    400: ((40, 960401, None, 970801, 60000, 60, D("1000.00"), "D", *CEDAR, *NO_TRANS),
          [("EF", 444, D("300.00"), "insurance payment"), ("EF", 555, D("900.00"), "leasing")],
          [("OWNER", 365703, "card issued"), ("DISPONENT", 370919, "no card issued")], [(ZERO, ZERO)]),
    500: ((None, None, None, 980901, 6000, 12, D("500.00"), "X", *(None,) * 15, *NO_TRANS),
          [(None, None, None, "others")], [(None, None, "no card issued")], [(ZERO, ZERO)]),
}


def by_text(rows):
    return sorted(map(str, rows))


def test_loan_features_have_these_values(bank):
    want = [(loan, *start, *trans, *order, *holder) for loan, (start, orders, holders, matches) in LOANS.items()
            for order in orders for holder in holders for trans in matches]
    found = lf.loan_features(bank, keep_loan_id=True)
    assert found.columns == ["loan_id", *lf.FEATURE_COLUMNS] and len(lf.FEATURE_COLUMNS) == 44
    assert by_text(tuple(r) for r in found.collect()) == by_text(want)


def test_labels_of_codes(bank):
    assert dict(map(tuple, lf.statement_frequency_labels(bank["account"]).collect())) == {
        10: "monthly issuance", 20: "weekly issuance", 30: "issuance after transaction", 40: None}
    assert dict(map(tuple, lf.order_purpose_labels(bank["orderlist"]).collect())) == {
        1: "household payment", 2: "loan payment", 3: "others", 4: "insurance payment", 5: "leasing"}


def test_class_balance_counts_feature_rows(bank):
    assert {tuple(r) for r in lf.label_class_balance(bank).collect()} == {(0.0, 6, 0.5), (1.0, 6, 0.5), (None, 1, None)}


def test_vocabulary_lists_levels_in_order(bank):
    prepared = fs.prepare(bank)
    levels = {r["dummy"]: (r["column_name"], r["value"], r["rows"]) for r in prepared.vocabulary.collect()}
    assert levels["district_name_StAlder"] == ("district_name", "St. Alder", 4)
    assert levels["card_type_nocardissued"] == ("card_type", "no card issued", 2)
    assert [lv.value for lv in prepared.levels if lv.column == "region"] == ["north hills", "south plain"]


def test_one_hot_numbers_of_made_up_rows(spark):
    rows = spark.createDataFrame([(1.5, "a", 7, 0.0), (None, "b", None, 1.0), (2.0, "never seen", 8, 0.0)],
                                 "x double, letter string, number int, Defaulter double")
    levels = [encoding.Level("letter", "a", "letter_a"), encoding.Level("letter", "b", "letter_b"),
              encoding.Level("number", "7", "number_7")]
    found = encoding.one_hot_encode(rows, ["x"], levels)
    assert found.columns == ["x", "Defaulter", "letter_a", "letter_b", "number_7"]
    assert sorted(map(tuple, found.collect())) == [(0.0, 1.0, 0, 1, 0), (1.5, 0.0, 1, 0, 1), (2.0, 0.0, 0, 0, 0)]
    assert sorted(r["features"] for r in encoding.assemble(rows, ["x"], levels).collect()) == [
        [0.0, 0.0, 1.0, 0.0], [1.5, 1.0, 0.0, 1.0], [2.0, 0.0, 0.0, 0.0]]
