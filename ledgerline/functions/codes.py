"""Column expressions that decode the bank's packed numbers and coded text.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen. Coded text is matched on the whole value ignoring letter case only:
``lower(value) = lower(code)``; surrounding spaces make a value match nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.sources.schemas import MONEY

# Birth numbers are packed YYMMDD with 50 added to the month for women.
WOMEN_MONTH_OFFSET = 50
# The century of every birth number and card issue date.
CENTURY = 1900
CENTURY_PREFIX = "19"

# Age bands: (exclusive upper bound, label); older ages and unknown ages fall in
# the last label.
AGE_BANDS = [(50, "Age 30-50"), (70, "Age 50-70"), (90, "Age 70-90")]
AGE_BAND_OTHERWISE = "Age 90 and above"

# Statement frequency code -> English label; any other value gives NULL.
STATEMENT_FREQUENCY_LABELS = [
    ("Poplatek Mesicne", "monthly issuance"),
    ("Poplatek Tydne", "weekly issuance"),
    ("Poplatek Po Obratu", "issuance after transaction"),
]

# Standing order purpose code -> English label; any other value gives 'others'.
ORDER_PURPOSE_LABELS = [
    ("Pojistne", "insurance payment"),
    ("Sipo", "household payment"),
    ("Leasing", "leasing"),
    ("Uver", "loan payment"),
]
ORDER_PURPOSE_OTHERWISE = "others"

# Transaction type code of a credit; every other type is subtracted.
CREDIT_TYPE = "Prijem"

# Transaction type flags: output column -> type code.
TYPE_FLAGS = [
    ("type_credit", "Prijem"),
    ("type_withdrawal", "Vydaj"),
    ("type_withdrawal_cash", "Vyber"),
]

# Transaction operation flags: output column -> operation code (None: NULL operation).
OPERATION_FLAGS = [
    ("operation_cc_withdrawal", "Vyber Kartou"),
    ("operation_credit_in_cash", "Vklad"),
    ("operation_col_other_bank", "Prevod Z Uctu"),
    ("operation_withdrawal_cash", "Vyber"),
    ("operation_remittance_other_bank", "Prevod Na Ucet"),
    ("operation_interest_credit", None),
]

# Loan status -> default label. Case-sensitive; other values give NULL.
NOT_DEFAULTED_STATUSES = ["A", "C"]
DEFAULTED_STATUSES = ["B", "D"]

# The marker the district file uses for a missing measure.
MISSING_MEASURE = "?"

CARD_ISSUED = "card issued"
NO_CARD_ISSUED = "no card issued"

PARTNER = "Partner"
SINGLE = "Single"


def code_is(column: Column | str, code: str) -> Column:
    """Whole-value, case-insensitive match of coded text (NULL gives NULL)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.lower(col) == F.lit(code.lower())


def _decode(column: Column | str, mapping: list[tuple[str, str]], otherwise=None) -> Column:
    branches = reduce(lambda acc, pair: acc.when(code_is(column, pair[0]), F.lit(pair[1])),
                      mapping[1:], F.when(code_is(column, mapping[0][0]), F.lit(mapping[0][1])))
    return branches.otherwise(F.lit(otherwise)) if otherwise is not None else branches


# --- birth numbers and card dates -------------------------------------------------

def birth_digits(birth_number: Column | str = "birth_number") -> Column:
    """Birth number as six-digit text; a 1900-1909 birth regains its leading zero."""
    col = F.col(birth_number) if isinstance(birth_number, str) else birth_number
    return F.lpad(col.cast("string"), 6, "0")


def gender(birth_number: Column | str = "birth_number") -> Column:
    """'WOMEN' when the month digits exceed 50, else 'MAN' (also for NULL)."""
    month = F.substring(birth_digits(birth_number), 3, 2).try_cast("int")
    return F.when(month > WOMEN_MONTH_OFFSET, F.lit("WOMEN")).otherwise(F.lit("MAN"))


def birth_year(birth_number: Column | str = "birth_number") -> Column:
    """'19' followed by the first two digits, as text (NULL stays NULL)."""
    return F.concat(F.lit(CENTURY_PREFIX), F.substring(birth_digits(birth_number), 1, 2))


def age(as_of_year: int, birth_number: Column | str = "birth_number") -> Column:
    """Whole years between the birth year and ``as_of_year``; month and day ignored."""
    return (F.lit(as_of_year) - birth_year(birth_number).try_cast("int")).cast("int")


def age_group(age_col: Column) -> Column:
    """Age band label; ages of 90 or more and unknown ages share the last band."""
    (first_bound, first_label), *rest = AGE_BANDS
    expr = F.when(age_col < first_bound, F.lit(first_label))
    for bound, label in rest:
        expr = expr.when(age_col < bound, F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_OTHERWISE))


def issue_year(issued: Column | str = "issued") -> Column:
    """1900 plus the first two characters of the issue stamp (NULL stays NULL)."""
    col = F.col(issued) if isinstance(issued, str) else issued
    return (F.lit(CENTURY) + F.substring(col, 1, 2).try_cast("int")).cast("int")


def packed_date(date: Column | str = "date") -> Column:
    """A YYMMDD number as a date in 19YY (NULL if there is no such day)."""
    col = F.col(date) if isinstance(date, str) else date
    digits = F.concat(F.lit(CENTURY_PREFIX), F.lpad(col.cast("string"), 6, "0"))
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


# --- account, order and district codes -------------------------------------------

def statement_frequency_label(frequency: Column | str = "frequency") -> Column:
    return _decode(frequency, STATEMENT_FREQUENCY_LABELS)


def order_purpose_label(k_symbol: Column | str = "k_symbol") -> Column:
    return _decode(k_symbol, ORDER_PURPOSE_LABELS, ORDER_PURPOSE_OTHERWISE)


# A decimal number as text; casts alone also take 'NaN', 'inf' and '12d'.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def clean_measure(text: Column | str) -> Column:
    """A measure held as text: '?' gives 0.0, a number gives itself, other text NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col == F.lit(MISSING_MEASURE), F.lit(0.0)).when(col.rlike(DECIMAL), col.try_cast("double"))


def card_issued(card_type: Column | str) -> Column:
    col = F.col(card_type) if isinstance(card_type, str) else card_type
    return F.when(col.isNotNull(), F.lit(CARD_ISSUED)).otherwise(F.lit(NO_CARD_ISSUED))


# --- transactions ----------------------------------------------------------------

def signed_amount(type_col: Column | str = "type", amount: Column | str = "amount") -> Column:
    """The amount for a credit, minus the amount for any other type (NULL included)."""
    amt = F.col(amount) if isinstance(amount, str) else amount
    return (F.when(code_is(type_col, CREDIT_TYPE), amt)
            .otherwise(F.negative(amt))).cast(MONEY)


def flag(condition: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def type_flags(type_col: Column | str = "type") -> dict[str, Column]:
    return {name: flag(code_is(type_col, code)) for name, code in TYPE_FLAGS}


def operation_flags(operation: Column | str = "operation") -> dict[str, Column]:
    col = F.col(operation) if isinstance(operation, str) else operation
    return {name: flag(col.isNull() if code is None else code_is(col, code))
            for name, code in OPERATION_FLAGS}


# --- loans -----------------------------------------------------------------------

def default_label(status: Column | str = "status") -> Column:
    """0.0 for a repaid or healthy loan, 1.0 for a defaulted one, else NULL."""
    col = F.col(status) if isinstance(status, str) else status
    return (F.when(col.isin(*NOT_DEFAULTED_STATUSES), F.lit(0.0))
            .when(col.isin(*DEFAULTED_STATUSES), F.lit(1.0))
            .cast("double"))
