"""Declared schemas of the eight bank tables.

Money is DECIMAL(14,2) so sums do not depend on the order rows are added in;
packed dates (YYMMDD) stay BIGINT; the two district measures that hold '?' for a
missing value stay text until they are cleaned.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_DBL = T.DoubleType()
MONEY = T.DecimalType(14, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DISTRICT = _schema(
    ("district_id", _LONG), ("district_name", _STR), ("region", _STR),
    ("no_inhabitants", _LONG), ("no_municipalities_1", _LONG),
    ("no_municipalities_2", _LONG), ("no_municipalities_3", _LONG),
    ("no_municipalities_4", _LONG), ("no_cities", _LONG),
    ("ratio_urban_inhabitants", _DBL), ("avg_salary", _LONG),
    ("unemployment_rate_95", _STR), ("unemployment_rate_96", _DBL),
    ("entrepreneurs_per_1000_inhabitants", _LONG), ("no_crimes_95", _STR),
    ("no_crimes_96", _LONG),
)

CLIENT = _schema(("client_id", _LONG), ("birth_number", _LONG), ("district_id", _LONG))

ACCOUNT = _schema(("account_id", _LONG), ("district_id", _LONG), ("frequency", _STR),
                  ("date", _LONG))

RELATIONSHIP = _schema(("disp_id", _LONG), ("client_id", _LONG), ("account_id", _LONG),
                       ("type", _STR))

CARD = _schema(("card_id", _LONG), ("disp_id", _LONG), ("type", _STR), ("issued", _STR))

LOAN = _schema(("loan_id", _LONG), ("account_id", _LONG), ("date", _LONG),
               ("amount", _LONG), ("duration", _LONG), ("payments", MONEY),
               ("status", _STR))

ORDERLIST = _schema(("order_id", _LONG), ("account_id", _LONG), ("bank_to", _STR),
                    ("account_to", _LONG), ("amount", MONEY), ("k_symbol", _STR))

TRANS = _schema(("trans_id", _LONG), ("account_id", _LONG), ("date", _LONG),
                ("type", _STR), ("operation", _STR), ("amount", MONEY),
                ("balance", MONEY), ("k_symbol", _STR), ("bank", _STR),
                ("account", _LONG))

SCHEMAS: dict[str, T.StructType] = {
    "district": DISTRICT,
    "client": CLIENT,
    "account": ACCOUNT,
    "relationship": RELATIONSHIP,
    "card": CARD,
    "loan": LOAN,
    "orderlist": ORDERLIST,
    "trans": TRANS,
}

# The key column of each table (its first column).
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Source file name and field separator of each table. The order file loads as
# table ``orderlist``; district and order files use commas, the rest semicolons.
SOURCE_FILES = {
    "district": ("district.csv", ","),
    "client": ("client.csv", ";"),
    "account": ("account.csv", ";"),
    "relationship": ("relationship.csv", ";"),
    "card": ("card.csv", ";"),
    "loan": ("loan.csv", ";"),
    "orderlist": ("order.csv", ","),
    "trans": ("trans.csv", ";"),
}

BANK_TABLES = tuple(SCHEMAS)
