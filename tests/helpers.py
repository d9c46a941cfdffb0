"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

from ledgerline.sources.schemas import BANK_TABLES


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in BANK_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows: same columns, same multiset (or sequence)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalise(spark_df.collect())
    want = normalise(expected)
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
    return len(got)
