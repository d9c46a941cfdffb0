"""Load the bank tables so that every reference holds, setting offending rows aside.

Tables are checked parents first, each against the accepted rows of the tables it
refers to: a quarantined account takes its loans with it. Accepted and quarantined
rows together are the rows that came in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import table_io

# Table -> its references, as (column, referenced table); the column has the same name in both.
REFERENCES = {
    "district": [],
    "client": [("district_id", "district")],
    "account": [("district_id", "district")],
    "relationship": [("client_id", "client"), ("account_id", "account")],
    "card": [("disp_id", "relationship")],
    "loan": [("account_id", "account")],
    "orderlist": [("account_id", "account")],
    "trans": [("account_id", "account")],
}


def _with_copies_marked(trans: DataFrame) -> DataFrame:
    """All rows, with reason 'repeat' on every copy of a row but one.

    Copies are counted before they meet, so a row repeated very often is no burden.
    """
    return (trans.groupBy(trans.columns).agg(F.count("*").alias("copies"))
            .select(*trans.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .withColumn("reason", F.when(F.col("copy") > 1, F.lit("repeat"))).drop("copy"))


def sort_rows(rows: DataFrame, references: list[tuple[str, DataFrame]]) -> DataFrame:
    """``rows`` (with a column ``reason``), with reason 'orphan' where a reference matches nothing."""
    for column, parent in references:
        known = parent.select(F.col(column).alias("known")).distinct()
        orphan = F.col(column).isNotNull() & F.col("known").isNull()
        rows = (rows.join(known, F.col(column) == F.col("known"), "left")
                .withColumn("reason", F.coalesce("reason", F.when(orphan, F.lit("orphan")))).drop("known"))
    return rows


def quarantine_load(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write ``accepted/<table>`` and ``quarantined/<table>`` under ``out_dir``, replacing both.

    Returns table, id (the first column), reason and number of the quarantined rows.
    """
    accepted, found = {}, []
    for name, references in REFERENCES.items():
        table = tables[name]
        marked = _with_copies_marked(table) if name == "trans" else table.withColumn("reason", F.lit(None).cast("string"))
        path = f"{out_dir.rstrip('/')}/checked/{name}"
        table_io.publish(sort_rows(marked, [(c, accepted[parent]) for c, parent in references]), path)
        rows = table_io.read_published(spark, path)
        for kind, part in (("accepted", rows.where("reason IS NULL").drop("reason")),
                           ("quarantined", rows.where("reason IS NOT NULL"))):
            table_io.publish(part, f"{out_dir.rstrip('/')}/{kind}/{name}")
        accepted[name] = table_io.read_published(spark, f"{out_dir.rstrip('/')}/accepted/{name}")
        quarantined = table_io.read_published(spark, f"{out_dir.rstrip('/')}/quarantined/{name}")
        found.append(quarantined.groupBy(F.lit(name).alias("table"), F.col(table.columns[0]).cast("bigint").alias("id"), "reason")
                     .agg(F.count("*").alias("rows")))
    return reduce(DataFrame.union, found)
