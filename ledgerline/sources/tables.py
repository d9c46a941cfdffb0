"""Load the bank tables from a folder of Parquet files.

Each table is read with its declared schema, so the scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one bank table ``<folder>/<name>.parquet`` with its declared columns.

    The declared schema is given to the reader, so no file footer is read to infer
    one and only the declared columns are ever scanned.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def register_views(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Register the bank tables as temporary views, for ``spark.sql`` queries.

    ``spark.sql`` over these views goes through the same Catalyst plans as the
    DataFrame jobs, with the same pruning and pushdown into the Parquet scans.
    """
    tables = read_tables(spark, folder, *(names or tuple(SCHEMAS)))
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
