"""Left outer joins that stay balanced when one key is hot on the right side.

Spark's adaptive execution splits an oversized partition only on a side whose rows
may be duplicated without changing the result: for a left outer join that is the
left side, for an inner join either. :func:`left_join_splittable` therefore gives the
right side a row of NULLs for each left key it lacks and joins the two with an inner
join. The rows are those of the outer join, and the left side is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_splittable(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                         keys: DataFrame | None = None) -> DataFrame:
    """``left LEFT OUTER JOIN right ON left_key = right_key``, splittable on both sides.

    ``keys`` may be any cheaper DataFrame that holds all values of ``left_key``, by
    that name. Column names of the two sides must not overlap.
    """
    overlap = set(left.columns) & set(right.columns)
    if overlap:
        raise ValueError(f"column names on both sides: {sorted(overlap)}")
    right = right.where(F.col(right_key).isNotNull()).withColumn("join_key", F.col(right_key))
    present = right.select("join_key").distinct()
    wanted = (left if keys is None else keys).select(F.col(left_key).alias("join_key")).distinct()
    # An anti join keeps the NULL key, which matches nothing on the right.
    absent = wanted.join(present, "join_key", "left_anti")
    padded = right.unionByName(absent, allowMissingColumns=True)
    return left.join(padded, F.col(left_key).eqNullSafe(F.col("join_key")), "inner").drop("join_key")
