"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre only."""
    centres = edges.select(F.col("b").alias("a")).distinct()
    return (edges.join(centres, "a", "left_semi").isEmpty()
            and edges.groupBy("a").count().where("count > 1").isEmpty())


def components(edges: DataFrame) -> DataFrame:
    """node and its component's smallest node, for every node of ``edges`` (a, b).

    Alternates two steps until every component is a star around its smallest node: every
    node's larger neighbours, then its smaller ones, are linked to its smallest
    neighbour. Both are a grouped minimum and a join, so a node with very many
    neighbours is never gathered in one place.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = (small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        edges = materialize(small)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
