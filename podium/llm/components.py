"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its smallest node.

    Alternates two contractions that hang each node's larger, then smaller,
    neighbours on the smallest one, until nothing changes.  Every pass is a few
    aggregations and joins by node and its result is stored, so no node's
    neighbourhood is ever gathered in one place.
    """
    edges = stored(_tidy(links.select(F.col(a).alias("v"), F.col(b).alias("m"))), "links")
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select("m", "v")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select("v", "m")
        larger = _tidy(larger)
        least = larger.groupBy("v").agg(F.min("m").alias("m"))
        smaller = larger.withColumnRenamed("m", "w").join(least, "v").select(F.col("w").alias("v"), "m").union(least)
        edges = stored(_tidy(smaller), "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    roots = edges.select(F.col("m").alias("node"), F.col("m").alias("component")).distinct()
    return edges.select(F.col("v").alias("node"), F.col("m").alias("component")).union(roots)


def _tidy(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return edges.select(F.greatest("v", "m").alias("v"), F.least("v", "m").alias("m")).where("v <> m").distinct()


def _mark(edges: DataFrame) -> tuple:
    """Changes whenever the links do."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first())
