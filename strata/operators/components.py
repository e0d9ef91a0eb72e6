"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.runs import write_and_read
from strata.sources.storage import fresh_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``), the component being its smallest node.

    Each pass connects all neighbours of a node to the smallest of them, first
    upwards and then downwards, until every node hangs on its component's
    smallest node directly; links that do so from the start need no pass.  Minima
    combine inside each task, so a node with very many links costs no task more
    than others, and the passes grow with the logarithm of the longest chain.
    Every pass is written to the shared folder, so a lost executor costs no
    earlier one.

    Rows that give two are unfolded, not put together from two selections: these
    would repeat all earlier joins, and each join costs the driver memory.
    """
    def stored(df: DataFrame) -> DataFrame:
        return write_and_read(spark, df, fresh_dir(spark, "links"))

    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _hang_on_roots(stars):
        both = stars.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        upward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        upward = upward.distinct()
        least = upward.groupBy("a").agg(F.min("b").alias("low"))
        downward = upward.join(least, "a").selectExpr("inline(array(struct(a, low AS b), struct(b AS a, low AS b)))")
        stars = stored(downward.where("a <> b").distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _hang_on_roots(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none: nothing is left to shorten."""
    ends = links.selectExpr("inline(array(struct(a AS node, 1 AS up, 0 AS down), struct(b AS node, 0 AS up, 1 AS down)))")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()
