"""Connected components of a graph that is only known as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.shared import kept


def components(links: DataFrame) -> DataFrame:
    """node and component, its smallest reachable node, for every node of the links (a, b).

    Links are moved until each node is linked with its component's smallest node alone. One step joins a node's larger
    neighbours to its smallest one, the other its smaller neighbours, so even long chains need few steps.
    """
    def state(table: DataFrame):
        return table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    def joined(pairs: DataFrame) -> DataFrame:
        """(a, b) for each b of an a: b and the smallest of a and all its b."""
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least.withColumn("least", F.least("a", "least")), "a")

    now = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before, seen = None, state(now)
    while seen != before:
        larger = (joined(now.union(now.select("b", "a"))).where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        larger = kept(larger)
        below = joined(larger)
        now = kept(below.select("a", F.col("least").alias("b")).union(below.where("b <> least").select("b", "least")).distinct())
        before, seen = seen, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
