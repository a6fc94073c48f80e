"""Mixing sources to target weights by systematic sampling.

Every source gets a target in words. Each of its documents is expected target / size times in the mix; documents stand
in order of size, the running sum of these expectations starts at one random offset, and a document is taken once for
every whole number that the sum passes at it. So each source comes within a document's size of its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.shared import WORD, kept, salt

CLASSES_A_DOUBLING = 8


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """source, source_size and target of each source.

    Sources in code point order, null last, have the weights in turn and share `share` of all words by weight. None gets
    over `most` times its size: what it can't take goes to the others by weight. So a source has its limit or its
    weight times one common level, and that level is the largest that any number of limited sources leaves.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("turn", turn)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int")))
            .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
            .withColumn("level", level)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def mix(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (its words), source_size, target (both in words) and copies, which is at most `most`
    rounded up. The same seed gives the same mix. Null texts have size 0. Large sources are ranked in many groups.
    """
    sizes = kept(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                  .cast("long").alias("size")))
    cell = ["source", "class", "salt"]
    placed = (sizes.withColumn("class", F.floor(F.log2(F.col("size") + 1) * CLASSES_A_DOUBLING))
              .withColumn("salt", salt("doc_id", into=32)))
    earlier = Window.partitionBy("source").orderBy("class", "salt").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy(*cell).agg(F.count("*").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
             .join(source_targets(sizes, weights, share, most).withColumnRenamed("source", "of"),
                   F.expr("source <=> of")).drop("of", "n"))
    inside = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "doc_id"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("d.source", F.lit(seed)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    rank = F.col("before") + F.col("inside")
    copies = F.floor(expected * rank + offset) - F.floor(expected * (rank - 1) + offset)
    ranked = placed.withColumn("inside", inside).alias("d")
    return (ranked.join(cells.alias("c"), F.expr("d.source <=> c.source AND d.class = c.class AND d.salt = c.salt"))
            .select("doc_id", "d.source", "size", "source_size", "target", copies.alias("copies")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them, with all their columns.

    Rows that share a doc_id are each taken as often as the one of them that is taken most.
    """
    taken = mix(documents, **options).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return (documents.join(taken, "doc_id")
            .withColumn("_copies", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
            .select(*documents.columns))
