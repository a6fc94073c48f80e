"""Near-duplicate documents by a forest of sorted MinHash signatures.

A document is the set of its runs of five words. Every tree of the forest orders the signatures by another stretch of
hashes; documents that agree in the first DEPTH hashes of a stretch form a region, and those next to each other there
share the longest prefixes. Candidates are confirmed on their full sets.

Equal sets are merged first, so copies cost nothing later on. Then each document of a region is compared with the
region's first and with the one before it. Where that leaves documents apart, all sets of the region are compared: in
blocks of bounded size, with one matrix product each in place of a row per pair, so that no candidate is skipped however
crowded a region is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.components import components
from cairn.llm.hashing import FOLDED, GOLDEN, Words, mixed, part_hashes, running, windows
from cairn.llm.shared import kept
from cairn.llm.tokens import slices

SHINGLE = 5
TREES = 32
DEPTH = 5
#: Most sets and shingles of a block. Two blocks are compared in one task.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 1_000_000
COLUMNS = 4096
FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, (TREES, DEPTH), np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of the distinct shingles of each text, in order of text.

    A text of fewer words than a shingle has one of all its words; one without words has none.
    """
    words = Words(texts)
    hashes = words.hashes(FOLDED)
    starts, found = windows(hashes, words.first, SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    found = np.concatenate([found, part_hashes(running(hashes), words.first[short], words.first[short + 1])])
    text = np.concatenate([words.text_of()[starts], short])
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return text[new], found[new]


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_hash (equal for equal sets) and the hash of each tree's stretch of the signature."""
    def sketched(batches):
        for batch in batches:
            for at, texts in slices(batch.column("text"), 1 << 20):
                text, found = shingles(texts)
                sizes = np.bincount(text, minlength=len(texts))
                full = np.flatnonzero(sizes)
                begins = (np.cumsum(sizes) - sizes)[full]
                trees = np.zeros((len(texts), TREES), np.uint64)
                sets = np.zeros(len(texts), np.uint64)
                if len(full):
                    sets[full] = np.add.reduceat(found, begins)
                    for tree in range(TREES):
                        joined = np.full(len(full), tree, np.uint64)
                        for factor in FACTORS[tree]:
                            joined = mixed(joined * GOLDEN + np.minimum.reduceat(found * factor, begins))
                        trees[full, tree] = joined
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(sizes.astype(np.int64)), pa.array(sets.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * TREES),
                                              pa.array(trees.reshape(-1).view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_hash", "trees"])

    return documents.select("doc_id", "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, set_hash long, trees array<long>")


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b), and whether both texts have at least `percent` of all their shingles."""
    def confirmed(batches):
        for batch in batches:
            for at, left in slices(batch.column("text_a"), 1 << 20):
                right = batch.column("text_b").slice(at, len(left)).cast(pa.large_string())
                keys, sizes = [], 0
                for texts in (left, right):
                    pair, found = shingles(texts)
                    keys.append(np.stack([pair.astype(np.uint64), found]))
                    sizes = sizes + np.bincount(pair, minlength=len(left))
                pair, found = np.concatenate(keys, axis=1)
                order = np.lexsort((found, pair))
                pair, found = pair[order], found[order]
                both = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (found[1:] == found[:-1])].astype(np.int64),
                                   minlength=len(left))
                ids = batch.slice(at, len(left))
                yield pa.RecordBatch.from_arrays(
                    [ids.column("a"), ids.column("b"), pa.array(100 * both >= percent * (sizes - both))],
                    names=["a", "b", "linked"])

    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(confirmed, "a long, b long, linked boolean"))


def hashed_sets(texts: DataFrame) -> DataFrame:
    """id and the hashes of all shingles of each text."""
    def hashed(batches):
        for batch in batches:
            for at, part in slices(batch.column("text"), 1 << 20):
                text, found = shingles(part)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(part)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(part)),
                                                  pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))],
                                                 names=["id", "hashes"])
    return texts.select("doc_id", "text").mapInArrow(hashed, "id long, hashes array<long>")


def common(owners: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """How many hashes each two of `count` sets share; a set has none twice."""
    order = np.argsort(hashes, kind="stable")
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    column = np.cumsum(new) - 1
    several = np.bincount(column)[column] > 1
    owners, column = owners[several], np.unique(column[several], return_inverse=True)[1]
    both = np.zeros((count, count), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((count, COLUMNS), np.float32)
        has[owners[low:high], column[low:high] - first] = 1
        both += has @ has.T
    return both


def spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """As many of the links as connect all that they connect."""
    left, kept_links = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        waiting = [root] if left[root] else []
        left[root] = False
        while waiting:
            at = waiting.pop()
            found = np.flatnonzero(linked[at] & left).tolist()
            left[found] = False
            kept_links += [(at, x) for x in found]
            waiting += found
    return kept_links


def links_in_regions(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect whatever is linked within a region (members: region, id, n)."""
    def compare(group: pa.Table) -> pa.Table:
        lists = group.column("hashes").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        both = common(np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(), len(sizes))
        linked = 100.0 * both >= percent * (sizes[:, None] + sizes - both.astype(np.float64))
        ids = group.column("id").to_numpy()
        links = np.array(spanning(linked), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    sizes = members.groupBy("region").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        F.count("*").alias("sets"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
    # Trees often put the same sets together; one such region is enough.
    sizes = sizes.groupBy("who", "sets").agg(F.min(F.struct("region", "blocks")).alias("r")).select("r.*")
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int")
    # Each two blocks meet once, and the sets of one block with each other there too.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    dealt = (members.join(sizes, "region").withColumn("own", own).withColumn("other", F.explode(others))
             .select("region", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "id"))
    return dealt.join(hashed_sets(texts), "id").groupBy("region", "one", "two").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reached by links) and kept (true for that one document).

    Two documents are linked if they share at least `percent` of all their shingles; A-Z count as a-z. Null texts and
    texts without words are linked with nothing. Rows that share a doc_id should be merged before.
    """
    sketched = kept(sketches(documents))
    sets = (sketched.where("n_shingles > 0").groupBy("set_hash", "n_shingles")
            .agg(F.min(F.struct("doc_id", "trees")).alias("first"))
            .select("set_hash", "n_shingles", F.col("first.doc_id").alias("first_id"), F.col("first.trees").alias("trees")))

    deeper = F.transform("trees", lambda x, i: F.struct(
        x.alias("region"), F.element_at("trees", F.pmod(i + 1, F.lit(TREES)) + 1).alias("next")))
    placed = sets.select("first_id", "n_shingles", F.inline(deeper))
    crowd = F.count("*").over(Window.partitionBy("region"))
    regions = kept(placed.withColumn("crowd", crowd).where("crowd > 1").drop("crowd"))
    texts = kept(documents.select("doc_id", "text").join(regions.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id"))

    def alike(one: str, other: str):
        """Sets whose sizes differ more can't share enough."""
        return 100 * F.least(one, other) >= percent * F.greatest(one, other)

    along = Window.partitionBy("region").orderBy("next", "n_shingles", "first_id")
    mine = F.struct(F.col("first_id").alias("id"), F.col("n_shingles").alias("n"))
    placed = kept(regions.select("region", mine.alias("x"), F.first(mine).over(along).alias("head"), F.lag(mine).over(along).alias("last")))
    near = (placed.select("x", F.explode(F.array("head", "last")).alias("y")).where("x.id <> y.id").where(alike("x.n", "y.n"))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    links = kept(confirm(near, texts, percent).where("linked").select("a", "b"))

    grouped = components(links).withColumnRenamed("node", "id")
    apart = (placed.select("region", "x.id", "x.n").join(grouped, "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    several = apart.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = kept(apart.join(several.select("region"), "region").select("region", "id", "n"))
    asked = texts.join(rest.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    found = components(links.union(links_in_regions(rest, asked, percent))).withColumnRenamed("node", "first_id")

    of_set = sets.select("set_hash", "n_shingles", "first_id").join(found, "first_id", "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (sketched.drop("trees").join(of_set, ["set_hash", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def without_near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The documents but for those that a near-duplicate with a smaller doc_id stands for."""
    return documents.join(near_duplicates(documents, percent).where("kept").select("doc_id"), "doc_id", "left_semi")
