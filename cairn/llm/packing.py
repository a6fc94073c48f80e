"""Best-fit packing of tokenised documents into training sequences of a fixed capacity.

Only the number of pieces of each length decides the layout, so the driver plans with at most `capacity` counts,
however large the corpus is. It matches large pieces (over a third of the capacity) in pairs, as no sequence holds
three of them, then puts each smaller piece where it leaves the least room. Executors look up each piece's place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.shared import kept, salt
from cairn.llm.tokens import encode_batches

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
RANK_BITS = 44


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of each document's token ids; documents over `capacity` are cut, all others stay whole.

    Null and empty texts hold the end id alone. Repeated doc_ids are packed as documents of their own.
    """
    def cut(batches):
        for rows, ids, counts in encode_batches(batches, tokenizer, end_id):
            ends = np.cumsum(counts)
            pieces = -(-counts // capacity)
            piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, np.repeat(counts, pieces) - start)
            begin = np.repeat(ends - counts, pieces) + start
            data = memoryview(ids.astype("<u4").tobytes())
            checks = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), pieces))).cast(pa.int64()),
                 pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(checks, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def plan_layout(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, pieces, first sequence, offset).

    A row places consecutive ranks of one length in consecutive sequences at the same offset.
    """
    left = {length: n for length, n in counts.items() if n}
    ranks = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps: list[int] = []
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, n: int, first: int, offset: int) -> None:
        runs.append((length, ranks[length], n, first, offset))
        ranks[length] += n
        left[length] -= n

    def leave(gap: int, first: int, n: int) -> None:
        if gap:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((first, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large.pop()
        while n := left[length]:
            room = capacity - length
            if length <= room and n > 1:
                other, n = length, n // 2
            elif at := bisect_right(large, room):
                other = large[at - 1]
                n = min(n, left[other])
            else:
                other = 0
            place(length, n, sequences, 0)
            if other:
                place(other, n, sequences, length)
                if not left[other] and other != length:
                    large.remove(other)
            leave(room - other, sequences, n)
            sequences += n

    for length in sorted((x for x in left if left[x]), reverse=True):
        while n := left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                fresh = -(-n // (capacity // length))
                leave(capacity, sequences, fresh)
                sequences += fresh
                continue
            gap = open_gaps[at]
            first, there = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            n = min(n, there)
            place(length, n, first, capacity - gap)
            leave(gap - length, first, n)
            if there > n:
                leave(gap, first + n, there - n)
    return np.array(runs, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Each piece with its sequence_id and its offset there; sequences have no gaps before their end.

    `pieces` needs doc_id, piece and a length from 1 to `capacity`; further columns stay. It is read twice, so it
    should be a table or a checkpoint. A length that many pieces share is ranked in many groups.
    """
    cell = ["length", "_salt"]
    salted = pieces.withColumn("_salt", salt("doc_id", "piece"))
    cells = salted.groupBy(*cell).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*cell, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = (salted.withColumn("_rank", F.row_number().over(Window.partitionBy(*cell).orderBy("doc_id", "piece")) - 1)
              .join(cells, cell)
              .withColumn("_key", F.shiftleft(F.col("length").cast("long"), RANK_BITS) + F.col("_rank") + F.col("_before"))
              .select(*pieces.columns, "_key"))

    runs = plan_layout({r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()},
                       capacity)
    keys = (runs[:, 0] << RANK_BITS) + runs[:, 1]
    order = np.argsort(keys)
    keys, first, offset = keys[order], runs[order, 3], runs[order, 4]

    def place(batches):
        for batch in batches:
            own = batch.column("_key").to_numpy()
            at = np.searchsorted(keys, own, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first[at] + own - keys[at]), pa.array(offset[at])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ranked.drop("_key").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Places of all documents' token pieces in as few sequences as best fit finds.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. An empty table gives no rows.
    """
    return pack_pieces(kept(token_pieces(documents, tokenizer, capacity, end_id)), capacity)
