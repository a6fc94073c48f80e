"""Compression of embeddings to one byte per part, with codebooks that are learned on all of them.

Each round assigns every part of a vector to the nearest entry of its codebook and moves the entries to the middle of their
parts. Few parts change their entry late, so not all distances are computed each time. When a part was last compared with
all entries, its distance to the second nearest one was kept with the number of that round. The entries have moved since,
but no farther than from where they stood in that round to where they stand now; if the part's own entry is nearer than that
distance less the farthest such move, it is still the nearest. Old codebooks are kept to measure these moves, which are
shorter than the sum of the steps of every round.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.shared import as_table
from cairn.llm.vectors import matrix, whole_vectors

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
ROWS_AT_ONCE = 4096


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact, as whole vectors are short enough for double precision."""
    rows, entries = rows.astype(float), entries.astype(float)
    return (rows**2).sum(1)[:, None] - 2 * (rows @ entries.T) + (entries**2).sum(1)


def farthest_moves(then: np.ndarray, now: np.ndarray) -> np.ndarray:
    """For each entry, how far any other entry has moved between two codebooks at most."""
    moved = np.sqrt(((now - then).astype(float)**2).sum(1))
    if len(moved) == 1:
        return np.zeros(1)
    order = np.argsort(moved)
    farthest = np.full(len(moved), moved[order[-1]])
    farthest[order[-1]] = moved[order[-2]]
    return farthest


def assign(rows: np.ndarray, history: list[np.ndarray], code: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> np.ndarray:
    """Nearest entry of the newest codebook to each row, written to `code`; returns the squared distances.

    `bound` is the distance to the second nearest entry in the round that `stamp` names (-1: never compared); both are
    brought up to date where all entries had to be compared again.
    """
    now = history[-1]
    own = ((rows - now[code]).astype(float)**2).sum(1)
    moves = np.stack([farthest_moves(then, now) for then in history])
    left = bound - moves[stamp, code]
    # Strictly nearer, with room for rounding: equally near entries are compared again, as the lower one wins.
    unsure = np.flatnonzero((stamp < 0) | ~(np.sqrt(own) * (1 + 1e-9) + 1e-6 < left))
    if len(unsure):
        apart = squared_distances(rows[unsure], now)
        code[unsure] = nearest = apart.argmin(1)
        own[unsure] = apart[np.arange(len(unsure)), nearest]
        apart[np.arange(len(unsure)), nearest] = np.inf
        bound[unsure] = np.sqrt(apart.min(1))
        stamp[unsure] = len(history) - 1
    return own


def assign_all(table: DataFrame, length: int, history: list[np.ndarray]) -> DataFrame:
    """The vectors with their codes, bounds and stamps by the newest codebooks, and the squared error over all parts."""
    width = length // PARTS
    names = table.columns

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                rows = matrix(batch.column("parts"), length).astype(np.int64)
                state = {c: matrix(batch.column(c), PARTS).copy() for c in ("codes", "bounds", "stamps")}
                error = np.zeros(len(rows))
                for p in range(PARTS):
                    code, bound, stamp = (np.ascontiguousarray(state[c][:, p]) for c in state)
                    error += assign(rows[:, p * width:(p + 1) * width], [h[p] for h in history], code, bound, stamp)
                    for c, column in zip(state, (code, bound, stamp)):
                        state[c][:, p] = column
                found = {c: pa.ListArray.from_arrays(np.arange(0, len(rows) * PARTS + 1, PARTS, dtype=np.int32), pa.array(m.ravel()))
                         for c, m in state.items()}
                found["error"] = pa.array(error.astype(np.int64))
                yield pa.RecordBatch.from_arrays([found[c] if c in found else batch.column(c) for c in names], names=names)
    return table.mapInArrow(run, table.schema)


def moved_entries(table: DataFrame, length: int, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the middle of its parts, rounded down; entries without parts stay."""
    width, count = length // PARTS, codebooks.shape[1]

    def add(batches):
        total = np.zeros((PARTS, count, width + 1), np.int64)
        for batch in batches:
            rows, codes = matrix(batch.column("parts"), length), matrix(batch.column("codes"), PARTS)
            for p in range(PARTS):
                for i in range(width):
                    total[p, :, i] += np.bincount(codes[:, p], rows[:, p * width + i], count).astype(np.int64)
                total[p, :, width] += np.bincount(codes[:, p], minlength=count)
        used = np.flatnonzero(total.reshape(-1, width + 1)[:, width])
        sums = total.reshape(-1, width + 1)[used]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.ListArray.from_arrays(np.arange(0, sums.size + 1, width + 1, dtype=np.int32), pa.array(sums.ravel()))],
            names=["entry", "sums"])
    parts = table.select("parts", "codes").mapInArrow(add, "entry long, sums array<long>")
    summed = parts.groupBy("entry").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)])
    result = codebooks.copy().reshape(-1, width)
    for r in summed.collect():  # at most one row per entry of the codebooks
        result[r["entry"]] = [s // r[-1] for s in r[1:-1]]
    return result.reshape(codebooks.shape)


def compress(vectors: DataFrame) -> DataFrame:
    """Codes of embeddings (vec_id, embedding, label): `code` has two hex digits for each of 4 parts.

    The codebooks start with the vectors of the 256 smallest ids and are learned in 4 rounds. `error` is the squared distance
    of the whole vector (in 1024ths) from what its code stands for, `label_error` its sum over all vectors of the same label
    (none counts as one), and `codebooks_sha256` the checksum of the final codebooks. Fewer vectors make smaller codebooks;
    lengths that aren't a multiple of 4 are filled up with zeros. See whole_vectors for the vectors that take part.
    """
    spark = vectors.sparkSession
    rows, length = whole_vectors(vectors.select("vec_id", "label", "embedding"), SCALE)
    filled = -(-length // PARTS) * PARTS
    if filled > length:
        rows = rows.withColumn("parts", F.concat("parts", F.array_repeat(F.lit(0), filled - length)))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "parts").select("parts").limit(ENTRIES).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    start = np.array([r["parts"] for r in first], np.int64)
    history = [np.stack(np.split(start, PARTS, axis=1))]

    def each(value, kind: str):
        return F.array_repeat(F.lit(value).cast(kind), PARTS)
    table = rows.withColumns({"codes": each(0, "int"), "bounds": each(0, "double"), "stamps": each(-1, "int"), "error": F.lit(0).cast("long")})
    for _ in range(ROUNDS):
        table = as_table(assign_all(table, filled, history), "codes")
        history.append(moved_entries(table, filled, history[-1]))
    table = as_table(assign_all(table, filled, history).drop("parts", "bounds", "stamps"), "codes")

    checksum = hashlib.sha256(",".join(map(str, history[-1].ravel().tolist())).encode()).hexdigest()
    labels = table.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return table.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
