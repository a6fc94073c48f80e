"""Whitening of embeddings, with a covariance made of variances only.

The covariance of two dimensions follows from three variances: those of each and that of their sum. So every task adds up
squares of centred whole numbers, for all dimensions and all sums of two dimensions; nothing is rounded before the matrix
is put together.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.vectors import matrix, whole_vectors

SCALE = 64
# Squares of sums of two components stay below 2**52, so this many of them can be added in 64 bits.
ROWS_AT_ONCE = 1024
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def totals(vectors: DataFrame, length: int, measure, kind: str) -> np.ndarray:
    """Sums over all vectors of what `measure` returns for a block of them, place by place, as `kind` (a SQL type)."""
    exact = kind != "double"

    def add(batches):
        total = None
        for batch in batches:
            rows = matrix(batch.column("parts"), length).astype(np.int64)
            for at in range(0, len(rows), ROWS_AT_ONCE):
                found = measure(rows[at:at + ROWS_AT_ONCE])
                found = found.astype(object) if exact else found
                total = found if total is None else total + found
        if total is not None:
            values = pa.array([Decimal(x) for x in total], pa.decimal128(38, 0)) if exact else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], names=["place", "total"])
    summed = (vectors.select("parts").mapInArrow(add, f"place long, total {kind}")
              .groupBy("place").agg(F.sum("total").alias("total")))
    # One number per place, whatever the number of vectors.
    return np.array([r["total"] if not exact else int(r["total"]) for r in sorted(summed.collect())], object if exact else float)


def covariance(vectors: DataFrame, length: int, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance (divisor n) of whole vectors with the given sums, from variances of dimensions and pairs."""
    centre = np.array([s // n for s in sums], np.int64)
    first, second = np.triu_indices(length, 1)

    def squares(rows):
        centred = rows - centre
        pairs = centred[:, first] + centred[:, second]
        return np.concatenate([np.einsum("ij,ij->j", centred, centred), np.einsum("ij,ij->j", pairs, pairs)])
    found = totals(vectors, length, squares, "decimal(38,0)")
    # The centre is a whole number, so what is left of each mean is taken off exactly: n * squares - rest ** 2.
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], object)
    single = n * found[:length] - rest**2
    both = n * found[length:] - (rest[first] + rest[second])**2
    result = np.zeros((length, length))
    result[np.diag_indices(length)] = [int(v) / n**2 for v in single]
    result[first, second] = result[second, first] = [
        int(v) / (2 * n**2) for v in both - single[first] - single[second]]
    return result


def squared_lengths(apart: np.ndarray) -> pa.Array:
    """Exact sums of squares of whole rows; NULL where they don't fit in 64 bits."""
    if len(apart) and int(np.abs(apart).max())**2 * apart.shape[1] >= 2**63:
        exact = [sum(int(x)**2 for x in row) for row in apart]
        return pa.array([x if x < 2**63 else None for x in exact], pa.int64())
    return pa.array(np.einsum("ij,ij->i", apart, apart))


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Embeddings (vec_id, embedding) on their principal components, scaled to variance 1: a row per vector and component.

    Components count from 1 by falling variance; those whose variance is rounding error are left out, so equal vectors only
    give no rows. `explained` is a component's share of the variance, `deviation` the squared distance of n times the vector
    from the sum of all (NULL beyond 64 bits), `identity_error` how far the result's covariance is from the identity at most.
    See whole_vectors for the vectors that take part.
    """
    rows, length = whole_vectors(vectors.select("vec_id", "embedding"), SCALE)
    counted = totals(rows, length, lambda block: np.append(block.sum(0), len(block)), "decimal(38,0)")
    if not len(counted):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    n, sums = int(counted[-1]), counted[:-1]
    spread = covariance(rows, length, n, sums)
    values, axes = np.linalg.eigh(spread)
    order = np.argsort(values)[::-1][:components]
    order = order[values[order] > max(values.max(), 0) * length * np.finfo(float).eps * 4]
    count = len(order)
    if not count:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    project = axes[:, order] / np.sqrt(values[order])
    explained = values[order] / np.trace(spread)
    total = np.array([int(s) for s in sums], np.int64)

    def whitened(block):
        return ((n * block - total) / n) @ project

    def products(block):
        found = whitened(block)
        return np.concatenate([found.sum(0), (found.T @ found).ravel()])
    checked = totals(rows, length, products, "double")
    means = checked[:count] / n
    error = float(np.abs(checked[count:].reshape(count, count) / n - np.outer(means, means) - np.eye(count)).max())

    def write(batches):
        for batch in batches:
            block = matrix(batch.column("parts"), length).astype(np.int64)
            for at in range(0, len(block), ROWS_AT_ONCE):
                part = block[at:at + ROWS_AT_ONCE]
                every = np.repeat(np.arange(len(part)), count)
                ids = batch.column("vec_id").slice(at, len(part)).take(pa.array(every))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                     pa.array(np.full(len(every), n)), squared_lengths(n * part - total).take(pa.array(every)),
                     pa.array(whitened(part).ravel()), pa.array(np.tile(explained, len(part))),
                     pa.array(np.full(len(every), error))],
                    names=[f.split()[0] for f in WHITENED.split(", ")])
    return rows.mapInArrow(write, WHITENED)
