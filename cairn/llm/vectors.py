"""Embeddings as vectors of whole numbers, on which sums and comparisons are exact."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Greatest size of a whole component. Squared distances of such vectors stay exact in double precision.
LIMIT = 2**23


def whole_vectors(table: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """All columns but `embedding`, with `parts`: each component times `scale`, rounded down; and the vectors' length.

    Vectors that are null or hold null or non-finite components are dropped, and so are those of another length than most
    (the greater length, if two are equally frequent). Components beyond LIMIT count as LIMIT. Length 0: no vectors.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = table.where(F.col("embedding").isNotNull() & ~bad & (F.size("embedding") > 0))
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = length["length"] if length else 0

    def whole(x):
        return F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("int")
    usable = usable.where(F.size("embedding") == length).withColumn("parts", F.transform("embedding", whole))
    return usable.drop("embedding"), length


def matrix(column, length: int) -> np.ndarray:
    """An Arrow column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
