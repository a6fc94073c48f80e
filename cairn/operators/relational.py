"""Reusable relational operators: joins and unions.

Each operator is a plain function from DataFrames to a DataFrame, so
Catalyst sees one declarative plan and keeps predicate pushdown, column
pruning and exchange reuse. No operator broadcasts on its own: adaptive
execution judges the size of each side at run time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Inner or left join on `keys` in which NULL equals NULL; the left side's keys stay."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    equal = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, equal, how).drop(*(f"_right_{k}" for k in keys))


def spread_missing(key: str, row_id: str) -> Column:
    """``key`` for a left join in which many rows have none: NULLs, which match
    nothing, become distinct values, so they don't all meet in one task."""
    return F.coalesce(F.col(key), F.concat(F.lit("none-"), F.col(row_id)))


def range_join(points: DataFrame, value: str, ranges: DataFrame, start: str, end: str,
               bucket_bits: int = 16) -> DataFrame:
    """Theta join ``start <= value <= end`` with every match kept.

    Each range is exploded into the fixed-width buckets it touches (IPv4 /16
    by default), each point falls in one bucket, and the join is an equi-join
    on the bucket plus the ``between`` residual. This avoids the nested-loop
    join a bare ``between`` condition would produce."""
    shift = bucket_bits
    r = ranges.withColumn("_bucket", F.explode(F.sequence(F.shiftright(F.col(start), shift),
                                                          F.shiftright(F.col(end), shift))))
    p = points.withColumn("_bucket", F.shiftright(F.col(value), shift))
    joined = p.join(r, (p["_bucket"] == r["_bucket"]) & (p[value] >= r[start]) & (p[value] <= r[end]))
    return joined.drop(p["_bucket"]).drop(r["_bucket"])


def unhash(df: DataFrame, dictionary: DataFrame, fields: Mapping[str, tuple[str, str]],
           hash_col: str = "hash_value", category_col: str = "category",
           value_col: str = "value") -> DataFrame:
    """Resolve hashed columns with a dictionary of public values.

    ``fields`` maps an output name to ``(hash column, category)``. An unknown
    hash stays the hash text and NULL stays NULL."""
    lookup = dictionary.select(hash_col, category_col, value_col)
    out = df
    for i, (name, (hcol, category)) in enumerate(fields.items()):
        alias = f"_v{i}"
        part = lookup.filter(F.col(category_col) == category).select(
            F.col(hash_col).alias(f"_h{i}"), F.col(value_col).alias(alias))
        out = (out.join(part, out[hcol] == part[f"_h{i}"], "left")
               .withColumn(name, F.coalesce(F.col(alias), F.col(hcol)))
               .drop(f"_h{i}", alias))
    return out


def union_sources(dfs: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """``UNION ALL`` by name with a source tag and NULL padding."""
    out = None
    for name, df in dfs.items():
        d = df.withColumn(tag, F.lit(name))
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out
