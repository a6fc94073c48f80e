"""Aggregation and window operators.

Aggregates rely on Spark's partial (map-side) aggregation, so a hot key is
reduced inside each task before the shuffle. Windows are always partitioned
by a key whose group size is bounded by construction (for example one row
per entity and day), never by an unbounded group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# ------------------------------------------------------------------- windows

def _orders(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key under ``order`` (newest first when the
    order is descending). Written as ``row_number() = 1`` so Spark plans a
    ``WindowGroupLimit`` that trims each key before the full sort."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


# -------------------------------------------------------------- aggregations

def collect_map(df: DataFrame, keys: Sequence[str], k: str, v: str, name: str) -> DataFrame:
    """Key/value rows become one map per group. A repeated key keeps its largest non-NULL value; NULL keys add nothing,
    and a group with no other keys has an empty map."""
    per_key = df.groupBy(*keys, k).agg(F.max(v).alias(v))
    entry = F.when(F.col(k).isNotNull(), F.struct(k, v))
    return per_key.groupBy(*keys).agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias(name))


# ------------------------------------------------- interval and rolling logic

def activity_runs(activity: DataFrame, entity: Sequence[str], day: str, reach: int) -> DataFrame:
    """Merge each entity's days into runs of coverage.

    A day ``a`` covers ``[a, a + reach]``. Coverage intervals that overlap or
    touch merge into one run. Returns one row per run with ``run_start``,
    ``last_day`` (last activity day in the run) and ``run_end`` (inclusive),
    plus ``is_first_run``. The window is over distinct (entity, day) rows, so
    a group holds at most one row per calendar day of the entity."""
    days = activity.select(*entity, F.col(day).alias("_d")).distinct()
    w = Window.partitionBy(*entity).orderBy("_d")
    prev = F.lag("_d").over(w)
    marked = days.withColumn("_new", F.when(prev.isNull() | (F.date_diff(F.col("_d"), prev) > reach + 1), 1)
                             .otherwise(0))
    marked = marked.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy(*entity, "_run").agg(F.min("_d").alias("run_start"), F.max("_d").alias("last_day"))
    return runs.select(*entity, "run_start", "last_day",
                       F.date_add("last_day", reach).alias("run_end"),
                       (F.col("_run") == 1).alias("is_first_run"))


def rolling_counts(activity: DataFrame, entity: list[str], day: str, spine: DataFrame,
                   measures: Mapping[str, tuple[int, Column]]) -> DataFrame:
    """Exact distinct entities with activity in [d - n, d] for each spine day, for several (n, condition) at once.

    ``measures`` maps an output name to its n and to a condition on the entity's columns. One pass over each entity's
    days tells where its coverage of n days begins (+1) and ends (-1); the sums per day are then added up in order."""
    days = activity.select(*entity, F.col(day).alias("_d")).distinct()
    w = Window.partitionBy(*entity).orderBy("_d")
    days = days.withColumns({"_before": F.date_diff("_d", F.lag("_d").over(w)), "_after": F.date_diff(F.lead("_d").over(w), "_d")})
    changes = []
    for name, (n, wanted) in measures.items():
        begins = wanted & (F.col("_before").isNull() | (F.col("_before") > n + 1))
        ends = wanted & (F.col("_after").isNull() | (F.col("_after") > n + 1))
        changes += [F.when(begins, F.struct(F.lit(name).alias("name"), F.col("_d").alias("date_day"), F.lit(1).alias("delta"))),
                    F.when(ends, F.struct(F.lit(name).alias("name"), F.date_add("_d", n + 1).alias("date_day"),
                                          F.lit(-1).alias("delta")))]
    changed = days.select(F.inline(F.array_compact(F.array(*changes))))
    per_day = changed.groupBy("date_day").agg(
        *[F.coalesce(F.sum(F.when(F.col("name") == m, F.col("delta"))), F.lit(0)).alias(m) for m in measures])
    per_day = per_day.unionByName(spine.select("date_day", *[F.lit(0).cast("long").alias(m) for m in measures]))
    # One row per calendar day: the cumulative window stays small at any data size.
    over = Window.orderBy("date_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = per_day.select("date_day", *[F.sum(m).over(over).alias(m) for m in measures]).distinct()
    return spine.join(total, "date_day")
