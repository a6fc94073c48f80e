"""Erasure of projects from the landed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.columns import nullif_empty
from cairn.sources.files import materialize, new_folder

UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


class ErasureFailed(RuntimeError):
    """A written table still holds an id that it should have lost."""


def written_once(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read from there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def project_uuids(projects: DataFrame) -> DataFrame:
    """Distinct ids (``project_id``) in lower case; what is no UUID is ignored."""
    return projects.select(F.lower("project_id").alias("id")).filter(F.col("id").rlike(f"^{UUID}$")).distinct()


def held_ids(df: DataFrame) -> Column:
    """All UUIDs that stand anywhere in the text columns of a row. The look-ahead also finds those that overlap; it is slow,
    so it sees only what is made of a UUID's characters and long enough."""
    text = F.concat_ws("\n", *[f.name for f in df.schema.fields if f.dataType == T.StringType()])
    runs = F.array_join(F.regexp_extract_all(F.lower(text), F.lit("[0-9a-f-]{36,}"), F.lit(0)), "\n")
    return F.array_distinct(F.regexp_extract_all(runs, F.lit(f"(?=({UUID}))"), F.lit(1)))


def request_id(message: Column) -> Column:
    """Request id of a gateway log line: in round brackets at its start, or named in its JSON, which may be cut off."""
    return F.coalesce(nullif_empty(F.regexp_extract(message, r"^\(([^)]+)\)", 1)),
                      nullif_empty(F.regexp_extract(message, r'^\{.*?"requestId"\s*:\s*"([^"]+)"', 1)))


def with_keys(df: DataFrame, group: Column | None = None) -> DataFrame:
    """Adds the UUIDs of each row (``_held``), a text for that set of them (``_key``) and one for its group (``_group``).

    Rows without UUIDs or a group get values of their own, which match nothing and don't all meet in one task."""
    own = F.xxhash64(*df.columns).cast("string")
    return df.withColumn("_held", held_ids(df)).withColumns({
        "_key": F.when(F.size("_held") > 0, F.md5(F.array_join("_held", ","))).otherwise(own),
        "_group": own if group is None else F.coalesce(F.concat(F.lit("="), group), own)})


def rows_held(df: DataFrame, ids: DataFrame, group: Column | None = None) -> DataFrame:
    """``id``, ``_key`` and ``_group`` of the rows that hold one of the ids."""
    # An outer explode needs no filter for empty lists, for which Spark would search each text a second time.
    return (with_keys(df, group).select("_key", "_group", F.explode_outer("_held").alias("id"))
            .join(ids, "id", "left_semi"))


def without_projects(df: DataFrame, held: DataFrame, group: Column | None = None) -> DataFrame:
    """The rows that are not among those ``held``, and whose ``group`` (a request, say) has no row that is.

    Rows are told apart by the UUIDs in them, so a table of any size joins with a list of any length."""
    kept = with_keys(df, group).join(held.select("_key").distinct(), "_key", "left_anti")
    if group is not None:
        kept = kept.join(held.select("_group").distinct(), "_group", "left_anti")
    return kept.select(*df.columns)


def erase_projects(tables: Mapping[str, DataFrame], projects: DataFrame, target: str) -> DataFrame:
    """Write each table anew under ``target`` without the rows of ``projects``, and report what was removed.

    A table whose written rows still hold one of the ids fails the job."""
    # Both are read several times for each table, and searching the texts takes longest.
    ids = written_once(project_uuids(projects), "erased-ids")
    report = None
    for name, df in tables.items():
        group = request_id(F.col("message")) if name == "gateway_logs" else None
        held = written_once(rows_held(df, ids, group).distinct(), "erased-rows")
        written = materialize(without_projects(df, held, group), name, "table", f"{target}/{name}")
        if not rows_held(written, ids).isEmpty():
            raise ErasureFailed(f"{name} still holds erased projects")
        count = F.count(F.lit(1))
        line = df.sparkSession.range(1).select(
            F.lit(name).alias("table_name"), df.agg(count).scalar().alias("rows_before"), written.agg(count).scalar().alias("rows_kept"),
            held.agg(F.count_distinct("id")).scalar().alias("projects_found"))
        report = line if report is None else report.unionByName(line)
    return report.select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_kept")).alias("rows_removed"),
                         "rows_kept", "projects_found")
