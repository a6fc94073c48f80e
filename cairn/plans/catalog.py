"""Plugin catalog: the public hash dictionary and the catalog's type-2 history."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Environment names and runtime error texts whose hashes are public.
DEFAULT_ENVIRONMENTS = ("dev", "prod", "staging", "test", "ci")
DEFAULT_RUNTIME_ERRORS = ("Extractor failed", "Loader failed", "Mappers failed")

CATALOG_CHECK_COLUMNS = ["id", "name", "namespace", "variant", "plugin_type", "executable", "pip_url", "repo",
                         "docs", "is_default", "commands"]


def _fixed(spark, category: str, values: Sequence[str]) -> DataFrame:
    arr = F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")
    return spark.range(1).select(F.lit(category).alias("category"), F.explode(arr).alias("value"))


def hash_dictionary(catalog: DataFrame, environments: Sequence[str] = DEFAULT_ENVIRONMENTS,
                    runtime_errors: Sequence[str] = DEFAULT_RUNTIME_ERRORS) -> DataFrame:
    """Distinct (SHA-256 hash, category, value) rows from every catalog load
    plus fixed lists. Values are hashed exactly as written."""
    spark = catalog.sparkSession
    keys = catalog.select("name", F.explode(F.json_object_keys("commands")).alias("k"))
    parts = [
        catalog.select(F.lit("plugin_name").alias("category"), F.col("name").alias("value")),
        catalog.select(F.lit("namespace"), F.col("namespace")),
        catalog.select(F.lit("executable"), F.col("executable")),
        catalog.select(F.lit("pip_url"), F.col("pip_url")),
        catalog.select(F.lit("variant"), F.col("variant")),
        keys.select(F.lit("command"), F.col("k")),
        keys.select(F.lit("command"), F.concat_ws(":", "name", "k")),
        _fixed(spark, "environment", environments),
        _fixed(spark, "runtime_error", runtime_errors),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    out = out.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    return out.select(F.sha2("value", 256).alias("hash_value"), "category", "value")


def _row_hash(cols: Sequence[str]):
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def type2_history(rows: DataFrame, keys: Sequence[str], load_col: str, check_cols: Sequence[str],
                  scope: Sequence[str] = ()) -> DataFrame:
    """Type-2 history from a sequence of full loads.

    ``rows`` holds one row per key and load (``load_col`` identifies the
    load). Loads are ordered within ``scope`` (for example per provider). A
    key opens a version at the first load holding it, and the version closes
    (``valid_to``) at the next load of its scope in which the key is missing
    or any check column differs, NULL-safe; a returning key opens a new
    version. Windows are per key, so each group holds at most one row per
    load."""
    loads = rows.select(*scope, load_col).distinct()
    lw = Window.partitionBy(*scope).orderBy(load_col) if scope else Window.orderBy(load_col)
    loads = loads.withColumn("_load_idx", F.row_number().over(lw))
    nxt = loads.select(*scope, (F.col("_load_idx") - 1).alias("_load_idx"), F.col(load_col).alias("valid_to"))
    r = rows.join(loads, [*scope, load_col]).withColumn("_h", _row_hash(check_cols))
    kw = Window.partitionBy(*scope, *keys).orderBy("_load_idx")
    new_version = ((F.lag("_load_idx").over(kw).isNull())
                   | (F.lag("_load_idx").over(kw) != F.col("_load_idx") - 1)
                   | (F.lag("_h").over(kw) != F.col("_h")))
    r = r.withColumn("_new", new_version.cast("int"))
    r = r.withColumn("_ver", F.sum("_new").over(kw.rowsBetween(Window.unboundedPreceding, 0)))
    other = [c for c in r.columns if c not in (*scope, *keys, "_ver", "_load_idx", load_col, "_h", "_new")]
    versions = r.groupBy(*scope, *keys, "_ver").agg(
        F.min_by(F.struct(*[F.col(c) for c in other]), F.col("_load_idx")).alias("_v"),
        F.min(load_col).alias("valid_from"), F.max("_load_idx").alias("_last"))
    out = versions.join(nxt, (versions["_last"] == nxt["_load_idx"]) & _scope_eq(versions, nxt, scope), "left")
    return out.select(*[versions[c] for c in (*scope, *keys)], "_v.*", "valid_from", "valid_to")


def _scope_eq(a: DataFrame, b: DataFrame, scope: Sequence[str]):
    cond = F.lit(True)
    for c in scope:
        cond = cond & (a[c] == b[c])
    return cond


def snapshot_plugin_catalog(catalog: DataFrame) -> DataFrame:
    """Type-2 history of the catalog. A load is the set of rows sharing the
    hour of ``_sdc_batched_at``; ``valid_from``/``valid_to`` are load hours."""
    rows = catalog.withColumn("load_at", F.date_trunc("hour", "_sdc_batched_at").cast("timestamp_ntz"))
    w = Window.partitionBy("id", "load_at").orderBy(F.col("_sdc_batched_at").desc())
    rows = (rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select(*CATALOG_CHECK_COLUMNS, "load_at"))
    hist = type2_history(rows, ["id"], "load_at", [c for c in CATALOG_CHECK_COLUMNS if c != "id"])
    return hist.select(*CATALOG_CHECK_COLUMNS, "valid_from", "valid_to")


def current_view(history: DataFrame) -> DataFrame:
    """Open versions of a type-2 history."""
    return history.filter(F.col("valid_to").isNull())


def apply_load(history: DataFrame | None, load: DataFrame, key: str, load_at: str,
               check_cols: Sequence[str]) -> DataFrame:
    """Apply one full load to a stored history: missing or changed keys close
    at ``load_at``, new or changed keys open. A load at or before the newest
    applied one changes nothing, so re-applying a load is harmless."""
    ts = F.lit(load_at).cast("timestamp_ntz")
    cols = [key, *check_cols]
    load = load.select(*cols)
    if history is None:
        return load.withColumns({"valid_from": ts, "valid_to": F.lit(None).cast("timestamp_ntz")})
    newest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("m")).first()["m"]
    h = history
    if newest is not None and newest >= datetime.datetime.fromisoformat(str(load_at)):
        return history
    open_rows = h.filter(F.col("valid_to").isNull())
    closed = h.filter(F.col("valid_to").isNotNull())
    lh = load.withColumn("_h", _row_hash(check_cols))
    oh = open_rows.withColumn("_h", _row_hash(check_cols))
    same = oh.join(lh.select(key, "_h"), [key, "_h"], "left_semi").drop("_h")
    to_close = oh.join(lh.select(key, "_h"), [key, "_h"], "left_anti").drop("_h").withColumn("valid_to", ts)
    to_open = (lh.join(oh.select(key, "_h"), [key, "_h"], "left_anti").drop("_h")
               .withColumns({"valid_from": ts, "valid_to": F.lit(None).cast("timestamp_ntz")}))
    return closed.unionByName(same).unionByName(to_close).unionByName(to_open)
