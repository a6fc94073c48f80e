"""Source blending and executions.

Three sources describe command executions: rich tracker executions, legacy
tracker events and pre-aggregated daily counts. Per project, the rich
sources take over from the week their volume reaches the daily source's.
From the blended rows come one execution table, one plugin-execution table
and the facts built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.columns import bucketize, md5_key, starts_with_family, week_start
from cairn.plans.commands import EXEC_VERBS, FLAG_COLUMNS, PLUGIN_FAMILIES, with_arguments, with_flags

BLEND_COLUMNS = ["execution_id", "project_id", "event_ts", "source", "command", "command_category",
                 "event_count", "is_structured"]


def _legacy_rows(wide_full: DataFrame) -> DataFrame:
    return wide_full.filter(F.col("is_legacy"))


def source_cutover(executions: DataFrame, wide_full: DataFrame, daily: DataFrame) -> DataFrame:
    """First week (Monday start) in which rich-source volume reaches the
    daily source's volume, per project with any rich-source volume."""
    rich = executions.filter(F.col("project_id").isNotNull()).select(
        "project_id", week_start("started_at").alias("week"), F.col("execution_id").alias("_id"))
    legacy = (_legacy_rows(wide_full)
              .filter((F.col("contexts").isNull() | (F.col("contexts") == "")) & F.col("project_id").isNotNull())
              .select("project_id", week_start("event_ts").alias("week"), F.col("event_id").alias("_id")))
    new = (rich.groupBy("project_id", "week").agg(F.count_distinct("_id").alias("n"))
           .unionByName(legacy.groupBy("project_id", "week").agg(F.count(F.lit(1)).alias("n")))
           .groupBy("project_id", "week").agg(F.sum("n").alias("new_volume")))
    old = (daily.filter(F.col("project_id").isNotNull())
           .groupBy("project_id", week_start("event_date").alias("week"))
           .agg(F.sum("event_count").alias("old_volume")))
    weekly = new.join(old, ["project_id", "week"], "left")
    reached = F.when(F.col("new_volume") >= F.coalesce(F.col("old_volume"), F.lit(0)), F.col("week"))
    return weekly.groupBy("project_id").agg(F.min(reached).alias("cutover_week"))


def blend_sources(executions: DataFrame, wide_full: DataFrame, daily: DataFrame, cutover: DataFrame) -> DataFrame:
    """Rich and legacy rows from each project's cut-over week on, daily rows
    before it (or always, without a cut-over)."""
    rich = executions.select(
        "execution_id", "project_id", F.col("started_at").alias("event_ts"), F.lit("rich").alias("source"),
        F.lit(None).cast("string").alias("command"),
        F.concat(F.lit("ferry "), F.col("command")).alias("command_category"),
        F.lit(1).cast("long").alias("event_count"), F.lit(False).alias("is_structured"))
    legacy = _legacy_rows(wide_full).select(
        F.col("event_id").alias("execution_id"), "project_id", "event_ts", F.lit("legacy").alias("source"),
        F.col("se_action").alias("command"), F.col("se_category").alias("command_category"),
        F.lit(1).cast("long").alias("event_count"), F.lit(True).alias("is_structured"))
    days = daily.select(
        F.col("event_key").alias("execution_id"), "project_id",
        F.col("event_date").cast("timestamp_ntz").alias("event_ts"), F.lit("daily").alias("source"),
        "command", "command_category", "event_count", F.lit(True).alias("is_structured"))
    rows = rich.unionByName(legacy).unionByName(days).filter(F.col("project_id").isNotNull())
    rows = rows.join(cutover, "project_id", "left")
    after = F.col("cutover_week").isNotNull() & (week_start("event_ts") >= F.col("cutover_week"))
    keep = F.when(F.col("source") == "daily", ~after).otherwise(after)
    return rows.filter(keep).select(*BLEND_COLUMNS)


# ---------------------------------------------------------------- plugin flags

def rich_plugin_flags(executions: DataFrame, plugin_dim: DataFrame) -> DataFrame:
    """Per rich execution: plugin-family flags from its plugin definitions."""
    from cairn.plans.events import execution_plugins
    p = execution_plugins(executions).select("execution_id", "plugin_key").join(
        plugin_dim.select("plugin_key", "plugin_type", "plugin_name", "parent_name", "plugin_category"),
        "plugin_key", "left")
    name = F.coalesce("parent_name", "plugin_name")
    aggs = [
        F.bool_or(F.col("plugin_type").isin("extractors", "loaders")).alias("is_plugin_singer"),
        F.bool_or((F.col("plugin_category") == "dbt") | name.startswith("dbt")).alias("is_plugin_dbt"),
    ]
    for fam in PLUGIN_FAMILIES:
        col_name = "is_plugin_great_ex" if fam == "great_expectations" else f"is_plugin_{fam}"
        aggs.append(F.bool_or(starts_with_family(name, fam) | starts_with_family("plugin_name", fam)).alias(col_name))
    aggs.append(F.bool_or(F.col("plugin_type") == "mappers").alias("is_os_feature_mappers"))
    aggs.append(F.bool_or(F.col("parent_name") != F.col("plugin_name")).alias("has_inheritance"))
    return p.groupBy("execution_id").agg(*aggs)


UNIFIED_COLUMNS = ["execution_id", "project_id", "event_ts", "source", "verb", "is_exec_event", "environment",
                   "exit_code", "event_count", "runtime_ms", "ip_hash", "tool_version", "is_ci", "is_plugin_singer",
                   "is_plugin_dbt", "is_os_feature_environments", "is_os_feature_run"]


def unified_executions(blend: DataFrame, executions: DataFrame, plugin_flags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """All kept executions in one schema (internal wide form)."""
    from cairn.operators.relational import unhash
    structured = with_flags(with_arguments(blend.filter(F.col("is_structured"))))
    structured = structured.select(
        *BLEND_COLUMNS, "verb",
        F.when(F.col("environment") != "", F.col("environment")).alias("environment"),
        F.lit(0).cast("long").alias("exit_code"), F.lit(None).cast("long").alias("runtime_ms"),
        F.lit(None).cast("string").alias("ip_hash"), F.lit(None).cast("string").alias("tool_version"),
        F.lit(None).cast("boolean").alias("is_ci"), "flags", F.lit(None).cast("string").alias("cli_options"),
        F.lit(False).alias("has_inheritance"),
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in FLAG_COLUMNS])
    ex = unhash(executions.select("execution_id", "command", "exit_code", "duration_ms", "ip_hash", "tool_version",
                                  "is_ci", "environment_hash", "cli_options"),
                dictionary, {"environment": ("environment_hash", "environment")})
    rich = (blend.filter(~F.col("is_structured"))
            .join(ex.withColumnRenamed("command", "verb"), "execution_id", "left")
            .join(plugin_flags, "execution_id", "left"))
    plugin_cols = [c for c in FLAG_COLUMNS if c.startswith("is_plugin_")]
    rich = rich.select(
        *BLEND_COLUMNS, "verb", "environment", "exit_code", F.col("duration_ms").alias("runtime_ms"),
        "ip_hash", "tool_version", "is_ci", F.lit(None).cast("array<string>").alias("flags"), "cli_options",
        F.coalesce("has_inheritance", F.lit(False)).alias("has_inheritance"),
        F.lit(False).alias("is_legacy_event"),
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in plugin_cols],
        F.col("environment").isNotNull().alias("is_os_feature_environments"),
        F.coalesce(F.col("verb") == "test", F.lit(False)).alias("is_os_feature_test"),
        F.coalesce(F.col("verb") == "run", F.lit(False)).alias("is_os_feature_run"),
        F.coalesce(F.col("is_os_feature_mappers"), F.lit(False)).alias("is_os_feature_mappers"))
    out = structured.unionByName(rich)
    return out.withColumn("is_exec_event", F.coalesce(F.col("verb").isin(*EXEC_VERBS), F.lit(False)))


# ------------------------------------------------------------ plugin executions

STATUS_ROLLUP = {
    "SUCCESS": "SUCCESS", "SUCCESS_STRUCT": "SUCCESS", "SUCCESS_BLOCK_CLI_LEVEL": "SUCCESS",
    "FAILED": "FAILED",
    "ABORTED-SKIPPED": "ABORTED", "INCOMPLETE_EL_PAIR": "ABORTED",
    "NULL_EXCEPTION": "UNKNOWN_FAILED_OR_ABORTED", "EXCEPTION_PARSING_FAILED": "UNKNOWN_FAILED_OR_ABORTED",
    "OTHER_FAILURE": "UNKNOWN_FAILED_OR_ABORTED", "FAILED_BLOCK_CLI_LEVEL": "UNKNOWN_FAILED_OR_ABORTED",
}

PLUGIN_EXEC_COLUMNS = ["plugin_exec_id", "execution_id", "plugin_position", "plugin_name", "plugin_type",
                       "plugin_command", "sub_status", "completion_status", "is_test_plugin", "runtime_ms"]


def completion_status(sub_status):
    expr = None
    for k, v in STATUS_ROLLUP.items():
        expr = F.when(sub_status == k, v) if expr is None else expr.when(sub_status == k, v)
    return expr.otherwise("OTHER")


def plugin_executions(outcomes: DataFrame, fallback: DataFrame, structured_plugins: DataFrame,
                      plugin_dim: DataFrame, unified: DataFrame) -> DataFrame:
    """Every plugin run of every kept execution (internal form with
    ``block_index``, ``plugin_name_hash`` and ``parent_name``)."""
    dim = plugin_dim.select("plugin_key", "plugin_name", "parent_name", "plugin_command", "variant_name", "pip_url",
                            F.col("plugin_type").alias("_dim_type"))
    rich = (outcomes.withColumn("block_index", F.lit(0))
            .unionByName(fallback.select("execution_id", "block_index", "plugin_position", "plugin_key",
                                         "plugin_type", "runtime_ms", "plugin_status"))
            .join(dim, "plugin_key", "left")
            .select("execution_id", "block_index", "plugin_position", "plugin_name",
                    F.coalesce("_dim_type", "plugin_type").alias("plugin_type"), "plugin_command",
                    F.col("plugin_status").alias("sub_status"), "runtime_ms", "parent_name",
                    F.lit(None).cast("string").alias("plugin_name_hash"), "variant_name", "pip_url"))
    struct = structured_plugins.select(
        "execution_id", F.lit(0).alias("block_index"), "plugin_position", "plugin_name", "plugin_type",
        "plugin_command", F.lit("SUCCESS_STRUCT").alias("sub_status"),
        F.lit(None).cast("long").alias("runtime_ms"), F.col("plugin_name").alias("parent_name"),
        "plugin_name_hash", F.lit(None).cast("string").alias("variant_name"),
        F.lit(None).cast("string").alias("pip_url"))
    rows = rich.unionByName(struct).join(unified.select("execution_id", "verb"), "execution_id")
    return rows.select(
        md5_key("execution_id", "block_index", "plugin_position").alias("plugin_exec_id"),
        "execution_id", F.col("block_index").cast("int").alias("block_index"),
        F.col("plugin_position").cast("int").alias("plugin_position"),
        "plugin_name", "plugin_type", "plugin_command", "sub_status",
        completion_status(F.col("sub_status")).alias("completion_status"),
        (F.coalesce(F.col("plugin_command") == "test", F.lit(False))
         | F.coalesce(F.col("verb") == "test", F.lit(False))).alias("is_test_plugin"),
        "runtime_ms", "plugin_name_hash", "parent_name", "variant_name", "pip_url")


# Runtime bins in milliseconds: inclusive upper bounds and their labels.
RUNTIME_BOUNDS = (5000, 10001, 30000, 60000, 180000, 300000, 600000, 1800000, 3600000, 10800000)
RUNTIME_LABELS = ("< 5s", "5s - 10s", "10s - 30s", "30s - 1m", "1m - 3m", "3m - 5m", "5m - 10m", "10m - 30m",
                  "30m - 1hr", "1hr - 3hr")


def run_fingerprints(unified: DataFrame, plugin_execs: DataFrame) -> DataFrame:
    """Fingerprint each elt and run execution by its ordered plugins,
    environment and project, with a runtime bin."""
    names = plugin_execs.select(
        "execution_id",
        F.struct(F.col("block_index").alias("b"), F.col("plugin_position").alias("p"),
                 F.col("plugin_exec_id").alias("id"),
                 F.coalesce("plugin_name", "plugin_name_hash").alias("n")).alias("s"))
    ordered = names.groupBy("execution_id").agg(
        F.array_sort(F.collect_list("s"), lambda x, y: F.when(x["b"] != y["b"], F.when(x["b"] < y["b"], -1).otherwise(1))
                     .when(x["p"] != y["p"], F.when(x["p"] < y["p"], -1).otherwise(1))
                     .when(x["id"] > y["id"], -1).when(x["id"] < y["id"], 1).otherwise(0)).alias("plugins"))
    ex = unified.filter(F.col("verb").isin("elt", "run")).select("execution_id", "project_id", "environment",
                                                                   "runtime_ms")
    j = ex.join(ordered, "execution_id")
    chain = F.array_join(F.transform("plugins", lambda s: F.coalesce(s["n"], F.lit(""))), ",")
    return j.select(
        "execution_id", md5_key(chain, "environment", "project_id").alias("chain_pk"), "project_id",
        "environment", F.size("plugins").cast("int").alias("plugin_count"), "runtime_ms",
        bucketize("runtime_ms", RUNTIME_BOUNDS, RUNTIME_LABELS, "N/A", "3hr+").alias("runtime_bin"))


def plugin_usage_fact(plugin_execs: DataFrame, unified: DataFrame, fingerprints: DataFrame,
                      ip_dim: DataFrame) -> DataFrame:
    """Plugin executions with command, project, address and fingerprint attributes."""
    from cairn.operators.relational import spread_missing
    u = unified.select("execution_id", "event_ts", "verb", "project_id", "environment", "ip_hash", "event_count",
                       "tool_version")
    f = fingerprints.select("execution_id", "chain_pk", "runtime_bin")
    ip = ip_dim.select(F.col("ip_hash").alias("_ip"), "cloud_providers", "is_remote")
    out = (plugin_execs.join(u, "execution_id", "left").join(f, "execution_id", "left")
           .withColumn("_ip", spread_missing("ip_hash", "plugin_exec_id")).join(ip, "_ip", "left"))
    return out.drop("_ip").withColumn("event_date", F.col("event_ts").cast("date"))


USAGE_COLUMNS = ["plugin_exec_id", "execution_id", "event_ts", "event_date", "project_id", "verb", "environment",
                 "plugin_name", "plugin_type", "plugin_command", "completion_status", "event_count", "chain_pk",
                 "runtime_bin", "ip_hash", "cloud_providers", "is_remote"]


def extract_load_pairs(usage: DataFrame) -> DataFrame:
    """Pair adjacent extractor and loader runs of each execution, newest first."""
    conn = usage.filter(F.col("plugin_type").isin("extractors", "loaders"))
    w = Window.partitionBy("execution_id").orderBy(F.col("block_index").desc_nulls_first(),
                                                   F.col("plugin_position").desc_nulls_first(),
                                                   F.col("plugin_exec_id").desc())
    n = F.count(F.lit(1)).over(Window.partitionBy("execution_id"))
    numbered = conn.withColumns({"_rn": F.row_number().over(w), "_n": n})
    numbered = numbered.filter(~((F.col("verb") == "run") & F.col("tool_version").isNull() & (F.col("_n") > 2)))
    numbered = numbered.withColumn("pair_index", F.ceil(F.col("_rn") / 2).cast("int"))
    ext = F.col("plugin_type") == "extractors"
    pairs = numbered.groupBy("execution_id", "pair_index").agg(
        F.count(F.when(ext, 1)).alias("_e"), F.count(F.when(~ext, 1)).alias("_l"),
        F.max(F.when(ext, F.coalesce("plugin_name", "plugin_name_hash"))).alias("extractor_name"),
        F.max(F.when(~ext, F.coalesce("plugin_name", "plugin_name_hash"))).alias("loader_name"),
        F.max(F.when(ext, F.col("completion_status"))).alias("extractor_status"),
        F.max(F.when(~ext, F.col("completion_status"))).alias("loader_status"),
        F.max("project_id").alias("project_id"), F.max("event_ts").alias("event_ts"))
    return pairs.filter((F.col("_e") == 1) & (F.col("_l") == 1)).drop("_e", "_l")


FEATURES = ("interactive_config", "state_arg", "inheritance", "mappers", "environments", "test", "run")


def feature_usage(unified: DataFrame, plugin_execs: DataFrame) -> DataFrame:
    """One row per (execution, feature) for seven product features."""
    per_exec = plugin_execs.groupBy("execution_id").agg(
        F.bool_or(F.col("plugin_type") == "mappers").alias("_has_mapper"),
        F.bool_or(F.col("is_test_plugin")).alias("_has_test"),
        F.bool_or(F.col("parent_name") != F.col("plugin_name")).alias("_inherit"))
    u = unified.join(per_exec, "execution_id", "left")
    flags = F.coalesce(F.col("flags"), F.array().cast("array<string>"))
    keys = F.coalesce(F.json_object_keys(F.col("cli_options")), F.array().cast("array<string>"))
    verb = F.col("verb")
    feats = {
        "interactive_config": ((verb == "config") & F.array_contains(flags, "--interactive"))
        | F.array_contains(keys, "interactive"),
        "state_arg": F.exists(flags, lambda f: (f == "--state-id") | f.startswith("--state-id="))
        | F.array_contains(keys, "state_id"),
        "inheritance": F.col("_inherit") | F.col("has_inheritance"),
        "mappers": F.col("is_os_feature_mappers") | F.col("_has_mapper"),
        "environments": F.col("environment").isNotNull(),
        "test": (verb == "test") | F.col("_has_test"),
        "run": verb == "run",
    }
    arr = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in feats.items()]))
    return u.select("execution_id", F.explode(arr).alias("feature"), "project_id", "event_ts", "event_count")
