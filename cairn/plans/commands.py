"""Command-log analysis: structured commands to tokens, plugin chains,
per-verb plugin lists and feature flags.

Each ``with_...`` function adds columns to any rows that hold a command and
its category, so executions are parsed where they stand: a few commands make
up most of a log, and joining on them would send their rows to a few tasks.
Token logic uses array higher-order functions, so there is no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.columns import like_any, starts_with_family

EXTRACTOR_PATTERNS = ("tap_%", "pipelinewise-tap-%")
LOADER_PATTERNS = ("target_%", "pipelinewise-target-%")
RUN_EXTRACTOR_PATTERNS = ("tap-%",)
RUN_LOADER_PATTERNS = ("target-%",)
LEGACY_CATEGORIES = ("ferry add transforms", "ferry add dashboards", "ferry add models")
PLUGIN_FAMILIES = ("airflow", "dagster", "lightdash", "superset", "sqlfluff", "great_expectations")
PLUGIN_VERBS = ("elt", "run", "invoke", "test", "select", "add", "remove", "schedule")
EXEC_VERBS = ("invoke", "elt", "run", "test")


def is_extractor(c: Column) -> Column:
    return like_any(c, EXTRACTOR_PATTERNS)


def is_loader(c: Column) -> Column:
    return like_any(c, LOADER_PATTERNS)


def with_arguments(commands: DataFrame) -> DataFrame:
    """Adds full_command, tokens, verb, environment and flags."""
    full = F.when(F.col("command").startswith("ferry "), F.col("command")).otherwise(
        F.concat(F.lit("ferry "), F.col("command")))
    tokens = F.filter(F.split(full, " ", -1), lambda t: t != "")
    step = commands.withColumns({"full_command": full, "tokens": tokens})
    env_token = F.get(F.filter("tokens", lambda t: t.startswith("--environment=")), 0)
    env_pos = F.array_position("tokens", env_token)
    rest = F.filter(F.slice("tokens", 2, F.greatest(F.size("tokens"), F.lit(1))), lambda t: ~t.startswith("--"))
    return step.withColumns({
        "verb": F.get(rest, 0),
        "environment": F.coalesce(F.substring_index(env_token, "--environment=", -1), F.lit("")),
        "flags": F.filter("tokens", lambda t, i: t.startswith("--") & F.coalesce(i + 1 != env_pos, F.lit(True))),
    })


def command_arguments(structured: DataFrame) -> DataFrame:
    """Distinct structured commands with tokens, verb, environment and flags."""
    return with_arguments(structured.select("command", "command_category").distinct())


def _plain_tokens() -> Column:
    return F.filter("tokens", lambda t: ~t.startswith("--"))


def _indexed(arr: Column) -> Column:
    return F.transform(arr, lambda x, i: F.struct(x.alias("tok"), i.alias("idx"),
                                                  is_extractor(x).alias("ext"), is_loader(x).alias("load")))


def _is_mapper(p: Column, e: Column) -> Column:
    last_ext = F.array_max(F.transform(F.filter(p, lambda y: y["ext"] & (y["idx"] < e["idx"])), lambda y: y["idx"]))
    last_load = F.array_max(F.transform(F.filter(p, lambda y: y["load"] & (y["idx"] < e["idx"])),
                                        lambda y: y["idx"]))
    load_after = F.exists(p, lambda y: y["load"] & (y["idx"] > e["idx"]))
    return (~e["ext"] & ~e["load"] & last_ext.isNotNull()
            & (last_load.isNull() | (last_load < last_ext)) & load_after)


def with_chains(arguments: DataFrame) -> DataFrame:
    """Adds the ordered connectors, mappers and other plugins of ``run``
    commands, NULL for others. A mapper is any token strictly between an
    extractor and the next loader."""
    plugin_tokens = F.slice(_plain_tokens(), 3, F.greatest(F.size(_plain_tokens()), F.lit(1)))
    step = arguments.withColumn("_p", F.when(F.col("verb") == "run", _indexed(plugin_tokens)))
    p = F.col("_p")
    tagged = F.transform(p, lambda e: F.struct(e["tok"].alias("tok"), e["idx"].alias("idx"),
                                               (e["ext"] | e["load"] | _is_mapper(p, e)).alias("conn"),
                                               _is_mapper(p, e).alias("mapper")))
    return step.withColumn("_t", tagged).withColumns({
        "connectors": F.transform(F.filter("_t", lambda e: e["conn"]), lambda e: e["tok"]),
        "mappers": F.transform(F.filter("_t", lambda e: e["mapper"]), lambda e: e["tok"]),
        "others": F.transform(F.filter("_t", lambda e: ~e["conn"]), lambda e: e["tok"]),
    }).drop("_p", "_t")


def command_chains(arguments: DataFrame) -> DataFrame:
    """Ordered connectors, mappers and other plugins of each ``run`` command."""
    return with_chains(arguments.filter(F.col("verb") == "run")).select(
        "command", "command_category", "connectors", "mappers", "others")


def with_plugins(arguments: DataFrame) -> DataFrame:
    """Adds the chains, and plugins, schedule and selection details by verb."""
    t = _plain_tokens()

    def at(i):
        return F.get(t, i)
    verb = F.col("verb")
    sched_shift = at(2).isin("add", "run")
    plugins = (F.when(verb == "elt", F.array(at(2), at(3)))
               .when(verb.isin("invoke", "test", "select"), F.array(at(2)))
               .when(verb.isin("add", "remove"), F.array(at(3)))
               .when(verb == "schedule", F.when(sched_shift, F.array(at(4), at(5))).otherwise(F.array(at(3), at(4))))
               .when(verb == "run", F.concat(F.coalesce("connectors", F.array().cast("array<string>")),
                                             F.coalesce("others", F.array().cast("array<string>"))))
               .otherwise(F.array().cast("array<string>")))
    plugins = F.array_compact(plugins)
    transform_flag = F.exists("flags", lambda f: f.isin("--transform=run", "--transform=only"))
    plugins = F.when((verb == "elt") & transform_flag, F.concat(plugins, F.array(F.lit("dbt")))).otherwise(plugins)
    native = ((verb == "schedule") & (at(2) == "list")) | ~F.coalesce(verb.isin(*PLUGIN_VERBS), F.lit(False))
    return with_chains(arguments).withColumns({
        "plugins": plugins,
        "schedule_name": F.when((verb == "schedule") & sched_shift, at(3)),
        "interval": F.get(F.filter("tokens", lambda x: x.startswith("@")), 0),
        "select_entity": F.when(verb == "select", at(3)),
        "select_attribute": F.when(verb == "select", at(4)),
        "command_type": F.when(native, "native").otherwise("plugin"),
    })


def command_dimension(arguments: DataFrame) -> DataFrame:
    """Plugins, schedule and selection details of each structured command, by verb."""
    return with_plugins(arguments).select("command", "command_category", "verb", "plugins", "schedule_name", "interval",
                                          "select_entity", "select_attribute", "command_type")


def with_flags(arguments: DataFrame) -> DataFrame:
    """Adds the plugins, and thirteen plugin-family and feature flags."""
    plugins = F.coalesce(F.col("plugins"), F.array().cast("array<string>"))
    is_run = F.col("command_category") == "ferry run"
    singer_any = F.exists(plugins, lambda p: is_extractor(p) | is_loader(p))
    singer_run = F.exists(plugins, lambda p: like_any(p, RUN_EXTRACTOR_PATTERNS + RUN_LOADER_PATTERNS))
    run_tokens = F.slice(_plain_tokens(), 3, F.greatest(F.size(_plain_tokens()), F.lit(1)))
    idx = _indexed(run_tokens)
    last_ext = F.array_max(F.transform(F.filter(idx, lambda y: y["ext"]), lambda y: y["idx"]))
    last_load = F.array_max(F.transform(F.filter(idx, lambda y: y["load"]), lambda y: y["idx"]))
    mappers = (F.col("verb") == "run") & (F.size(run_tokens) >= 3) & F.coalesce(last_load - last_ext > 1, F.lit(False))
    out = {
        "is_legacy_event": F.col("command_category").isin(*LEGACY_CATEGORIES),
        "is_plugin_singer": F.when(F.col("verb") == "run", singer_run).otherwise(singer_any),
        "is_plugin_dbt": F.exists(plugins, lambda p: p.startswith("dbt")),
    }
    for fam in PLUGIN_FAMILIES:
        name = "is_plugin_great_ex" if fam == "great_expectations" else f"is_plugin_{fam}"
        out[name] = F.exists(plugins, _family_test(fam))
    out.update({
        "is_os_feature_environments": F.col("command").contains(" --environment="),
        "is_os_feature_test": F.col("command_category") == "ferry test",
        "is_os_feature_run": is_run,
        "is_os_feature_mappers": mappers,
    })
    return with_plugins(arguments).withColumns({k: F.coalesce(v, F.lit(False)) for k, v in out.items()})


def command_flags(arguments: DataFrame) -> DataFrame:
    """Thirteen plugin-family and feature flags per structured command."""
    return with_flags(arguments).select("command", "command_category", *FLAG_COLUMNS)


def _family_test(family: str):
    return lambda p: starts_with_family(p, family)


FLAG_COLUMNS = ["is_legacy_event", "is_plugin_singer", "is_plugin_dbt", "is_plugin_airflow", "is_plugin_dagster",
                "is_plugin_lightdash", "is_plugin_superset", "is_plugin_sqlfluff", "is_plugin_great_ex",
                "is_os_feature_environments", "is_os_feature_test", "is_os_feature_run", "is_os_feature_mappers"]


def command_plugin_executions(structured: DataFrame, catalog: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per structured execution and plugin named in its command.

    The plugin type comes from the catalog (lexically smallest over all
    loads), else from the connector name patterns, else ``mappers`` when the
    token is a mapper of its command; rows without a type are dropped. Names
    unknown to the public dictionary are kept only as their SHA-256 hash.
    Catalog and dictionary are small, so Spark can join them without moving
    the executions."""
    plugins = (with_plugins(with_arguments(structured.select("execution_id", "command", "command_category", "event_count")))
               .select("execution_id", "event_count", "mappers", F.posexplode("plugins").alias("plugin_position", "token")))
    name = F.split_part(F.col("token"), F.lit(":"), F.lit(1))
    sub = F.when(F.col("token").contains(":"), F.substring_index(F.col("token"), ":", -1))
    types = catalog.groupBy(F.col("name").alias("_name")).agg(F.min("plugin_type").alias("_cat_type"))
    known = (dictionary.filter(F.col("category") == "plugin_name")
             .select(F.col("value").alias("_name"), F.lit(True).alias("_known")).distinct())
    typed = (plugins.withColumns({"_name": name, "plugin_command": sub})
             .join(types, "_name", "left").join(known, "_name", "left"))
    ptype = F.coalesce(F.col("_cat_type"),
                       F.when(is_extractor(F.col("_name")), "extractors")
                       .when(is_loader(F.col("_name")), "loaders")
                       .when(F.array_contains("mappers", F.col("token")), "mappers"))
    return typed.withColumn("plugin_type", ptype).filter(F.col("plugin_type").isNotNull()).select(
        "execution_id", F.col("plugin_position").cast("int").alias("plugin_position"),
        F.when(F.col("_known"), F.col("_name")).alias("plugin_name"),
        F.sha2(F.col("_name"), 256).alias("plugin_name_hash"), "plugin_command", "plugin_type", "event_count")
