"""How the tool itself is used and where it fails: versions, options and errors."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.columns import nullif_empty, week_start
from cairn.operators.grouping import collect_map
from cairn.plans.catalog import DEFAULT_RUNTIME_ERRORS
from cairn.plans.events import execution_events, parsed_contexts


def version_adoption(executions: DataFrame) -> DataFrame:
    """Weekly executions, successes and projects of each tool version, and the share of projects whose last execution of
    the week ran it.

    Executions are first summed per week, project and version, so the windows hold a few versions each."""
    last = F.max(F.struct("started_at", "execution_id"))
    per = (executions.filter(F.col("tool_version").isNotNull() & F.col("started_at").isNotNull())
           .groupBy(week_start("started_at").alias("week_start"), "project_id", "tool_version")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("exit_code") == 0).alias("ok"), last.alias("last")))
    newest = F.max("last").over(Window.partitionBy("week_start", "project_id"))
    per = per.withColumn("is_current", F.col("project_id").isNotNull() & (F.col("last") == newest))
    weekly = per.groupBy("week_start", "tool_version").agg(
        F.sum("n").alias("executions"), F.sum("ok").alias("succeeded"), F.count("project_id").alias("projects"),
        F.count_if("is_current").alias("current_projects"))
    total = F.sum("current_projects").over(Window.partitionBy("week_start"))
    return weekly.withColumn("current_share", F.try_divide(F.col("current_projects").cast("double"), total))


def execution_options(wide: DataFrame) -> DataFrame:
    """The command-line options of each rich execution as one map from ``COMMAND.OPTION`` to its value.

    Later context versions hold an object of options, or text with one; version 1-0-0 only lists their names, whose value
    is NULL. An option that several events name takes its greatest value. Executions without options have an empty map."""
    elements = F.filter(parsed_contexts(F.col("contexts")), lambda c: c["name"] == "cli_context")

    def named(c):
        """Options of one element as (option, value) entries."""
        names = F.from_json(F.get_json_object(c["raw"], "$.option_keys"), "array<string>")
        first = F.transform(names, lambda o: F.struct(F.concat(F.col("command"), F.lit("."), o).alias("key"),
                                                      F.lit(None).cast("string").alias("value")))
        later = F.transform(F.map_entries(F.from_json(F.get_json_object(c["raw"], "$.options"), "map<string,string>")),
                            lambda e: F.struct(F.concat(c["d"]["command"], F.lit("."), e["key"]).alias("key"),
                                               e["value"].alias("value")))
        return F.coalesce(F.when(c["version"] == "1-0-0", first).otherwise(later), F.array())
    entries = F.flatten(F.transform(elements, named))
    rows = execution_events(wide).select("execution_id", F.inline_outer(entries))
    return collect_map(rows, ["execution_id"], "key", "value", "options")


def error_groups(executions: DataFrame, known_errors: Sequence[str] = DEFAULT_RUNTIME_ERRORS) -> DataFrame:
    """Failed executions by the hashes of their error and its cause: how many, of how many projects, since when and from
    which version. ``known_errors`` are texts whose hashes can be turned back into a message."""
    failed = executions.filter(F.col("exception_hash").isNotNull())
    known = F.create_map(*[F.lit(x) for text in known_errors
                           for x in (hashlib.sha256(text.encode("utf-8")).hexdigest(), text)])
    has_version = F.when(F.col("tool_version").isNotNull(), F.struct("started_at", "execution_id"))
    groups = failed.groupBy("exception_hash", "cause_hash").agg(
        F.count(F.lit(1)).alias("executions"), F.count_distinct("project_id").alias("projects"),
        F.min("started_at").alias("first_seen_at"), F.max("started_at").alias("last_seen_at"),
        F.min_by("tool_version", has_version).alias("first_version"),
        F.size(F.collect_set("tool_version")).cast("long").alias("version_count"),
        F.array_sort(F.collect_set("command")).alias("commands"))
    total = failed.agg(F.count(F.lit(1))).scalar()
    return groups.select(
        "exception_hash", "cause_hash",
        F.coalesce(F.try_element_at(known, F.col("cause_hash")), F.try_element_at(known, F.col("exception_hash"))).alias("message"),
        "executions", "projects", "first_seen_at", "last_seen_at", "first_version", "version_count", "commands",
        (F.col("executions") / total).alias("failure_share"))


_LOOKUP = r"HTTP Method: GET, Resource Path: \S*/plugins/([^/\s]+)/([^/\s]+)--([^/\s]+)$"


def catalog_conversion(logs: DataFrame, usage: DataFrame) -> DataFrame:
    """How many projects that looked a plugin up in the public catalog had run it before, or ran it then.

    ``logs`` are lines of the catalog's gateway, several per request; ``usage`` are plugin runs with their project and
    time. Both are reduced to one row per plugin and project before they meet."""
    message = F.col("message")
    found = F.when(message.rlike(_LOOKUP), F.regexp_extract(message, r"Resource Path: (\S+)$", 1))
    requests = (logs.select(nullif_empty(F.regexp_extract(message, r"^\(([^)]*)\)", 1)).alias("request"), "created_at",
                            found.alias("path"), nullif_empty(F.regexp_extract(message, r"X-Project-ID=([^,}]+)[,}]", 1)).alias("project_id"))
                .filter(F.col("request").isNotNull()).groupBy("request")
                .agg(F.max("path").alias("path"), F.max("project_id").alias("project_id"), F.min("created_at").alias("at"))
                .filter(F.col("path").isNotNull() & F.col("project_id").isNotNull()))
    parts = r"/plugins/([^/]+)/([^/]+)--([^/]+)$"
    keys = ["plugin_type", "plugin_name", "project_id"]
    asked = requests.groupBy(F.regexp_extract("path", parts, 1).alias("plugin_type"), F.regexp_extract("path", parts, 2).alias("plugin_name"),
                             "project_id").agg(F.count(F.lit(1)).alias("requests"), F.min("at").alias("first"))
    ran = usage.groupBy(*keys).agg(F.min("event_ts").alias("_from"), F.max("event_ts").alias("_to"))
    both = asked.join(ran, keys, "left").withColumn("known", F.coalesce(F.col("_from") < F.col("first"), F.lit(False)))
    won = ~F.col("known") & (F.col("_to") >= F.col("first"))
    return both.groupBy("plugin_type", "plugin_name").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("projects"), F.count_if("known").alias("known_projects"),
        F.count_if(won).alias("won_projects")).withColumn(
        "conversion", F.try_divide(F.col("won_projects").cast("double"), F.col("projects") - F.col("known_projects")))


def plugin_affinity(usage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Which catalog plugins the same projects use, for every ordered pair that at least one project used.

    Each project adds its pairs once, in one order, and they are counted in every task before the shuffle; the other order
    is put back at the end."""
    used = (usage.filter(F.col("project_id").isNotNull()).select("project_id", "plugin_name").distinct()
            .join(catalog.select(F.col("name").alias("plugin_name")).distinct(), "plugin_name", "left_semi"))
    names = used.groupBy("project_id").agg(F.array_sort(F.collect_set("plugin_name")).alias("names"))
    pairs = (names.select("names", F.posexplode("names").alias("at", "plugin_name"))
             .select("plugin_name", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("other_name"))
             .groupBy("plugin_name", "other_name").agg(F.count(F.lit(1)).alias("joint_projects")))
    both = pairs.unionByName(pairs.select(F.col("other_name").alias("plugin_name"), F.col("plugin_name").alias("other_name"), "joint_projects"))
    per = used.groupBy("plugin_name").agg(F.count(F.lit(1)).alias("projects"))
    total = names.agg(F.count(F.lit(1))).scalar()
    out = both.join(per, "plugin_name").join(per.toDF("other_name", "other_projects"), "other_name")
    return out.select("plugin_name", "other_name", "projects", "other_projects", "joint_projects",
                      (F.col("joint_projects") / F.col("projects")).alias("share"),
                      (F.col("joint_projects") * total / (F.col("projects") * F.col("other_projects"))).alias("lift"))
