"""Published datasets: public metrics feed, catalog candidates, organisation
activity for the company feed, chat digests and a freshness audit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.columns import sorted_join
from cairn.operators.relational import join_null_safe
from cairn.plans.community import catalog_listing, normalize_repo_url

REPOSITORY_METRICS_DDL = (
    "platform string, repo_id bigint, full_name string, repo_url string, stars bigint, forks bigint, "
    "open_issues bigint, pushed_at timestamp_ntz, runs_3m bigint, projects_3m bigint")
VARIANT_METRICS_DDL = (
    "plugin_id string, name string, variant string, plugin_type string, projects_by_name bigint, "
    "runs_by_name bigint, success_projects_by_name bigint, success_runs_by_name bigint, "
    "projects_by_variant bigint, runs_by_variant bigint, success_projects_by_variant bigint, "
    "success_runs_by_variant bigint")


def _window(usage: DataFrame, as_of: str, months: int) -> DataFrame:
    a = F.lit(as_of).cast("date")
    return usage.filter((F.col("event_date") >= F.add_months(a, -months)) & (F.col("event_date") <= a))


def repository_metrics(connectors: DataFrame, usage: DataFrame, as_of: str) -> DataFrame:
    """Connector repository statistics with three-month runs and projects.
    A run belongs to a repository whose name equals its plugin's parent name
    (ignoring case), else its plugin name.

    Usage is summed per plugin and project before names are looked up, so a plugin that everybody runs counts once per
    project; and each pair of names is looked up once."""
    names = ["_parent", "_name"]
    per = (_window(usage, as_of, 3)
           .groupBy(F.lower("parent_name").alias("_parent"), F.lower("plugin_name").alias("_name"), "project_id")
           .agg(F.sum("event_count").alias("_runs")))
    repos = connectors.select(F.lower("name").alias("_repo")).distinct()
    pairs = per.select(*names).distinct()
    found = (pairs.join(repos.select(F.col("_repo").alias("_parent"), F.col("_repo").alias("_r1")), "_parent", "left")
             .join(repos.select(F.col("_repo").alias("_name"), F.col("_repo").alias("_r2")), "_name", "left")
             .select(*names, F.coalesce("_r1", "_r2").alias("_repo")).filter(F.col("_repo").isNotNull()))
    per_repo = (join_null_safe(per, found, names).groupBy("_repo", "project_id").agg(F.sum("_runs").alias("_runs"))
                .groupBy("_repo").agg(F.sum("_runs").alias("runs_3m"), F.count("project_id").alias("projects_3m")))
    c = connectors.withColumn("_repo", F.lower("name")).join(per_repo, "_repo", "left")
    return c.select("platform", "repo_id", "full_name", "repo_url", "stars", "forks", "open_issues", "pushed_at",
                    F.coalesce("runs_3m", F.lit(0)).cast("long").alias("runs_3m"),
                    F.coalesce("projects_3m", F.lit(0)).cast("long").alias("projects_3m"))


def variant_metrics(catalog_history: DataFrame, usage: DataFrame, dim: DataFrame, opt_outs: DataFrame,
                    as_of: str) -> DataFrame:
    """Three-month projects and runs per catalog variant, by name and by variant."""
    excluded = dim.filter(F.coalesce(F.col("project_id_source") == "random", F.lit(False)) | F.col("is_ci_only")
                          | F.coalesce(F.col("lifespan_mins") <= 5, F.lit(False))).select("project_id")
    excluded = excluded.unionByName(opt_outs.select("project_id"))
    u = _window(usage, as_of, 3).join(excluded, "project_id", "left_anti")
    ok = F.col("completion_status") == "SUCCESS"
    # One row per plugin variant and project before matching.
    per = u.groupBy(F.col("plugin_name").alias("name"), "plugin_type", F.col("variant_name").alias("_variant"),
                    F.col("pip_url").alias("_pip"), "project_id").agg(
        F.sum("event_count").alias("_runs"), F.sum(F.when(ok, F.col("event_count"))).alias("_ok_runs"))
    v = catalog_history.filter(F.col("valid_to").isNull()).select(
        F.col("id").alias("plugin_id"), "name", "variant", "plugin_type", "pip_url")

    def totals(rows: DataFrame, keys: list[str], suffix: str) -> DataFrame:
        """Projects and runs per key, summed per project first so that no distinct count is needed."""
        projects = rows.groupBy(*keys, "project_id").agg(F.sum("_runs").alias("_runs"), F.sum("_ok_runs").alias("_ok_runs"))
        return projects.groupBy(*keys).agg(
            F.count("project_id").alias(f"projects_{suffix}"), F.sum("_runs").alias(f"runs_{suffix}"),
            F.count(F.when(F.col("_ok_runs") > 0, F.col("project_id"))).alias(f"success_projects_{suffix}"),
            F.sum("_ok_runs").alias(f"success_runs_{suffix}"))
    # A row of usage matches a variant by its name, or another variant by its address; two joins on equal keys.
    ids = v.select("plugin_id", "name", "plugin_type", "variant", "pip_url")
    same = per.withColumn("variant", F.col("_variant")).join(ids.drop("pip_url"), ["name", "plugin_type", "variant"])
    moved = (per.withColumn("pip_url", F.col("_pip")).join(ids, ["name", "plugin_type", "pip_url"])
             .filter(F.col("_variant") != F.col("variant")))
    kept = ["plugin_id", "project_id", "_runs", "_ok_runs"]
    out = (v.join(totals(per, ["name", "plugin_type"], "by_name"), ["name", "plugin_type"], "left")
           .join(totals(same.select(*kept).unionByName(moved.select(*kept)), ["plugin_id"], "by_variant"), "plugin_id", "left"))
    counts = [f"{c}_{suffix}" for suffix in ("by_name", "by_variant")
              for c in ("projects", "runs", "success_projects", "success_runs")]
    return out.select("plugin_id", "name", "variant", "plugin_type",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def catalog_candidates(connectors: DataFrame, repos: DataFrame, catalog: DataFrame, as_of: str,
                       excluded_urls: Sequence[str] = ()) -> DataFrame:
    """Unlisted, live connector repositories with a generated plugin definition."""
    a = F.lit(as_of).cast("date")
    listed = catalog_listing(catalog).select("_url")
    extra = repos.select("platform", F.col("id").alias("repo_id"), "disabled", "size", "updated_at", "description")
    c = (connectors.withColumn("_url", normalize_repo_url(F.col("repo_url")))
         .join(listed, "_url", "left_anti").join(extra, ["platform", "repo_id"], "left"))
    if excluded_urls:
        c = c.filter(~c["_url"].isin([u.lower().rstrip("/") for u in excluded_urls]))
    year_ago = F.add_months(a, -12).cast("timestamp_ntz")
    c = c.filter(~F.coalesce("is_fork", F.lit(False)) & ~F.coalesce("is_archived", F.lit(False))
                 & ~F.coalesce("disabled", F.lit(False)) & (F.col("size") > 30)
                 & (F.col("created_at") < F.date_sub(a, 7).cast("timestamp_ntz"))
                 & (F.col("pushed_at") >= year_ago) & (F.col("updated_at") >= year_ago))
    definition = F.to_json(F.struct(
        F.col("name").alias("name"), F.replace(F.col("name"), F.lit("-"), F.lit("_")).alias("namespace"),
        F.split_part(F.col("full_name"), F.lit("/"), F.lit(1)).alias("variant"),
        F.when(F.col("connector_type") == "extractor", "extractors").otherwise("loaders").alias("plugin_type"),
        F.col("repo_url").alias("repo"), F.concat(F.lit("git+"), F.col("repo_url"), F.lit(".git")).alias("pip_url"),
        F.col("description").alias("description")), {"ignoreNullFields": "false"})
    return c.select("platform", "repo_id", "full_name", "repo_url", definition.alias("definition"))


def freshness_audit(tables: Mapping[str, DataFrame], load_cols: Mapping[str, str]) -> DataFrame:
    """Newest load time and row count of each input table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.lit(name).alias("table_name"), F.max(load_cols[name]).alias("newest_loaded_at"),
                      F.count(F.lit(1)).alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def organization_activity(orgs: DataFrame, facts: DataFrame, segments: DataFrame, usage: DataFrame,
                          as_of: str) -> DataFrame:
    """Per organisation: 30-day projects and runs, current segments, first and
    last events and one-month plugins."""
    a = F.lit(as_of).cast("date")
    o = orgs.filter(F.col("org_domain").isNotNull()).select("project_id", "org_name", "org_domain")
    f = facts.drop("org_name", "org_domain").join(o.select("project_id", "org_domain"), "project_id")
    in30 = (F.col("event_date") >= F.date_sub(a, 30)) & (F.col("event_date") <= a)
    base = f.groupBy("org_domain").agg(
        F.count_distinct(F.when(in30, F.col("project_id"))).alias("projects_30d"),
        F.coalesce(F.sum(F.when(in30 & F.col("verb").isin("elt", "run"), F.col("event_count"))), F.lit(0))
        .cast("long").alias("runs_30d"),
        F.min("event_ts").alias("first_event_at"), F.max("event_ts").alias("last_event_at"))
    seg = (segments.filter(F.col("month_start") == F.trunc(a, "month")).join(o, "project_id")
           .groupBy("org_domain").agg(sorted_join(F.collect_set("segment"), ", ").alias("segments")))
    plug = (_window(usage, as_of, 1).filter(F.col("plugin_name").isNotNull()).join(o, "project_id")
            .groupBy("org_domain").agg(sorted_join(F.collect_set("plugin_name"), ", ").alias("plugins_1m")))
    names = o.groupBy("org_domain").agg(F.min("org_name").alias("org_name"))
    out = names.join(base, "org_domain", "left").join(seg, "org_domain", "left").join(plug, "org_domain", "left")
    return out.select("org_domain", "org_name", F.coalesce("projects_30d", F.lit(0)).cast("long").alias("projects_30d"),
                      F.coalesce("runs_30d", F.lit(0)).cast("long").alias("runs_30d"), "segments",
                      "first_event_at", "last_event_at", "plugins_1m")


COMPANY_FEED_DDL = ("domain string, company_name string, active_projects_30d bigint, pipeline_runs_30d bigint, "
                    "segments string, plugins_last_month string, first_event_date string, last_event_date string")


def company_feed_upsert(activity: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Upsert organisation activity into the company feed by domain."""
    batch = activity.select(
        F.col("org_domain").alias("domain"), F.col("org_name").alias("company_name"),
        F.col("projects_30d").alias("active_projects_30d"), F.col("runs_30d").alias("pipeline_runs_30d"),
        "segments", F.col("plugins_1m").alias("plugins_last_month"),
        F.substring(F.date_format("first_event_at", "yyyy-MM-dd HH:mm:ss"), 1, 10).alias("first_event_date"),
        F.substring(F.date_format("last_event_at", "yyyy-MM-dd HH:mm:ss"), 1, 10).alias("last_event_date"))
    if previous is None:
        return batch
    kept = previous.join(batch.select("domain"), "domain", "left_anti")
    return kept.unionByName(batch)


def metrics_feed_export(metrics: DataFrame) -> DataFrame:
    """One key-and-record line per repository URL, in key order."""
    from cairn.sources.files import keyed_feed_lines
    m = metrics.withColumn("_k", F.col("repo_url"))
    w = Window.partitionBy("_k").orderBy(F.col("runs_3m").desc(), F.col("repo_id").asc())
    m = m.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_k")
    m = m.select(F.col("repo_url"), *[c for c in m.columns if c != "repo_url"])
    return keyed_feed_lines(m, "repo_url").orderBy("feed_key")


DIGEST_SECTIONS = ("opened", "merged", "closed", "new_repositories")


def activity_digest(items: DataFrame, connectors: DataFrame, as_of: str) -> DataFrame:
    """Chat-ready digest rows of items opened, merged or closed and new
    connector repositories, for yesterday and since yesterday."""
    y = F.date_sub(F.lit(as_of).cast("date"), 1)
    entries = (items.select(F.lit("opened").alias("section"), F.col("created_at").alias("ts"),
                            F.col("title").alias("label"), F.col("html_url").alias("url"))
               .unionByName(items.filter(F.col("merged_at").isNotNull()).select(
                   F.lit("merged").alias("section"), F.col("merged_at").alias("ts"), F.col("title").alias("label"),
                   F.col("html_url").alias("url")))
               .unionByName(items.filter(F.col("merged_at").isNull() & F.col("closed_at").isNotNull()).select(
                   F.lit("closed").alias("section"), F.col("closed_at").alias("ts"), F.col("title").alias("label"),
                   F.col("html_url").alias("url")))
               .unionByName(connectors.select(F.lit("new_repositories").alias("section"),
                                              F.col("created_at").alias("ts"), F.col("full_name").alias("label"),
                                              F.col("repo_url").alias("url"))))
    d = F.col("ts").cast("date")
    rows = (entries.filter(d == y).withColumn("variant", F.lit("yesterday"))
            .unionByName(entries.filter(d >= y).withColumn("variant", F.lit("since_yesterday"))))
    line = F.struct(F.col("url").alias("u"), F.concat_ws(" ", "label", "url").alias("l"))
    g = rows.groupBy("variant", "section").agg(F.count(F.lit(1)).alias("entry_count"),
                                               F.array_sort(F.collect_list(line)).alias("_lines"))
    # Title: the section with '_' as a space and its first letter capitalised.
    first = F.upper(F.substring(F.col("section"), 1, 1))
    rest = F.replace(F.substring(F.col("section"), F.lit(2), F.length("section")), F.lit("_"), F.lit(" "))
    return g.select("variant", "section", F.concat(first, rest).alias("title"), "entry_count",
                    F.array_join(F.transform("_lines", lambda s: s["l"]), "\n").alias("body"))
