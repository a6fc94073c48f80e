"""Project analytics: profiles, activity lifecycle, growth accounting,
rolling windows, cohorts, funnels, segments and headline counts.

Trailing-window counts are computed from merged activity runs (+1 at a run's
start, -1 after its end, accumulated over one row per day) rather than a
range join per day, so the work grows with the number of active runs, not
with days x projects. Distinct counts over several measures are
pre-aggregated per project first, so no aggregate expands rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.columns import ceil_minutes, month_start, week_start
from cairn.operators.grouping import activity_runs, rolling_counts

# Plugins used by the getting-started tutorial; they do not count as real use.
TUTORIAL_PLUGINS = ("tap-gitlab", "tap-github", "target-jsonl", "target-postgres")
QUALIFYING_CATEGORIES = ("dbt", "great_expectations", "superset", "airflow")
ACTIVE_WINDOW_DAYS = 28
ROLLING_VERBS = ("invoke", "elt", "run", "test", "ui")


def _as_of(as_of: str):
    return F.lit(as_of).cast("date")


def _plugin_rows(plugin_execs: DataFrame, unified: DataFrame) -> DataFrame:
    return plugin_execs.join(unified.select("execution_id", "project_id", "verb", "event_ts", "exit_code"),
                             "execution_id")


def _connector_name():
    return F.coalesce("plugin_name", "plugin_name_hash")


def project_profile(unified: DataFrame, plugin_execs: DataFrame, executions: DataFrame) -> DataFrame:
    """Per project: lifespan, totals, plugin counts, versions and flags."""
    u = unified.filter(F.col("project_id").isNotNull())
    has_v = F.col("tool_version").isNotNull()
    base = u.groupBy("project_id").agg(
        F.min("event_ts").alias("first_event_at"), F.max("event_ts").alias("last_event_at"),
        F.sum("event_count").alias("events_total"),
        F.sum(F.when(F.col("is_exec_event"), F.col("event_count"))).alias("exec_events"),
        F.sum(F.when(F.col("is_exec_event") & (F.col("exit_code") == 0), F.col("event_count"))).alias("exec_success"),
        F.min_by("tool_version", F.when(has_v, F.struct("event_ts", "execution_id"))).alias("first_version"),
        F.max_by("tool_version", F.when(has_v, F.struct("event_ts", "execution_id"))).alias("last_version"),
        F.bool_or(F.col("is_ci")).alias("_any_ci"), F.bool_or(~F.coalesce("is_ci", F.lit(False))).alias("_any_not_ci"),
        F.count_distinct("ip_hash").alias("ip_count"))
    sources = (executions.filter(F.col("project_id").isNotNull())
               .groupBy("project_id").agg(F.max("project_id_source").alias("project_id_source")))
    p = _plugin_rows(plugin_execs, u.select("execution_id", "project_id", "verb", "event_ts", "exit_code"))
    # One row per (project, plugin) first, so the distinct counts below never expand rows.
    per_plugin = p.filter(F.col("plugin_name").isNotNull()).groupBy("project_id", "plugin_name").agg(
        F.bool_or(F.col("completion_status") == "SUCCESS").alias("ok"))
    plugin_counts = per_plugin.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("distinct_plugins"), F.count_if("ok").alias("distinct_plugins_success"))
    nontut = (p.filter(F.col("verb").isin("add", "install") & F.col("plugin_type").isin("extractors", "loaders")
                       & ~F.coalesce(_connector_name().isin(*TUTORIAL_PLUGINS), F.lit(False)))
              .groupBy("project_id").agg(F.count_distinct(_connector_name()).alias("non_tutorial_connectors")))
    out = (base.join(sources, "project_id", "left").join(plugin_counts, "project_id", "left")
           .join(nontut, "project_id", "left"))
    first, last = F.col("first_event_at"), F.col("last_event_at")
    out = out.withColumns({
        "lifespan_days": F.date_diff(last.cast("date"), first.cast("date")).cast("long"),
        "lifespan_hours": F.timestamp_diff("HOUR", F.date_trunc("hour", first), F.date_trunc("hour", last)),
        "lifespan_mins": F.timestamp_diff("MINUTE", F.date_trunc("minute", first), F.date_trunc("minute", last)),
        "is_ci_only": F.coalesce(F.col("_any_ci"), F.lit(False)) & ~F.coalesce(F.col("_any_not_ci"), F.lit(False)),
    })
    out = out.withColumn("is_persisted_random", F.coalesce(F.col("project_id_source") == "random", F.lit(False))
                         & (F.col("ip_count") > 1) & (F.col("lifespan_days") > 7))
    return out.select(
        "project_id", "first_event_at", "last_event_at", "lifespan_days", "lifespan_hours", "lifespan_mins",
        F.coalesce("events_total", F.lit(0)).cast("long").alias("events_total"),
        F.coalesce("exec_events", F.lit(0)).cast("long").alias("exec_events"),
        F.coalesce("exec_success", F.lit(0)).cast("long").alias("exec_success"),
        F.coalesce("distinct_plugins", F.lit(0)).cast("long").alias("distinct_plugins"),
        F.coalesce("distinct_plugins_success", F.lit(0)).cast("long").alias("distinct_plugins_success"),
        F.coalesce("non_tutorial_connectors", F.lit(0)).cast("long").alias("non_tutorial_connectors"),
        "first_version", "last_version", "project_id_source", "is_ci_only", "is_persisted_random",
        F.col("ip_count").cast("long").alias("ip_count"))


def qualifying_activity(usage: DataFrame, profile: DataFrame) -> DataFrame:
    """Distinct (day, project, category) of exec-event plugin runs at least
    seven days after the project's first event; random ids excluded."""
    p = profile.select("project_id", "first_event_at", "project_id_source")
    u = usage.filter(F.col("verb").isin("invoke", "elt", "run", "test")).join(p, "project_id")
    u = u.filter((F.col("event_ts") >= F.col("first_event_at") + F.make_dt_interval(F.lit(7)))
                 & F.coalesce(F.col("project_id_source") != "random", F.lit(True)))
    name = F.col("plugin_name")
    category = F.when(F.col("plugin_type").isin("extractors", "loaders", "mappers"), "singer")
    for c in QUALIFYING_CATEGORIES:
        category = category.when((name == c) | name.startswith(c), c)
    category = category.otherwise("other")
    return u.select(F.col("event_ts").cast("date").alias("activity_date"), "project_id",
                    category.alias("category")).distinct()


def active_runs(activity: DataFrame, as_of: str) -> DataFrame:
    """Stretches of days on which a project is active (it qualified on that day or one of the 28 before), started by
    ``as_of``: one row per stretch in place of one per day. ``seen_end`` is its last day up to ``as_of``."""
    runs = activity_runs(activity, ["project_id"], "activity_date", ACTIVE_WINDOW_DAYS)
    return (runs.filter(F.col("run_start") <= _as_of(as_of))
            .select("project_id", "run_start", "run_end", F.least("run_end", _as_of(as_of)).alias("seen_end"),
                    "is_first_run"))


def runs_per_project(runs: DataFrame) -> DataFrame:
    """All active stretches of a project in one array. Stretches lie at least a month apart, so it stays short."""
    return runs.groupBy("project_id").agg(F.collect_list(F.struct("run_start", "seen_end")).alias("active_runs"))


def on_active_day(day: str) -> Column:
    """Whether the date lies in one of the project's ``active_runs``."""
    return F.coalesce(F.exists("active_runs", lambda r: F.col(day).between(r["run_start"], r["seen_end"])), F.lit(False))


def activity_lifecycle(runs: DataFrame) -> DataFrame:
    """Daily active state per project over a trailing 29-day window with
    added, reactivated and last-active flags (judged before the ``as_of`` cut)."""
    days = runs.select("project_id", "run_start", "run_end", "is_first_run",
                       F.explode(F.sequence("run_start", "seen_end")).alias("date_day"))
    start = F.col("date_day") == F.col("run_start")
    return days.select(
        "project_id", "date_day",
        (start & F.col("is_first_run")).alias("is_added"),
        (start & ~F.col("is_first_run")).alias("is_reactivated"),
        (F.col("date_day") == F.col("run_end")).alias("is_last_active"))


def growth_accounting(runs: DataFrame, as_of: str) -> DataFrame:
    """Monthly status of each project from its first and last month days."""
    months = F.sequence(F.trunc("run_start", "month"), F.trunc("seen_end", "month"), F.expr("INTERVAL 1 MONTH"))
    d = runs.select("*", F.explode(months).alias("month_start"))
    added_at = F.when(F.col("is_first_run"), F.col("run_start"))
    last = F.last_day("month_start")
    g = d.groupBy("project_id", "month_start").agg(
        F.bool_or((F.col("run_start") <= F.col("month_start")) & ~added_at.eqNullSafe(F.col("month_start")))
        .alias("active_at_start"),
        F.bool_or((F.col("seen_end") >= last) & (F.col("run_end") != last)).alias("active_at_end"),
        F.coalesce(F.bool_or(F.trunc(added_at, "month") == F.col("month_start")), F.lit(False)).alias("_added"))
    s, e = F.col("active_at_start"), F.col("active_at_end")
    status = (F.when(s & e, "unchanged_active").when(s, "churned")
              .when(e, F.when(F.col("_added"), "added").otherwise("reactivated"))
              .otherwise("unchanged_inactive"))
    return g.select("project_id", "month_start", "active_at_start", "active_at_end", status.alias("status"),
                    (F.last_day("month_start") <= _as_of(as_of)).alias("is_month_complete"))


GROWTH_STATUSES = ("added", "reactivated", "churned", "unchanged_active", "unchanged_inactive")


def monthly_growth_counts(growth: DataFrame) -> DataFrame:
    """Projects per growth status and month."""
    aggs = [F.count_if(F.col("status") == s).alias(s) for s in GROWTH_STATUSES]
    return growth.groupBy("month_start").agg(
        *aggs, F.count_if("active_at_end").alias("active_end"), F.max("is_month_complete").alias("is_month_complete"))


def _spine(spark, start, end) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(start, end)).alias("date_day"))


def rolling_qualifying_days(unified: DataFrame, fingerprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Project-days with more than one exec event, and project-days with more
    than one distinct run fingerprint."""
    u = unified.filter(F.col("verb").isin(*ROLLING_VERBS) & F.col("project_id").isNotNull())
    busy = (u.groupBy("project_id", F.col("event_ts").cast("date").alias("d"))
            .agg(F.sum("event_count").alias("n")).filter(F.col("n") > 1).select("project_id", "d"))
    fp = fingerprints.join(unified.select("execution_id", "event_ts"), "execution_id")
    pipes = (fp.filter(F.col("project_id").isNotNull())
             .groupBy("project_id", F.col("event_ts").cast("date").alias("d"))
             .agg(F.count_distinct("chain_pk").alias("n")).filter(F.col("n") > 1).select("project_id", "d"))
    return busy, pipes


def rolling_active_projects(unified: DataFrame, fingerprints: DataFrame, as_of: str) -> DataFrame:
    """For each day of two years up to ``as_of``: projects with a qualifying
    day in the trailing 29 days."""
    busy, pipes = rolling_qualifying_days(unified, fingerprints)
    spine = _spine(unified.sparkSession, F.date_sub(_as_of(as_of), 729), _as_of(as_of))
    kinds = busy.withColumn("kind", F.lit("any")).unionByName(pipes.withColumn("kind", F.lit("pipeline")))
    return rolling_counts(kinds, ["project_id", "kind"], "d", spine, {
        "active_projects": (ACTIVE_WINDOW_DAYS, F.col("kind") == "any"),
        "active_pipeline_projects": (ACTIVE_WINDOW_DAYS, F.col("kind") == "pipeline")})


def approx_rolling_active_projects(unified: DataFrame, fingerprints: DataFrame, as_of: str) -> DataFrame:
    """Approximate 29-day rolling active projects from daily HyperLogLog
    sketches: one sketch per day, merged over each 29-row frame of the dense
    day spine. Sketches are a few kilobytes, so the window holds kilobytes per
    day however many projects there are."""
    busy, _ = rolling_qualifying_days(unified, fingerprints)
    spark = unified.sparkSession
    lo = F.date_sub(_as_of(as_of), 729 + ACTIVE_WINDOW_DAYS)
    spine = _spine(spark, lo, _as_of(as_of))
    daily = busy.groupBy(F.col("d").alias("date_day")).agg(F.hll_sketch_agg("project_id", 12).alias("sk"))
    dense = spine.join(daily, "date_day", "left")
    w = Window.orderBy("date_day").rowsBetween(-ACTIVE_WINDOW_DAYS, 0)
    merged = dense.withColumn("m", F.hll_union_agg("sk", True).over(w))
    out = merged.filter(F.col("date_day") >= F.date_sub(_as_of(as_of), 729)).select(
        "date_day", F.coalesce(F.hll_sketch_estimate("m"), F.lit(0)).cast("long").alias("active_projects_approx"))
    return out


def adoption_breadth(activity: DataFrame, as_of: str) -> DataFrame:
    """Average plugin categories per active project over 7, 14 and 28-day
    trailing windows (exact distinct counts)."""
    first = activity.agg(F.min("activity_date").alias("lo")).filter(F.col("lo") <= _as_of(as_of))
    spine = first.select(F.explode(F.sequence("lo", _as_of(as_of))).alias("date_day"))
    # Besides its rows per category, each project gets one without a category for its days of any category.
    kinds = activity.select("project_id", "activity_date", F.explode(F.array("category", F.lit(None))).alias("category"))
    whole = F.col("category").isNull()
    out = rolling_counts(kinds, ["project_id", "category"], "activity_date", spine, {
        f"_{name}_{n}": (n, wanted) for n in (7, 14, 28) for name, wanted in (("pairs", ~whole), ("proj", whole))})
    out = out.filter(F.col("_proj_28") > 0)
    return out.select(
        "date_day",
        *[F.try_divide(F.col(f"_pairs_{n}").cast("double"), F.col(f"_proj_{n}")).alias(f"breadth_{n}d")
          for n in (7, 14)],
        F.try_divide(F.col("_pairs_28").cast("double"), F.col("_proj_28")).alias("breadth_28d"),
        F.col("_proj_28").alias("projects_28d"))


def cohort_retention(unified: DataFrame, profile: DataFrame) -> DataFrame:
    """First-event month cohorts by activity month, with month-0 values."""
    p = profile.select("project_id", month_start("first_event_at").alias("cohort_month"),
                       (F.col("exec_events") > 1).alias("_multi"))
    per_proj = (unified.filter(F.col("project_id").isNotNull())
                .groupBy("project_id", month_start("event_ts").alias("activity_month"))
                .agg(F.sum("event_count").alias("_ev")))
    j = per_proj.join(p, "project_id")
    g = j.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("projects"), F.sum("_ev").cast("long").alias("events"),
        F.count_if("_multi").alias("projects_multi"),
        F.coalesce(F.sum(F.when(F.col("_multi"), F.col("_ev"))), F.lit(0)).cast("long").alias("events_multi"))
    w = Window.partitionBy("cohort_month")
    m0 = F.col("activity_month") == F.col("cohort_month")
    return g.select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "projects", "events", "projects_multi", "events_multi",
        *[F.coalesce(F.max(F.when(m0, F.col(c))).over(w), F.lit(0)).cast("long").alias(f"{c}_m0")
          for c in ("projects", "events", "projects_multi", "events_multi")])


def retention_matrix(cohorts: DataFrame) -> DataFrame:
    """Cohort x months-since ratios of projects and events to month zero."""
    return cohorts.select(
        "cohort_month", "months_since",
        F.try_divide(F.col("projects").cast("double"), F.nullif(F.col("projects_m0"), F.lit(0))).alias("projects_ratio"),
        F.try_divide(F.col("events").cast("double"), F.nullif(F.col("events_m0"), F.lit(0))).alias("events_ratio"))


def project_dimension(profile: DataFrame, runs: DataFrame, ip_dim: DataFrame, unified: DataFrame,
                      as_of: str) -> DataFrame:
    """Profile with activity dates and the ephemeral and churned flags as of a date."""
    act = runs.groupBy("project_id").agg(
        F.min("run_start").alias("first_active_date"), F.max("seen_end").alias("last_active_date"),
        F.bool_or(F.col("seen_end") == _as_of(as_of)).alias("is_active_as_of"))
    ips = (unified.filter(F.col("ip_hash").isNotNull()).select("project_id", "ip_hash").distinct()
           .join(ip_dim.select("ip_hash", "is_own"), "ip_hash", "left")
           .groupBy("project_id").agg(F.count(F.lit(1)).alias("_n_ip"), F.bool_and("is_own").alias("_own")))
    out = profile.join(act, "project_id", "left").join(ips, "project_id", "left")
    eph = (F.coalesce(F.col("project_id_source") == "random", F.lit(False)) | F.col("is_ci_only")
           | F.coalesce(F.col("lifespan_mins") <= 5, F.lit(False))
           | ((F.col("_n_ip") == 1) & F.coalesce(F.col("_own"), F.lit(False))))
    churned = F.col("last_event_at") < F.add_months(_as_of(as_of), -1).cast("timestamp_ntz")
    return out.select(
        "project_id", "first_event_at", "last_event_at", "lifespan_mins", "lifespan_hours",
        F.coalesce("events_total", F.lit(0)).alias("events_total"),
        F.coalesce("exec_events", F.lit(0)).alias("exec_events"),
        "first_active_date", "last_active_date",
        F.coalesce("is_active_as_of", F.lit(False)).alias("is_active_as_of"),
        eph.alias("is_ephemeral"), churned.alias("is_churned"), "project_id_source", "is_ci_only",
        "first_version")


FUNNEL_STEPS = 22


def compounding_funnel(dim: DataFrame, unified: DataFrame, plugin_execs: DataFrame, opt_outs: DataFrame,
                       runs: DataFrame) -> DataFrame:
    """Per weekly cohort, projects passing the first k of 22 ordered
    predicates. Each project's depth (leading predicates that hold, NULL
    failing) is computed once; then one aggregate per cohort counts
    ``depth >= k`` for every k."""
    conn = (plugin_execs.filter(F.col("plugin_type").isin("extractors", "loaders")
                                & ~F.coalesce(_connector_name().isin(*TUTORIAL_PLUGINS), F.lit(False)))
            .select("execution_id").distinct().withColumn("_nt", F.lit(True)))
    u = (unified.filter(F.col("project_id").isNotNull()).join(conn, "execution_id", "left")
         .withColumn("_d", F.col("event_ts").cast("date")))
    ok = F.col("exit_code") == 0
    nt = F.coalesce(F.col("_nt"), F.lit(False))
    kinds = {"add": F.col("verb").isin("add", "install"), "exec": F.col("is_exec_event"),
             "pipe": F.col("verb").isin("elt", "run")}
    aggs = []
    for k, cond in kinds.items():
        aggs += [F.bool_or(cond).alias(f"a_{k}"), F.bool_or(cond & ok).alias(f"s_{k}"),
                 F.bool_or(cond & nt).alias(f"na_{k}"), F.bool_or(cond & ok & nt).alias(f"ns_{k}")]
    # One row per project and day before its stretches of activity are looked up, so a busy project stays small.
    daily = u.groupBy("project_id", "_d").agg(*aggs).join(runs_per_project(runs), "project_id", "left")
    per = daily.groupBy("project_id").agg(
        *[F.bool_or(c).alias(c) for c in daily.columns if c[:2] in ("a_", "s_") or c[:3] in ("na_", "ns_")],
        F.bool_or(on_active_day("_d")).alias("exec_on_active_day"))
    d = (dim.join(per, "project_id", "left")
         .join(opt_outs.select("project_id", F.lit(True).alias("_opted")), "project_id", "left")
         .withColumn("cohort_week", week_start("first_event_at")))
    preds = [
        F.col("project_id_source") != "random",
        ~F.col("is_ci_only"),
        F.col("first_version").isNotNull() | (F.col("cohort_week") < F.lit("2022-06-01").cast("date")),
        F.col("_opted").isNull(),
        F.col("lifespan_mins") > 5,
        ~F.col("is_ephemeral"),
        F.col("a_add"), F.col("s_add"), F.col("a_exec"), F.col("s_exec"), F.col("a_pipe"), F.col("s_pipe"),
        F.col("na_add"), F.col("ns_add"), F.col("na_exec"), F.col("ns_exec"), F.col("na_pipe"), F.col("ns_pipe"),
        F.col("lifespan_hours") >= 24, F.col("lifespan_hours") >= 168,
        F.col("exec_on_active_day"), F.col("is_active_as_of"),
    ]
    # depth = number of leading predicates that hold (a NULL predicate fails)
    held = F.array(*[F.coalesce(p, F.lit(False)) for p in preds])
    depth = F.coalesce(F.nullif(F.array_position(held, F.lit(False)), F.lit(0)) - 1, F.lit(len(preds)))
    d = d.withColumn("depth", depth.cast("int"))
    g = d.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("base"),
        *[F.count_if(F.col("depth") >= k).alias(f"v{k}") for k in range(1, FUNNEL_STEPS + 1)])
    steps = F.array(*[F.struct(F.lit(k).alias("step_index"), F.col(f"v{k}").alias("value"),
                               (F.col("base") if k == 1 else F.col(f"v{k - 1}")).alias("parent_value"))
                      for k in range(1, FUNNEL_STEPS + 1)])
    return g.select("cohort_week", F.inline(steps), "base", F.col("v6").alias("alt_base")).select(
        "cohort_week", F.col("step_index").cast("int"), F.col("value").cast("long"),
        F.col("parent_value").cast("long"), F.col("base").cast("long"), F.col("alt_base").cast("long"))


# Runtime bands in whole minutes (exclusive upper bounds) and pipeline-run segments.
RUNTIME_BAND_BOUNDS = (1000, 10000, 30000, 150000)


def monthly_segments(growth: DataFrame, unified: DataFrame, runs: DataFrame, as_of: str) -> DataFrame:
    """Monthly segment by elt/run volume and runtime band, for projects
    active at month end (or on ``as_of`` in the unfinished month)."""
    current = F.trunc(_as_of(as_of), "month")
    end_active = growth.filter("active_at_end").select("project_id", "month_start")
    today = runs.filter(F.col("seen_end") == _as_of(as_of)).select("project_id", current.alias("month_start"))
    keys = end_active.unionByName(today).distinct()
    volume = (unified.filter(F.col("verb").isin("elt", "run") & F.col("project_id").isNotNull())
              .groupBy("project_id", month_start("event_ts").alias("month_start"))
              .agg(F.sum("event_count").alias("runs"),
                   F.sum(ceil_minutes("runtime_ms")).alias("runtime_mins"),
                   F.sum(F.when(F.col("tool_version").isNotNull(), F.col("event_count"))).alias("_with_v")))
    j = keys.join(volume, ["project_id", "month_start"], "left")
    r = F.coalesce(F.col("runs"), F.lit(0))
    mins = F.coalesce(F.col("runtime_mins"), F.lit(0))
    band = F.when(mins < RUNTIME_BAND_BOUNDS[0], 0)
    for i, b in enumerate(RUNTIME_BAND_BOUNDS[1:], start=1):
        band = band.when(mins < b, i)
    band = band.otherwise(len(RUNTIME_BAND_BOUNDS))
    enough = F.coalesce(F.col("_with_v"), F.lit(0)) >= F.lit(0.9) * r
    return j.select(
        "project_id", "month_start", r.cast("long").alias("runs"),
        F.when(r < 50, "GUPPY").when(r <= 2000, "MARLIN").otherwise("WHALE").alias("segment"),
        mins.cast("long").alias("runtime_mins"),
        F.when(enough & (r > 0), band).cast("int").alias("runtime_band_index"))


def execution_fact(unified: DataFrame, runs: DataFrame, segments: DataFrame, orgs: DataFrame,
                   ip_dim: DataFrame, as_of: str) -> DataFrame:
    """Executions with activity, segment, organisation and address attributes.
    Executions without an address count as not remote.

    Everything about a project (its active stretches, its segment in each month, its organisation) is put into one row
    first, so the executions are joined with projects once and with addresses once."""
    from cairn.operators.relational import spread_missing
    end_of_day = F.date_add(_as_of(as_of), 1).cast("timestamp_ntz")
    u = unified.filter(F.col("event_ts") < end_of_day).withColumns({
        "event_date": F.col("event_ts").cast("date"), "month_start": month_start("event_ts"),
        "_ip": spread_missing("ip_hash", "execution_id")})
    months = segments.groupBy("project_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month_start", "segment"))).alias("_segments"))
    projects = (runs_per_project(runs).join(months, "project_id", "full")
                .join(orgs.select("project_id", "org_name", "org_domain"), "project_id", "full"))
    ip = ip_dim.select(F.col("ip_hash").alias("_ip"), "cloud_providers", "is_remote")
    out = u.join(projects, "project_id", "left").join(ip, "_ip", "left")
    return out.select(
        "execution_id", "project_id", "event_ts", "event_date", "month_start", "verb", "event_count", "exit_code",
        on_active_day("event_date").alias("is_active_day"),
        F.coalesce(F.try_element_at("_segments", F.col("month_start")), F.lit("NO_PIPELINES")).alias("segment"),
        F.coalesce(F.try_element_at("_segments", F.add_months("month_start", -1)), F.lit("NO_PIPELINES"))
        .alias("prev_segment"),
        "org_name", "org_domain", "cloud_providers",
        F.when(F.col("ip_hash").isNull(), F.lit(False)).otherwise(F.col("is_remote")).alias("is_remote"))


def project_usage_summary(unified: DataFrame, as_of: str) -> DataFrame:
    """Per project event totals by plugin family and feature, churn and
    tracking-disabled flags."""
    ev = F.col("event_count")

    def s(cond):
        return F.coalesce(F.sum(F.when(cond, ev)), F.lit(0)).cast("long")
    g = unified.filter(F.col("project_id").isNotNull()).groupBy("project_id").agg(
        F.min("event_ts").alias("first_event_at"), F.max("event_ts").alias("last_event_at"),
        F.sum(ev).cast("long").alias("events_total"),
        s(F.col("is_plugin_singer")).alias("events_singer"), s(F.col("is_plugin_dbt")).alias("events_dbt"),
        s(F.col("is_os_feature_environments")).alias("events_environments"),
        s(F.col("is_os_feature_run")).alias("events_run"), s(F.col("verb") == "test").alias("events_test"),
        F.bool_and(F.coalesce(F.col("verb") == "init", F.lit(False))).alias("is_tracking_disabled"))
    churned = F.col("last_event_at") < F.add_months(_as_of(as_of), -1).cast("timestamp_ntz")
    return g.select("project_id", "first_event_at", "last_event_at", "events_total", "events_singer", "events_dbt",
                    "events_environments", "events_run", "events_test", churned.alias("is_churned"),
                    "is_tracking_disabled")


USAGE_MEASURES = {"singer": "is_plugin_singer", "dbt": "is_plugin_dbt", "environments": "is_os_feature_environments",
                  "run": "is_os_feature_run", "test": None}


def monthly_usage_share(unified: DataFrame) -> DataFrame:
    """Monthly share of active projects using each plugin family or feature."""
    u = unified.filter(F.col("project_id").isNotNull()).withColumn("month_start", month_start("event_ts"))
    flags = {m: (F.col(c) if c else F.col("verb") == "test") for m, c in USAGE_MEASURES.items()}
    per = u.groupBy("month_start", "project_id").agg(
        *[F.bool_or(F.coalesce(f, F.lit(False))).alias(f"u_{m}") for m, f in flags.items()],
        *[F.sum(F.when(f, F.col("event_count"))).alias(f"e_{m}") for m, f in flags.items()])
    g = per.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("projects_month"),
        *[F.count_if(f"u_{m}").alias(f"p_{m}") for m in flags],
        *[F.coalesce(F.sum(f"e_{m}"), F.lit(0)).alias(f"x_{m}") for m in flags])
    arr = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"p_{m}").alias("projects"),
                             F.col(f"x_{m}").alias("events")) for m in flags])
    out = g.select("month_start", "projects_month", F.inline(arr))
    return out.select("month_start", "measure", F.col("projects").cast("long"),
                      F.col("projects_month").cast("long"),
                      F.try_divide(F.col("projects").cast("double"), F.col("projects_month")).alias("share"),
                      F.col("events").cast("long"))


def approx_monthly_projects_by_verb(unified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct projects (HyperLogLog++) and exact executions per
    month and verb."""
    return (unified.groupBy(month_start("event_ts").alias("month_start"), "verb")
            .agg(F.approx_count_distinct("project_id", rsd).cast("long").alias("projects_approx"),
                 F.sum("event_count").cast("long").alias("executions")))


def acquisition_kpis(summary: DataFrame, as_of: str) -> DataFrame:
    """Headline counts as of a date (exactly one row)."""
    a = _as_of(as_of)
    s = summary.filter(F.col("first_event_at") < F.date_add(a, 1).cast("timestamp_ntz"))
    recent = F.col("first_event_at") > F.date_sub(a, 28).cast("timestamp_ntz")
    age = F.date_diff(a, F.col("first_event_at").cast("date"))
    prior = (age >= 29) & (age <= 56)
    ch, td = F.col("is_churned"), F.col("is_tracking_disabled")
    return s.agg(
        F.count_if(~ch & recent).alias("new_active"), F.count_if(~ch & ~recent).alias("existing_active"),
        F.count_if(prior).alias("acquired_prior"), F.count_if(prior & ~ch).alias("retained"),
        F.count_if(prior & ch & ~td).alias("churned"), F.count_if(prior & ch & td).alias("tracking_disabled"),
    ).select(a.alias("as_of"), "*")


def top_projects(summary: DataFrame, k: int = 10_000) -> DataFrame:
    """Top ``k`` active and top ``k`` churned projects by event volume. Each
    task keeps its first k projects of a list, so only those are ranked."""
    s = summary.withColumn("list_name", F.when(F.col("is_churned"), "churned").otherwise("active"))
    order = [F.col("events_total").desc(), F.col("project_id").asc()]
    active, churned = (s.filter(F.col("list_name") == name).orderBy(*order).limit(k) for name in ("active", "churned"))
    w = Window.partitionBy("list_name").orderBy(*order)
    return (active.unionByName(churned).withColumn("rank", F.row_number().over(w))
            .select("list_name", F.col("rank").cast("int"), "project_id", "events_total", "last_event_at"))


TOOL_COMMANDS = ("add", "config", "discover", "elt", "environment", "init", "install", "invoke", "lock", "remove", "run",
                 "job", "schedule", "select", "state", "test", "ui", "user", "upgrade", "version")


def project_command_counts(unified: DataFrame) -> DataFrame:
    """How often each project ran each command of the tool, in all and with exit code 0."""
    def total(condition, name: str):
        return F.coalesce(F.sum(F.when(condition, F.col("event_count"))), F.lit(0)).cast("long").alias(name)

    counts = []
    for command in TOOL_COMMANDS:
        ran = F.col("verb") == command
        counts += [total(ran, f"{command}_count_all"), total(ran & (F.col("exit_code") == 0), f"{command}_count_success")]
    return unified.groupBy("project_id").agg(*counts)
