"""Usage metering of cloud runs: schedule frequency, credits and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.columns import ceil_minutes
from cairn.operators.grouping import latest_per_key
from cairn.operators.relational import join_null_safe

SCHEDULE_KEY = ["tenant_resource_key", "cloud_project_id", "deployment_name", "schedule_name"]


def schedule_frequency(runs: DataFrame, schedules: DataFrame, as_of: str) -> DataFrame:
    """Distinct runs per schedule and day on a dense day spine (first run day,
    or ``as_of`` without runs, through ``as_of``) with a rounded 3-day average.

    The spine is generated per schedule with ``sequence``; the moving sum is a
    window per schedule over one row per day."""
    end = F.lit(as_of).cast("date")
    daily = (runs.select(*SCHEDULE_KEY, F.col("started_at").cast("date").alias("date_day"), "execution_id")
             .groupBy(*SCHEDULE_KEY, "date_day").agg(F.count_distinct("execution_id").alias("runs")))
    keys = (runs.select(*SCHEDULE_KEY, F.col("started_at").cast("date").alias("d"))
            .unionByName(schedules.select(*SCHEDULE_KEY, F.lit(None).cast("date").alias("d")))
            .groupBy(*SCHEDULE_KEY).agg(F.min("d").alias("first_day")))
    start = F.coalesce("first_day", end)
    spine = keys.filter(start <= end).select(*SCHEDULE_KEY, F.explode(F.sequence(start, end)).alias("date_day"))
    dense = join_null_safe(spine, daily, [*SCHEDULE_KEY, "date_day"], "left").fillna(0, subset=["runs"])
    w = Window.partitionBy(*SCHEDULE_KEY).orderBy("date_day").rowsBetween(-2, 0)
    total = F.sum("runs").over(w)
    return dense.select(*SCHEDULE_KEY, "date_day", F.col("runs").cast("long"),
                        F.when(total > 0, F.round(total / F.lit(3.0))).cast("long").alias("avg_3d"))


def meter_executions(runs: DataFrame, frequency: DataFrame, deployments: DataFrame,
                     events: DataFrame) -> DataFrame:
    """Credits of each billable cloud run from its minutes and its
    schedule's recent frequency. Runs from the last telemetry day on, and
    runs of cloud projects whose deployments are all deleted, are skipped."""
    last_day = events.agg(F.max(F.col("derived_ts").cast("date"))).scalar()
    latest = latest_per_key(deployments, ["resource_key", "deployment_name"], [F.col("_sdc_batched_at").desc()])
    gone = (latest.groupBy("resource_key").agg(F.bool_and(F.col("_sdc_deleted_at").isNotNull()).alias("_gone"))
            .filter("_gone").select(F.split_part("resource_key", F.lit("::"), F.lit(1)).alias("tenant_resource_key"),
                                    F.split_part("resource_key", F.lit("::"), F.lit(2)).alias("cloud_project_id")))
    r = (runs.filter(F.col("finished_at").isNotNull() & (F.col("started_at").cast("date") < last_day))
         .join(gone, ["tenant_resource_key", "cloud_project_id"], "left_anti")
         .withColumn("date_day", F.col("started_at").cast("date")))
    f = frequency.select(*SCHEDULE_KEY, "date_day", "avg_3d")
    r = join_null_safe(r, f, [*SCHEDULE_KEY, "date_day"], "left")
    m = ceil_minutes("runtime_ms")
    dec = "decimal(12,1)"
    heavy = F.lit(0.5).cast(dec) + F.lit(0.1).cast(dec) * F.greatest(m - 5, F.lit(0))
    light = F.lit(1.0).cast(dec) + F.lit(0.1).cast(dec) * F.greatest(m - 10, F.lit(0))
    credits = F.round(F.when(F.col("avg_3d") > 24, heavy).otherwise(light), 1).cast(dec)
    return r.select("execution_id", "tenant_resource_key", "cloud_project_id", "schedule_name", "started_at",
                    "finished_at", m.alias("billable_mins"), "avg_3d", credits.alias("credits"), "exit_code")


def account_balances(tenants: DataFrame, metered: DataFrame, schedules: DataFrame, runs: DataFrame) -> DataFrame:
    """Per organisation: non-trial credits, credits used, balance, counts."""
    rec = latest_per_key(tenants, ["tenant_resource_key"], [F.col("_sdc_batched_at").desc()])
    trial = F.coalesce(F.lower(F.col("notes")).contains("trial"), F.lit(False))
    rec = rec.select("tenant_resource_key", "org_name", "display_name",
                     F.when(trial | F.col("credits_allocated").isNull(), F.lit(0).cast("decimal(12,2)"))
                     .otherwise(F.col("credits_allocated")).cast("decimal(12,2)").alias("credits_allocated"),
                     F.lit(True).alias("_has_record"))
    used = metered.groupBy("tenant_resource_key").agg(F.sum("credits").cast("decimal(12,1)").alias("credits_used"))
    latest_run = latest_per_key(runs.filter(F.col("started_at").isNotNull()), SCHEDULE_KEY,
                                [F.col("started_at").desc(), F.col("execution_id").desc()])
    sch = join_null_safe(schedules, latest_run.select(*SCHEDULE_KEY, F.col("exit_code").alias("_last_exit")),
                         SCHEDULE_KEY, "left")
    counts = sch.groupBy("tenant_resource_key").agg(
        F.count_distinct("cloud_project_id").alias("project_count"),
        F.count_distinct("schedule_key").alias("schedule_count"),
        F.count_distinct(F.when(F.coalesce(F.col("is_enabled"), F.lit(False)) & (F.col("_last_exit") == 0),
                                F.col("schedule_key"))).alias("healthy_schedules"))
    out = rec.join(used, "tenant_resource_key", "full").join(counts, "tenant_resource_key", "left")
    out = out.filter(F.col("_has_record").isNotNull() | F.col("credits_used").isNotNull())
    alloc = F.coalesce("credits_allocated", F.lit(0).cast("decimal(12,2)"))
    use = F.coalesce("credits_used", F.lit(0).cast("decimal(12,1)")).cast("decimal(12,1)")
    return out.select(
        "tenant_resource_key",
        F.when(F.col("_has_record").isNull(), F.lit("DELETED_ORG")).otherwise(F.col("org_name")).alias("org_name"),
        "display_name", alloc.cast("decimal(12,2)").alias("credits_allocated"), use.alias("credits_used"),
        (alloc - use).cast("decimal(13,2)").alias("balance"),
        F.coalesce("project_count", F.lit(0)).cast("long").alias("project_count"),
        F.coalesce("schedule_count", F.lit(0)).cast("long").alias("schedule_count"),
        F.coalesce("healthy_schedules", F.lit(0)).cast("long").alias("healthy_schedules"))
