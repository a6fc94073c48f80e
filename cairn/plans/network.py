"""Network, organisation and request attribution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.columns import cidr_bounds, ipv4_to_long, sorted_join
from cairn.operators.relational import range_join, spread_missing
from cairn.plans.catalog import type2_history

RANGE_COLUMNS = ["provider", "ip_prefix", "valid_from", "valid_to", "record_id", "region", "service",
                 "start_ip", "end_ip"]


def _python_literal_to_json(c):
    """Python-style dict text (single quotes, bare None/True/False) to JSON text."""
    s = F.regexp_replace(c, r"'", '"')
    s = F.regexp_replace(s, r"\bNone\b", "null")
    s = F.regexp_replace(s, r"\bTrue\b", "true")
    return F.regexp_replace(s, r"\bFalse\b", "false")


def feed_prefixes(feed: DataFrame) -> DataFrame:
    """One row per (provider, load date, prefix) from the address feeds. For
    the nested feed every listed prefix becomes a row, and per prefix the
    longest record id wins (ties to the smallest)."""
    flat = feed.filter(F.col("provider") != "azure").select(
        "provider", F.col("loaded_at").cast("date").alias("load_date"),
        F.coalesce("ip_prefix", "ipv6_prefix").alias("ip_prefix"), "record_id", "region", "service")
    props = F.from_json(_python_literal_to_json(F.col("properties")), "struct<addressPrefixes: array<string>>")
    nested = feed.filter(F.col("provider") == "azure").select(
        "provider", F.col("loaded_at").cast("date").alias("load_date"),
        F.explode(props["addressPrefixes"]).alias("ip_prefix"), "record_id", "region", "service")
    rows = flat.unionByName(nested).filter(F.col("ip_prefix").isNotNull() & (F.col("ip_prefix") != ""))
    w = Window.partitionBy("provider", "load_date", "ip_prefix").orderBy(
        F.length("record_id").desc(), F.col("record_id").asc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def cloud_ip_ranges(feed: DataFrame) -> DataFrame:
    """Version history of provider address ranges as integer bounds: a version
    opens at the first load holding the prefix with its region and service and
    closes at the provider's next load lacking or changing it."""
    rows = feed_prefixes(feed)
    hist = type2_history(rows, ["ip_prefix"], "load_date", ["region", "service"], scope=["provider"])
    start, end = cidr_bounds(F.col("ip_prefix"))
    v4 = ~F.col("ip_prefix").contains(":")
    return hist.select("provider", "ip_prefix", F.col("valid_from"), F.col("valid_to"), "record_id", "region",
                       "service", F.when(v4, start).alias("start_ip"), F.when(v4, end).alias("end_ip"))


def current_ranges(history: DataFrame) -> DataFrame:
    return history.filter(F.col("valid_to").isNull())


def _os_hint(release):
    r = F.lower(release)
    return (F.when(r.contains("amzn") | r.contains("aws"), "aws")
            .when(r.contains("gcp"), "gcp").when(r.contains("azure"), "azure"))


def ip_dimension(events: DataFrame, wide_full: DataFrame, ranges: DataFrame) -> DataFrame:
    """Cloud attribution per event address hash, plus an ``UNKNOWN`` member.

    Addresses are distinct before the range join; the ranges are a bounded
    feed, joined on /16 buckets so the join is an equi-join."""
    ips = (events.filter(F.col("user_ipaddress").isNotNull())
           .select("user_ipaddress", "ip_hash").distinct())
    r = ranges.filter(F.col("start_ip").isNotNull()).select("provider", "start_ip", "end_ip").distinct()
    points = ips.withColumn("_ip", ipv4_to_long("user_ipaddress")).filter(F.col("_ip").isNotNull())
    hits = range_join(points, "_ip", r, "start_ip", "end_ip")
    per_ip = hits.groupBy("ip_hash").agg(
        F.array_sort(F.collect_set(F.when(F.col("provider") != "own", F.col("provider")))).alias("_prov"),
        F.bool_or(F.col("provider") == "own").alias("is_own"))
    hints = (wide_full.filter(F.col("ip_hash").isNotNull() & F.col("system_release").isNotNull())
             .select("ip_hash", _os_hint(F.col("system_release")).alias("h")).filter(F.col("h").isNotNull())
             .groupBy("ip_hash").agg(F.array_join(F.array_sort(F.collect_set("h")), ",").alias("os_hint")))
    dim = (ips.select("ip_hash").distinct().join(per_ip, "ip_hash", "left").join(hints, "ip_hash", "left"))
    dim = dim.select(
        "ip_hash",
        F.when(F.size("_prov") > 0, F.array_join("_prov", ",")).alias("cloud_providers"),
        "os_hint", F.coalesce("is_own", F.lit(False)).alias("is_own"))
    dim = dim.withColumn("is_remote", F.col("is_own") | F.col("cloud_providers").isNotNull()
                         | F.col("os_hint").isNotNull())
    unknown = events.sparkSession.range(1).select(
        F.lit("UNKNOWN").alias("ip_hash"), F.lit(None).cast("string").alias("cloud_providers"),
        F.lit(None).cast("string").alias("os_hint"), F.lit(False).alias("is_own"), F.lit(False).alias("is_remote"))
    return dim.unionByName(unknown)


def execution_origins(executions: DataFrame, events: DataFrame, history: DataFrame) -> DataFrame:
    """Cloud provider, region and service that held each execution's address when it started.

    The history of address ranges is looked up once per distinct address, and what was found (a few versions of a few
    ranges) is kept together. Executions then join on equal addresses and pick the versions in force at their time."""
    addresses = (events.select("ip_hash", ipv4_to_long("user_ipaddress").alias("_ip"))
                 .filter(F.col("_ip").isNotNull()).distinct())
    midnight = [F.col(c).cast("timestamp_ntz").alias(c) for c in ("valid_from", "valid_to")]
    ranges = history.filter(F.col("start_ip").isNotNull()).select(
        "start_ip", "end_ip", F.struct("provider", "region", "service", *midnight).alias("version"))
    held = range_join(addresses, "_ip", ranges, "start_ip", "end_ip").groupBy("ip_hash").agg(
        F.collect_set("version").alias("_versions"))
    found = (executions.select("execution_id", "started_at", "ip_hash", spread_missing("ip_hash", "execution_id").alias("_key"))
             .join(held.withColumnRenamed("ip_hash", "_key"), "_key", "left"))
    at = F.col("started_at")
    in_force = F.filter("_versions", lambda v: (v["valid_from"] <= at) & (v["valid_to"].isNull() | (at <= v["valid_to"])))
    found = found.withColumns({"_own": F.filter(in_force, lambda v: v["provider"] == "own"),
                               "_cloud": F.filter(in_force, lambda v: v["provider"] != "own")})

    def values(field: str) -> Column:
        return sorted_join(F.filter(F.transform("_cloud", lambda v: v[field]), lambda x: x.isNotNull() & (x != "")), ",")
    is_own = F.coalesce(F.size("_own") > 0, F.lit(False))
    return found.select(
        "execution_id", "started_at", "ip_hash", values("provider").alias("cloud_providers"),
        values("region").alias("cloud_regions"), values("service").alias("cloud_services"), is_own.alias("is_own"),
        (is_own | values("provider").isNotNull()).alias("is_remote"))


def project_organizations(wide_full: DataFrame, unified: DataFrame,
                          domain_overrides: Mapping[str, str] | None = None,
                          manual: DataFrame | None = None) -> DataFrame:
    """Map projects to one organisation when all their company-bearing
    addresses agree on a single name and domain; manual rows win."""
    ident = wide_full.filter(F.col("ip_hash").isNotNull() & F.col("company_name").isNotNull()
                             & F.col("company_domain").isNotNull())
    # The newest event of each address, ties to the smallest id; found in each task first, however busy an address is.
    age = F.coalesce(F.timestamp_diff("MICROSECOND", "event_ts", F.lit("2200-01-01").cast("timestamp_ntz")),
                     F.lit(2**63 - 1))
    newest = F.min_by(F.struct("company_name", "company_domain"), F.struct(age, "event_id"))
    per_ip = ident.groupBy("ip_hash").agg(newest.alias("c")).select("ip_hash", "c.*")
    proj_ips = unified.filter(F.col("project_id").isNotNull() & F.col("ip_hash").isNotNull()).select(
        "project_id", "ip_hash").distinct()
    j = proj_ips.join(per_ip, "ip_hash")
    agg = j.groupBy("project_id").agg(F.count_distinct("company_name").alias("_n"),
                                      F.count_distinct("company_domain").alias("_d"),
                                      F.max("company_name").alias("org_name"),
                                      F.max("company_domain").alias("org_domain"))
    derived = agg.filter((F.col("_n") == 1) & (F.col("_d") == 1)).select(
        "project_id", "org_name", "org_domain", F.lit("ip").alias("source"))
    if domain_overrides:
        m = F.create_map(*[x for k, v in domain_overrides.items() for x in (F.lit(k), F.lit(v))])
        derived = derived.withColumn("org_domain", F.coalesce(F.element_at(m, F.col("org_domain")),
                                                              F.col("org_domain")))
    if manual is not None:
        man = manual.select("project_id", "org_name", "org_domain", F.lit("manual").alias("source"))
        derived = derived.join(man.select("project_id"), "project_id", "left_anti").unionByName(man)
    return derived


# Gateway log lines: "(<36-character request id>) text", or JSON with requestId.
_TEXT_ID = r"^\(([0-9a-fA-F-]{36})\)\s*(.*)$"

# What text lines say about a request.
_LOG_FIELDS = {
    "status": r"[Ss]tatus:\s*(\d{3})",
    "latency_ms": r"[Ll]atency:\s*(\d+)",
    "path": r"Resource Path:\s*(\S+)",
    "tool_version": r"User-Agent=Ferry/([^,}\s]+)",
    "command": r"X-Ferry-Command=([^,}]+)",
    "project_id": r"X-Project-ID=([^,}\s]+)",
}


def api_requests(logs: DataFrame) -> DataFrame:
    """One row per gateway request from its log lines (``created_at``, ``message``).

    A request that was tried again keeps the last status and latency. Lines without a request id are skipped, and what
    no line tells is NULL. ``ip_hash`` is the MD5 of the client address."""
    msg = F.col("message")
    text = F.regexp_extract(msg, _TEXT_ID, 2)
    rid = F.coalesce(F.nullif(F.regexp_extract(msg, _TEXT_ID, 1), F.lit("")),
                     F.when(msg.startswith("{"), F.get_json_object(msg, "$.requestId")))
    lines = logs.select(
        rid.alias("request_id"), "created_at", F.md5(F.get_json_object(msg, "$.ip")).alias("ip_hash"),
        *[F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).alias(name) for name, pattern in _LOG_FIELDS.items()])

    def last(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct("created_at", name))).alias(name)

    requests = (lines.filter(F.col("request_id").isNotNull()).groupBy("request_id")
                .agg(F.min("created_at").alias("requested_at"), *map(last, _LOG_FIELDS), last("ip_hash")))
    return requests.withColumns({
        "status": F.col("status").cast("int"), "latency_ms": F.col("latency_ms").try_cast("long"),
        "api_version": F.nullif(F.regexp_extract("path", r"/v(\d+)/", 1), F.lit(""))})
