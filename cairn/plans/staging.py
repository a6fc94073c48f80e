"""Staging: raw landed records to clean, typed, de-duplicated tables.

Each landing keeps every load of a record as a new row, so staging keeps the
newest version per natural key (``row_number() = 1`` per key, which Spark
plans as a per-key group limit). All jobs here are one shuffle on the natural
key at most; the rest is row-wise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.columns import (epoch_seconds_to_ts, iglu_part, is_valid_json, md5_key,
                                     millis_between, nullif_any, nullif_empty, to_ts, trim_whitespace)
from cairn.operators.grouping import latest_per_key

DEFAULT_APP_ID = "ferry"

STAGED_EVENT_COLUMNS = [
    "event_id", "app_id", "event", "event_name", "event_vendor", "event_version", "derived_ts",
    "collector_ts", "uploaded_at", "ip_hash", "se_category", "se_action", "se_label", "contexts",
    "unstruct_event", "is_replayed",
]


# ------------------------------------------------------------ quarantine

def raw_event_rejected(raw: DataFrame = None):
    """Rejection rule of landed tracker rows: non-empty ``contexts`` or
    ``unstruct_event`` that is not JSON, or a missing or unparseable
    ``derived_tstamp``."""
    from cairn.functions.columns import bad_json
    ts = to_ts(nullif_empty("derived_tstamp"))
    return bad_json("contexts") | bad_json("unstruct_event") | ts.isNull()


def with_ingest_status(raw: DataFrame) -> DataFrame:
    """Every landed row with ``ingest_status`` 'ok' or 'rejected'."""
    return raw.withColumn("ingest_status", F.when(raw_event_rejected(), "rejected").otherwise("ok"))


def quarantine_invalid(raw: DataFrame, bad: DataFrame) -> DataFrame:
    """Rows that fail validation, with the first failing reason; repeats kept.

    Tracker rows: ``invalid_timestamp`` (missing or unparseable;
    any readable time is valid, however old), ``invalid_contexts``, ``invalid_payload``. Dead letters that
    are not JSON: ``invalid_dead_letter``."""
    from cairn.functions.columns import bad_json
    ts = to_ts(nullif_empty("derived_tstamp"))
    reason = (F.when(ts.isNull(), "invalid_timestamp")
              .when(bad_json("contexts"), "invalid_contexts")
              .when(bad_json("unstruct_event"), "invalid_payload"))
    events = raw.select(F.lit("raw_events").alias("source_table"), "event_id", "uploaded_at",
                        reason.alias("reason")).filter(F.col("reason").isNotNull())
    letters = bad.filter(~F.coalesce(is_valid_json("jsontext"), F.lit(False))).select(
        F.lit("bad_events").alias("source_table"), F.lit(None).cast("string").alias("event_id"),
        "uploaded_at", F.lit("invalid_dead_letter").alias("reason"))
    return events.unionByName(letters)


# --------------------------------------------------------------- dead letters

_DEAD_LETTER_SCHEMA = (
    "id string, detail struct<data: struct<"
    "failure: struct<messages: array<struct<schemaKey: string, error: struct<error: string, "
    "dataReports: array<struct<message: string>>>>>>, "
    "payload: struct<enriched: struct<app_id: string, event: string, event_id: string, "
    "collector_tstamp: string, user_ipaddress: string, contexts: string, unstruct_event: string, "
    "se_category: string, se_action: string, se_label: string>>>>"
)


def replay_dead_letters(bad: DataFrame) -> DataFrame:
    """Rebuild event rows from dead-letter documents.

    One row per document id among valid JSON documents (a repeated document
    keeps its earliest load). Vendor, name, format and version come from the
    payload's inner schema URI, or from the failure's schema key when the
    document has no payload. ``event`` and the ``se_*`` fields of the payload
    are carried for staging."""
    doc = F.from_json(F.col("jsontext"), _DEAD_LETTER_SCHEMA)
    parsed = (bad.filter(F.try_parse_json("jsontext").isNotNull())
              .select(doc.alias("d"), "uploaded_at"))
    msg = F.get(F.col("d.detail.data.failure.messages"), 0)
    enr = F.col("d.detail.data.payload.enriched")
    inner_uri = F.get_json_object(enr["unstruct_event"], "$.data.schema")
    schema_key = msg["schemaKey"]
    uri = F.when(enr.isNull(), schema_key).otherwise(inner_uri)
    rows = parsed.select(
        F.col("d.id").alias("failure_id"),
        enr["event_id"].alias("event_id"),
        schema_key.alias("schema_key"),
        F.get(msg["error"]["dataReports"], 0)["message"].alias("error_message"),
        to_ts(enr["collector_tstamp"]).alias("collector_ts"),
        enr["app_id"].alias("app_id"),
        enr["user_ipaddress"].alias("user_ipaddress"),
        iglu_part(uri, "vendor").alias("event_vendor"),
        iglu_part(uri, "name").alias("event_name"),
        iglu_part(uri, "format").alias("event_format"),
        iglu_part(uri, "version").alias("event_version"),
        enr["contexts"].alias("contexts"),
        enr["unstruct_event"].alias("unstruct_event"),
        "uploaded_at",
        enr["event"].alias("event"),
        enr["se_category"].alias("se_category"),
        enr["se_action"].alias("se_action"),
        enr["se_label"].alias("se_label"),
    ).filter(F.col("failure_id").isNotNull())
    return latest_per_key(rows, ["failure_id"], [F.col("uploaded_at").asc(), F.col("event_id").asc_nulls_last()])


REPLAY_COLUMNS = ["failure_id", "event_id", "schema_key", "error_message", "collector_ts", "app_id",
                  "user_ipaddress", "event_vendor", "event_name", "event_format", "event_version",
                  "contexts", "unstruct_event", "uploaded_at"]


# --------------------------------------------------------------- tracker events

def _landed_events(raw: DataFrame, wanted: Column) -> DataFrame:
    return raw.filter(wanted).select(
        "event_id",
        F.coalesce(nullif_empty("app_id"), F.lit(DEFAULT_APP_ID)).alias("app_id"),
        "event", "event_name", "event_vendor", "event_version",
        to_ts(nullif_empty("derived_tstamp")).alias("derived_ts"),
        to_ts(nullif_empty("collector_tstamp")).alias("collector_ts"),
        "uploaded_at",
        F.md5("user_ipaddress").alias("ip_hash"),
        nullif_empty("se_category").alias("se_category"),
        nullif_empty("se_action").alias("se_action"),
        nullif_empty("se_label").alias("se_label"),
        "contexts", "unstruct_event",
        F.lit(False).alias("is_replayed"), "user_ipaddress",
    )


def _replayed_events(replayed: DataFrame) -> DataFrame:
    return replayed.filter(F.col("event_id").isNotNull()).select(
        "event_id",
        F.coalesce(nullif_empty("app_id"), F.lit(DEFAULT_APP_ID)).alias("app_id"),
        "event", "event_name", "event_vendor", "event_version",
        F.col("collector_ts").alias("derived_ts"),
        "collector_ts", "uploaded_at",
        F.md5("user_ipaddress").alias("ip_hash"),
        nullif_empty("se_category").alias("se_category"),
        nullif_empty("se_action").alias("se_action"),
        nullif_empty("se_label").alias("se_label"),
        "contexts", "unstruct_event",
        F.lit(True).alias("is_replayed"), "user_ipaddress",
    )


def event_candidates(raw: DataFrame, replayed: DataFrame) -> DataFrame:
    """Valid landed rows plus replayed dead letters, in the staged layout
    (before de-duplication)."""
    return _landed_events(raw, ~raw_event_rejected()).unionByName(_replayed_events(replayed))


def event_winner_order() -> list:
    """Landed rows before replayed ones, then the latest event time, the
    earliest load and collector time; the remaining keys only make exact ties
    deterministic."""
    return [F.col("is_replayed").asc(), F.col("derived_ts").desc_nulls_last(), F.col("uploaded_at").asc_nulls_last(),
            F.col("collector_ts").asc_nulls_last(),
            F.col("unstruct_event").asc_nulls_last(), F.col("contexts").asc_nulls_last()]


def dedupe_events(candidates: DataFrame) -> DataFrame:
    """One row per event id, a landed one if there is any: latest ``derived_ts``, ties to the earliest load,
    then the earliest collector time.

    Events hold long JSON texts and few repeat, so they are moved before they are sorted: a task then sorts one bounded
    part of the ids and not all texts that a whole file split unpacks to, which would spill."""
    return latest_per_key(candidates.repartition("event_id"), ["event_id"], event_winner_order())


# Event ids fall into this many slots, so the list of slots with repeated ids has an upper bound at any size.
ID_SLOTS = 2**21


def repeated_id_slots(raw: DataFrame, replayed: DataFrame) -> DataFrame:
    """Slots of the event ids that occur more than once."""
    ids = raw.select("event_id").unionByName(replayed.select("event_id")).select(F.xxhash64("event_id").alias("_id"))
    again = ids.groupBy("_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return again.select(F.pmod("_id", F.lit(ID_SLOTS)).alias("_slot")).distinct().withColumn("_again", F.lit(True))


def stage_events(raw: DataFrame, replayed: DataFrame) -> DataFrame:
    """Full rebuild of the staged tracker events (one row per event id).
    The raw address is kept beside its hash for attribution jobs; the
    published table drops it (see ``STAGED_EVENT_COLUMNS``).

    Events hold long JSON texts and few repeat, so only those whose id may occur again are moved and compared. ``when``
    leaves it to each of the two parts to validate its own rows, which are then parsed once."""
    slots = repeated_id_slots(raw, replayed)
    marked = (raw.withColumn("_slot", F.pmod(F.xxhash64("event_id"), F.lit(ID_SLOTS)))
              .join(F.broadcast(slots), "_slot", "left"))
    valid = ~raw_event_rejected()
    single = _landed_events(marked, F.when(F.col("_again").isNull(), valid))
    others = _landed_events(marked, F.when(F.col("_again"), valid)).unionByName(_replayed_events(replayed))
    return single.unionByName(dedupe_events(others)).select(*STAGED_EVENT_COLUMNS, "user_ipaddress")


# ------------------------------------------------------------ daily aggregates

def stage_daily_counts(daily: DataFrame) -> DataFrame:
    """Old-source daily command counts: newest load per natural key, parsed
    date and weight; rows without a project label are dropped."""
    keys = ["ga_date", "ga_eventcategory", "ga_eventaction", "ga_eventlabel"]
    kept = daily.filter(F.col("ga_eventlabel") != "(not set)")
    latest = latest_per_key(kept, keys, [F.col("_sdc_batched_at").desc(), F.col("ga_totalevents").desc()])
    return latest.select(
        md5_key(*keys).alias("event_key"),
        F.try_to_date("ga_date", "yyyyMMdd").alias("event_date"),
        F.col("ga_eventcategory").alias("command_category"),
        F.col("ga_eventaction").alias("command"),
        F.col("ga_eventlabel").alias("project_id"),
        F.col("ga_totalevents").alias("event_count"),
        F.col("_sdc_batched_at").alias("batched_at"),
    )


# ---------------------------------------------------------------------- cloud

def _split_resource(c="resource_key"):
    return (F.split_part(F.col(c), F.lit("::"), F.lit(1)).alias("tenant_resource_key"),
            nullif_empty(F.split_part(F.col(c), F.lit("::"), F.lit(2))).alias("cloud_project_id"))


def stage_cloud_runs(runs: DataFrame) -> DataFrame:
    """Latest state of each cloud run; keeps stopped, undeleted runs with a start."""
    latest = latest_per_key(runs, ["execution_id"], [F.col("_sdc_batched_at").desc(),
                                                     F.col("end_time").desc_nulls_last()])
    start = to_ts(nullif_any("start_time", ["N/A"]))
    end = to_ts(nullif_any("end_time", ["N/A"]))
    kept = latest.filter((F.col("ecs_task_status") == "STOPPED") & F.col("start_time").isNotNull()
                         & (F.col("start_time") != "N/A") & F.col("_sdc_deleted_at").isNull())
    return kept.select(
        "execution_id", *_split_resource(),
        start.alias("started_at"), end.alias("finished_at"),
        millis_between(start, end).alias("runtime_ms"),
        nullif_any("exit_code", ["N/A"]).try_cast("decimal(20,0)").try_cast("long").alias("exit_code"),
        "command_text", "environment_name", "job_name",
        F.replace(F.col("schedule_name"), F.lit("-"), F.lit("_")).alias("schedule_name"),
        "deployment_name",
    )


def stage_cloud_schedules(deployments: DataFrame) -> DataFrame:
    """Current schedules of each live deployment, one row per (normalised) name."""
    latest = latest_per_key(deployments, ["resource_key", "deployment_name"],
                            [F.col("_sdc_batched_at").desc(), F.col("last_deployed_timestamp").desc_nulls_last()])
    live = latest.filter(F.col("_sdc_deleted_at").isNull())
    exploded = live.select("resource_key", "deployment_name", "environment_name",
                           F.col("last_deployed_timestamp").alias("last_deployed_at"),
                           F.explode("schedules").alias("s"))
    named = exploded.select(
        *_split_resource(), "deployment_name", "environment_name", "last_deployed_at",
        F.replace(F.col("s.schedule_name"), F.lit("-"), F.lit("_")).alias("schedule_name"),
        F.col("s.interval").alias("interval"), F.col("s.enabled").alias("is_enabled"))
    merged = named.groupBy("tenant_resource_key", "cloud_project_id", "deployment_name", "schedule_name").agg(
        F.max("environment_name").alias("environment_name"),
        F.max("interval").alias("interval"),
        F.bool_or("is_enabled").alias("is_enabled"),
        F.max("last_deployed_at").alias("last_deployed_at"))
    return merged.select(
        md5_key("tenant_resource_key", "cloud_project_id", "deployment_name", "schedule_name").alias("schedule_key"),
        "tenant_resource_key", "cloud_project_id", "deployment_name", "environment_name", "schedule_name",
        "interval", "is_enabled", "last_deployed_at")


# ------------------------------------------------------------------ code hosts

def stage_code_items(items: DataFrame) -> DataFrame:
    """Latest version of every issue and change request of both hosts."""
    latest = latest_per_key(items, ["platform", "id"], [F.col("updated_at").desc(), F.col("_sdc_batched_at").desc()])
    state = (F.when(F.col("merged_at").isNotNull(), "merged")
             .when(F.col("state").isin("open", "opened"), "open")
             .when(F.col("state") == "closed", "closed")
             .otherwise(F.col("state")))
    login = F.col("author.login")
    return latest.select(
        "platform", F.col("id").alias("item_id"),
        F.when(F.col("type") == "issue", "issue").otherwise("change_request").alias("item_type"),
        "org", "repo", "number", state.alias("state"), "title", "html_url",
        F.col("author.id").alias("author_id"), login.alias("author_login"),
        F.coalesce((F.col("author.type") == "Bot") | login.endswith("[bot]"), F.lit(False)).alias("is_bot"),
        "created_at", "updated_at", "closed_at", "merged_at", "comments",
        F.coalesce(F.col("reactions.total_count"), F.lit(0)).alias("reactions"),
    )


def stage_repositories(repos: DataFrame) -> DataFrame:
    """Latest record of each repository with its README decoded from base64."""
    latest = latest_per_key(repos, ["platform", "id"], [F.col("_sdc_batched_at").desc(), F.col("updated_at").desc()])
    raw = F.try_to_binary(F.regexp_replace(F.col("readme"), r"\s", ""), F.lit("base64"))
    text = raw.cast("string")
    ok = raw.isNotNull() & F.is_valid_utf8(text)
    cols = ["platform", "id"] + [c for c in latest.columns if c not in ("platform", "id", "readme", "_sdc_batched_at")]
    return latest.select(*cols, F.when(ok, text).alias("readme_text"),
                         F.when(ok, F.octet_length(raw)).cast("long").alias("readme_bytes"))


# ----------------------------------------------------------------------- chat

def stage_chat(messages: DataFrame) -> DataFrame:
    """Messages and thread replies de-duplicated across both feeds."""
    latest = latest_per_key(messages, ["channel_id", "ts"],
                            [F.col("_sdc_batched_at").desc(), F.when(F.col("feed") == "threads", 0).otherwise(1)])
    return latest.select(
        md5_key("channel_id", "ts").alias("message_key"), "channel_id", "ts",
        epoch_seconds_to_ts("ts").alias("message_at"),
        F.col("user").alias("user_id"), "bot_id", "subtype", "text", "thread_ts",
        (F.col("thread_ts").isNotNull() & (F.col("thread_ts") != F.col("ts"))).alias("is_reply"),
        (F.col("bot_id").isNotNull() | F.coalesce(F.col("subtype") == "bot_message", F.lit(False))).alias("is_bot"),
    )


def stage_chat_members(members: DataFrame) -> DataFrame:
    """Latest record of each member, name and e-mail pseudonymised, mail domain kept."""
    latest = latest_per_key(members, ["id"], [F.col("updated").desc_nulls_last(), F.col("_sdc_batched_at").desc()])
    email = nullif_empty(F.lower(trim_whitespace("profile.email")))
    return latest.select(
        F.col("id").alias("member_id"),
        F.sha2(F.col("name"), 256).alias("name_hash"),
        F.md5(email).alias("email_hash"),
        F.when(email.isNotNull(), F.substring_index(email, "@", -1)).alias("email_domain"),
        F.col("profile.title").alias("title"),
        "is_bot", F.col("deleted").alias("is_deleted"),
        epoch_seconds_to_ts("updated").alias("updated_at"),
    )


def raw_upsert(batches: DataFrame, key: str = "id", order: tuple = ("updated", "name")) -> DataFrame:
    """Final state of a keyed raw table after applying record batches (rows
    grouped by ``_sdc_batched_at``) in load order: each id takes its row from
    the latest batch holding it; within a batch the greatest ``order`` wins.
    Applying a batch twice changes nothing, because the result depends only
    on the set of batches."""
    return latest_per_key(batches, [key], [F.col("_sdc_batched_at").desc()]
                          + [F.col(c).desc_nulls_last() for c in order])


def apply_batch(stored: DataFrame | None, batch: DataFrame, key: str = "id",
                order: tuple = ("updated", "name")) -> DataFrame:
    """Upsert one batch into the stored table: the batch's row of an id
    (greatest ``order`` within the batch) replaces the stored one."""
    from cairn.sources.files import load_raw
    winners = latest_per_key(batch, [key], [F.col(c).desc_nulls_last() for c in order])
    return load_raw(winners, stored, [key])
