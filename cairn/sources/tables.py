"""Input tables: names, declared schemas and readers.

Every landed table is Parquet, one folder or file per table under a base
directory. The schemas are declared here so streaming readers never infer,
and batch readers can enforce the same types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, B, TS = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_EVENT_COLUMNS = [
    "event_id", "app_id", "platform", "etl_tstamp", "collector_tstamp", "dvce_created_tstamp", "event",
    "name_tracker", "v_tracker", "user_ipaddress", "se_category", "se_action", "se_label", "contexts",
    "unstruct_event", "event_vendor", "event_name", "event_format", "event_version", "derived_tstamp",
]

SCHEMAS: dict[str, T.StructType] = {
    "raw_events": _schema(*[(c, S) for c in RAW_EVENT_COLUMNS], ("uploaded_at", TS)),
    "bad_events": _schema(("jsontext", S), ("uploaded_at", TS)),
    "daily_counts": _schema(("ga_date", S), ("ga_eventcategory", S), ("ga_eventaction", S),
                            ("ga_eventlabel", S), ("ga_totalevents", L), ("report_start_date", S),
                            ("report_end_date", S), ("_sdc_batched_at", TS)),
    "cloud_runs": _schema(*[(c, S) for c in ("execution_id", "resource_key", "ecs_task_status", "start_time",
                                             "end_time", "exit_code", "command_text", "environment_name",
                                             "job_name", "schedule_name", "deployment_name")],
                          ("_sdc_batched_at", TS), ("_sdc_deleted_at", TS)),
    "cloud_deployments": _schema(("resource_key", S), ("deployment_name", S), ("environment_name", S),
                                 ("last_deployed_timestamp", TS),
                                 ("schedules", T.ArrayType(_schema(("schedule_name", S), ("interval", S),
                                                                   ("enabled", B)))),
                                 ("_sdc_batched_at", TS), ("_sdc_deleted_at", TS)),
    "cloud_tenants": _schema(("tenant_resource_key", S), ("org_name", S), ("display_name", S),
                             ("credits_allocated", T.DecimalType(12, 2)), ("spend_usd", T.DecimalType(12, 2)),
                             ("notes", S), ("_sdc_batched_at", TS)),
    "repo_items": _schema(("id", L), ("platform", S), ("node_id", S), ("org", S), ("repo", S), ("number", L),
                          ("type", S), ("state", S), ("title", S), ("html_url", S), ("created_at", TS),
                          ("updated_at", TS), ("closed_at", TS), ("merged_at", TS), ("comments", L),
                          ("reactions", _schema(("total_count", L))),
                          ("author", _schema(("id", L), ("login", S), ("type", S))), ("draft", B),
                          ("_sdc_batched_at", TS)),
    "repositories": _schema(("id", L), ("platform", S), ("name", S), ("full_name", S), ("html_url", S),
                            ("description", S), ("homepage", S), ("fork", B), ("archived", B), ("disabled", B),
                            ("visibility", S), ("size", L), ("stargazers_count", L), ("forks_count", L),
                            ("open_issues_count", L), ("created_at", TS), ("updated_at", TS), ("pushed_at", TS),
                            ("readme", S), ("_sdc_batched_at", TS)),
    "chat_messages": _schema(*[(c, S) for c in ("ts", "channel_id", "client_msg_id", "user", "bot_id", "subtype",
                                                "text", "thread_ts", "feed")], ("_sdc_batched_at", TS)),
    "chat_members": _schema(("id", S), ("name", S), ("real_name", S), ("deleted", B), ("is_bot", B),
                            ("profile", _schema(("email", S), ("title", S))), ("updated", L),
                            ("_sdc_batched_at", TS)),
    "plugin_catalog": _schema(*[(c, S) for c in ("id", "name", "namespace", "variant", "plugin_type", "executable",
                                                 "pip_url", "repo", "docs")], ("is_default", B), ("commands", S),
                              ("_sdc_batched_at", TS)),
    "ip_feed": _schema(*[(c, S) for c in ("record_id", "provider", "ip_prefix", "ipv6_prefix", "region", "service",
                                          "properties", "source_file")], ("loaded_at", TS)),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
}

# Load-time column of each table, used by freshness checks and incremental reads.
LOAD_TIME = {name: ("uploaded_at" if name in ("raw_events", "bad_events")
                    else "loaded_at" if name == "ip_feed" else "_sdc_batched_at")
             for name in SCHEMAS if name not in ("pages", "documents")}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``name.parquet`` when it
    exists, otherwise a folder named ``name``)."""
    p = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(p):
        return p
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
