"""Event shredding: self-describing JSON contexts and payloads to typed rows.

Contexts and payloads are parsed once per event with one declared schema
each, and every family's fields are read from that single parse with
higher-order functions. Because each staged event is one row, shredding is a
row-wise (map-only) step: the wide event table needs no join between the
payload, context and event tables, and no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.columns import iglu_part, md5_key, millis_between, text_bool, to_ts, trim_whitespace

PLUGIN_FIELDS = ["category", "command", "name_hash", "parent_name_hash", "namespace_hash",
                 "executable_hash", "pip_url_hash", "variant_name_hash"]
PLUGIN_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in PLUGIN_FIELDS])
PLUGIN_BLOCKS = T.ArrayType(T.ArrayType(PLUGIN_STRUCT))

_CONTEXT_ARRAY = "struct<data: array<struct<schema: string, data: string>>>"

# One schema covering the fields read from every context family.
_CONTEXT_FIELDS = (
    "context_uuid string, project_uuid string, project_uuid_source string, send_anonymous_usage_stats string, "
    "environment_name_hash string, "
    "ferry_version string, system_name string, system_release string, python_version string, "
    "num_cpu_cores string, is_ci_environment string, command string, sub_command string, "
    "parent_command_hint string, options string, "
    "plugins array<array<struct<" + ", ".join(f"{f}: string" for f in PLUGIN_FIELDS) + ">>>, "
    "exception struct<type: string, str_hash: string, cause: struct<str_hash: string>>, "
    "company_name string, company_domain string"
)

_PAYLOAD = ("struct<data: struct<schema: string, data: struct<event: string, type: string, exit_code: string, "
            "exit_timestamp: string, process_duration_microseconds: string, setting_name: string, "
            "changed_from: string, changed_to: string>>>")

WEB_PAGE = "web_page"
TOOL_NAME = "ferry"


# ------------------------------------------------------------------ contexts

def parsed_contexts(contexts: Column) -> Column:
    """Array of (index, name, version, uri, raw, d) for every context element;
    ``d`` is the element's data parsed with the shared schema."""
    arr = F.from_json(contexts, _CONTEXT_ARRAY)["data"]

    def one(e, i):
        return F.struct(i.alias("index"), iglu_part(e["schema"], "name").alias("name"),
                        iglu_part(e["schema"], "version").alias("version"),
                        e["schema"].alias("uri"), e["data"].alias("raw"),
                        F.from_json(e["data"], _CONTEXT_FIELDS).alias("d"))
    return F.transform(arr, one)


def typed_contexts(contexts: Column) -> Column:
    """Array of (name, version, d) for every context element as :func:`parsed_contexts` has them, but without the texts,
    so that everything is read in one parse."""
    arr = F.from_json(contexts, f"struct<data: array<struct<schema: string, data: struct<{_CONTEXT_FIELDS}>>>>")["data"]
    return F.transform(arr, lambda e: F.struct(iglu_part(e["schema"], "name").alias("name"),
                                               iglu_part(e["schema"], "version").alias("version"), e["data"].alias("d")))


def _family(ctx: Column, name: str) -> Column:
    return F.filter(ctx, lambda c: c["name"] == name)


def _fmax(ctx: Column, name: str, getter) -> Column:
    """Non-NULL maximum of a field over the elements of one family."""
    return F.array_max(F.transform(_family(ctx, name), getter))


def context_columns(ctx: Column) -> dict[str, Column]:
    """Typed per-event fields from the parsed context array."""
    cli_v1 = F.filter(ctx, lambda c: (c["name"] == "cli_context") & (c["version"] == "1-0-0"))
    cli_v2 = F.filter(ctx, lambda c: (c["name"] == "cli_context") & (c["version"] != "1-0-0"))
    main = F.array_max(F.transform(
        F.filter(cli_v2, lambda c: (c["d"]["command"] != "cli")
                 & (c["d"]["parent_command_hint"].isNull() | (c["d"]["parent_command_hint"] == "cli"))),
        lambda c: c["d"]["command"]))
    # In version 1-0-0 some releases wrote the tool's own name as command and the verb as sub-command.
    named = F.lit(TOOL_NAME)
    v1_command = F.array_max(F.transform(cli_v1, lambda c: F.when(c["d"]["command"] == named, c["d"]["sub_command"])
                                         .otherwise(c["d"]["command"])))
    v1_sub = F.array_max(F.transform(cli_v1, lambda c: F.when(c["d"]["command"] == named, None)
                                     .otherwise(c["d"]["sub_command"])))
    blocks_src = F.filter(F.transform(_family(ctx, "plugins_context"), lambda c: c["d"]["plugins"]),
                          lambda p: p.isNotNull())
    blocks = F.array_sort(F.array_distinct(F.flatten(blocks_src)))
    options = F.filter(F.transform(F.filter(ctx, lambda c: c["name"] == "cli_context"),
                                   lambda c: c["d"]["options"]), lambda o: o.isNotNull())
    return {
        "execution_id": _fmax(ctx, "project_context", lambda c: c["d"]["context_uuid"]),
        "project_id": _fmax(ctx, "project_context", lambda c: c["d"]["project_uuid"]),
        "project_id_source": _fmax(ctx, "project_context", lambda c: c["d"]["project_uuid_source"]),
        "environment_hash": _fmax(ctx, "project_context", lambda c: c["d"]["environment_name_hash"]),
        "send_stats": _fmax(ctx, "project_context", lambda c: text_bool(c["d"]["send_anonymous_usage_stats"])),
        "tool_version": _fmax(ctx, "environment_context", lambda c: c["d"]["ferry_version"]),
        "system_name": _fmax(ctx, "environment_context", lambda c: c["d"]["system_name"]),
        "system_release": _fmax(ctx, "environment_context", lambda c: c["d"]["system_release"]),
        "python_version": _fmax(ctx, "environment_context", lambda c: c["d"]["python_version"]),
        "num_cpu_cores": _fmax(ctx, "environment_context",
                               lambda c: c["d"]["num_cpu_cores"].try_cast("decimal(20,0)").try_cast("long")),
        "is_ci": _fmax(ctx, "environment_context", lambda c: text_bool(c["d"]["is_ci_environment"])),
        "command": F.coalesce(v1_command, main),
        "sub_command": F.coalesce(v1_sub, F.array_max(F.transform(
            F.filter(cli_v2, lambda c: c["d"]["parent_command_hint"] == main), lambda c: c["d"]["command"]))),
        "plugin_blocks": F.when(F.size(blocks_src) > 0, blocks),
        "exception_type": _fmax(ctx, "exception_context", lambda c: c["d"]["exception"]["type"]),
        "exception_hash": _fmax(ctx, "exception_context", lambda c: c["d"]["exception"]["str_hash"]),
        "cause_hash": _fmax(ctx, "exception_context", lambda c: c["d"]["exception"]["cause"]["str_hash"]),
        "company_name": _fmax(ctx, "identify_context", lambda c: c["d"]["company_name"]),
        "company_domain": _fmax(ctx, "identify_context", lambda c: c["d"]["company_domain"]),
        "cli_options": F.get(options, 0),
    }


SHRED_CONTEXT_COLUMNS = ["event_id", "execution_id", "project_id", "project_id_source", "send_stats",
                         "tool_version", "system_name", "system_release", "python_version", "num_cpu_cores",
                         "is_ci", "command", "sub_command", "plugin_blocks", "exception_type", "exception_hash",
                         "cause_hash", "company_name", "company_domain"]


def explode_contexts(events: DataFrame) -> DataFrame:
    """One row per non-web-page context of each staged event, with its
    position in the array (web-page elements still count), schema URI, name,
    version and data re-serialised as JSON."""
    arr = F.from_json(F.col("contexts"), _CONTEXT_ARRAY)["data"]
    ex = events.select("event_id", "derived_ts", F.posexplode(arr).alias("context_index", "e"))
    out = ex.select(
        "event_id", F.col("context_index").cast("int").alias("context_index"),
        F.col("e.schema").alias("schema_uri"),
        iglu_part(F.col("e.schema"), "name").alias("context_name"),
        iglu_part(F.col("e.schema"), "version").alias("context_version"),
        F.col("e.data").alias("context_data"), "derived_ts")
    return out.filter(F.coalesce(F.col("context_name") != WEB_PAGE, F.lit(True)))


def with_contexts(events: DataFrame) -> DataFrame:
    """Staged events plus their shredded context fields (row-wise) and
    ``has_contexts`` (some non-web-page context exists)."""
    step = events.withColumn("_ctx", typed_contexts(F.col("contexts")))
    cols = context_columns(F.col("_ctx"))
    has = F.coalesce(F.exists("_ctx", lambda c: F.coalesce(c["name"] != WEB_PAGE, F.lit(True))), F.lit(False))
    return step.withColumns({**cols, "has_contexts": has}).drop("_ctx")


def shred_contexts(events: DataFrame) -> DataFrame:
    """One typed row per event having at least one non-web-page context."""
    return with_contexts(events).filter("has_contexts").select(*SHRED_CONTEXT_COLUMNS)


# ------------------------------------------------------------------ payloads

def payload_columns(payload: Column) -> dict[str, Column]:
    inner = payload["data"]
    uri = inner["schema"]
    name = iglu_part(uri, "name")
    d = inner["data"]

    def of(kind, c):
        return F.when(name == kind, c)
    return {
        "payload_name": name,
        "payload_version": iglu_part(uri, "version"),
        "cli_state": of("cli_event", d["event"]),
        "block_type": of("block_event", d["type"]),
        "block_state": of("block_event", d["event"]),
        "exit_code": of("exit_event", d["exit_code"].try_cast("decimal(20,0)").try_cast("long")),
        "exit_at": of("exit_event", to_ts(d["exit_timestamp"])),
        "duration_us": of("exit_event", d["process_duration_microseconds"].try_cast("decimal(20,0)").try_cast("long")),
        "setting_name": of("telemetry_state_change_event", d["setting_name"]),
        "changed_from": of("telemetry_state_change_event", d["changed_from"]),
        "changed_to": of("telemetry_state_change_event", d["changed_to"]),
    }


SHRED_PAYLOAD_COLUMNS = ["event_id", "payload_name", "payload_version", "cli_state", "block_type", "block_state",
                         "exit_code", "exit_at", "duration_us", "setting_name", "changed_from", "changed_to"]


def has_payload() -> Column:
    return (F.col("event") == "unstruct") & F.try_parse_json(F.col("unstruct_event")).isNotNull()


def with_payloads(events: DataFrame) -> DataFrame:
    step = events.withColumn("_pl", F.when(has_payload(), F.from_json(F.col("unstruct_event"), _PAYLOAD)))
    return step.withColumns(payload_columns(F.col("_pl"))).withColumn("has_payload", has_payload()).drop("_pl")


def shred_payloads(events: DataFrame) -> DataFrame:
    """Typed payload fields of command, block, exit and setting-change events."""
    return with_payloads(events).filter("has_payload").select(*SHRED_PAYLOAD_COLUMNS)


# ---------------------------------------------------------------- wide events

WIDE_COLUMNS = ["event_id", "event_ts", "event_name", "is_legacy", "execution_id", "project_id", "command",
                "sub_command", "se_action", "ip_hash", "cli_state", "block_type", "block_state", "exit_code",
                "duration_us", "tool_version", "is_ci", "exception_hash", "cause_hash"]


def with_fields(events: DataFrame) -> DataFrame:
    """All staged events with every payload and context field. Legacy events
    take project, command and execution from their ``se_*`` fields; rich
    events from their contexts."""
    step = with_payloads(with_contexts(events))
    legacy = F.col("event") == "struct"
    label = F.col("se_label")
    legacy_project = F.when(label.isNotNull() & (label != "(not set)"), label)
    return step.withColumns({
        "is_legacy": legacy,
        "event_ts": F.col("derived_ts"),
        "ctx_execution_id": F.col("execution_id"),
        "ctx_project_id": F.col("project_id"),
        "ctx_command": F.col("command"),
        "execution_id": F.when(legacy, F.col("event_id")).otherwise(F.col("execution_id")),
        "project_id": F.when(legacy, legacy_project).otherwise(F.col("project_id")),
        "command": F.when(legacy, nullif(F.split_part(F.col("se_category"), F.lit(" "), F.lit(2))))
                   .otherwise(F.col("command")),
    })


def attributed_events(fields: DataFrame) -> DataFrame:
    """Events from :func:`with_fields` without the setting changes that name no project."""
    setting_change = F.col("event_name").eqNullSafe("telemetry_state_change_event")
    return fields.filter(~(setting_change & F.col("project_id").isNull()))


def wide_events_full(events: DataFrame) -> DataFrame:
    """Attributed events with every payload and context field (internal, wider than the published table)."""
    return attributed_events(with_fields(events))


def nullif(c: Column) -> Column:
    return F.when(c == "", None).otherwise(c)


def wide_events(events: DataFrame) -> DataFrame:
    return wide_events_full(events).select(*WIDE_COLUMNS)


# ----------------------------------------------------------------- executions

EXECUTION_COLUMNS = ["execution_id", "project_id", "started_at", "finished_at", "duration_ms", "command",
                     "sub_command", "tool_version", "ip_hash", "exit_code", "exception_hash", "cause_hash",
                     "is_ci", "cli_states", "plugin_blocks", "event_count"]


def execution_events(wide: DataFrame) -> DataFrame:
    return wide.filter(~F.col("is_legacy") & F.col("execution_id").isNotNull()
                       & F.coalesce(F.col("event_name") != "telemetry_state_change_event", F.lit(True)))


_EXECUTION_MAXIMA = ("project_id", "command", "sub_command", "tool_version", "ip_hash", "exit_code", "exception_hash",
                     "cause_hash", "system_release", "project_id_source", "environment_hash")


def _packed(text: Column) -> Column:
    """A text as bytes, a SHA-256 hash in half its length; :func:`_unpacked` gives the same text back."""
    return (F.when(text.rlike(r"\A[0-9a-f]{64}\z"), F.concat(F.lit(b"\x01"), F.unhex(text)))
            .otherwise(F.concat(F.lit(b"\x00"), text.cast("binary"))))


def _unpacked(data: Column) -> Column:
    rest = F.substring(data, 2, 2**31 - 1)
    return F.when(F.substring(data, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def _each_plugin_field(blocks: Column, change) -> Column:
    return F.transform(blocks, lambda block: F.transform(
        block, lambda p: F.when(p.isNotNull(), F.struct(*[change(p[f]).alias(f) for f in PLUGIN_FIELDS]))))


def sessionize_executions(wide: DataFrame) -> DataFrame:
    """One row per rich execution (the project context's execution id).

    The aggregation is partial per task, so a busy execution is reduced
    before the shuffle; block and state lists are distinct sets. ``options_at`` tells which event gave ``cli_options``.
    Every event repeats the hashes of its plugins, most of what is moved, so these are packed on the way."""
    with_options = F.when(F.col("cli_options").isNotNull(), F.struct("event_ts", "event_id"))
    events = execution_events(wide).withColumn("_blocks", _each_plugin_field(F.col("plugin_blocks"), _packed))
    agg = events.groupBy("execution_id").agg(
        F.min("event_ts").alias("started_at"), F.max("event_ts").alias("finished_at"),
        *[F.max(c).alias(c) for c in _EXECUTION_MAXIMA],
        F.bool_or("is_ci").alias("is_ci"),
        F.array_sort(F.collect_set("cli_state")).alias("cli_states"),
        F.array_sort(F.collect_set("block_type")).alias("block_types"),
        F.array_distinct(F.flatten(F.collect_set("_blocks"))).alias("plugin_blocks"),
        F.min_by("cli_options", with_options).alias("cli_options"), F.min(with_options).alias("options_at"),
        F.count(F.lit(1)).alias("event_count"))
    return agg.withColumns({"plugin_blocks": F.array_sort(_each_plugin_field(F.col("plugin_blocks"), _unpacked)),
                            "duration_ms": millis_between("started_at", "finished_at")})


def merge_executions(pieces: DataFrame, keys: Sequence[str] = ("execution_id",)) -> DataFrame:
    """Executions from pieces of them, each made by :func:`sessionize_executions` from other events."""
    def together(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    agg = pieces.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"), F.max("finished_at").alias("finished_at"),
        *[F.max(c).alias(c) for c in _EXECUTION_MAXIMA], F.bool_or("is_ci").alias("is_ci"),
        together("cli_states"), together("block_types"), together("plugin_blocks"),
        F.min_by("cli_options", "options_at").alias("cli_options"), F.min("options_at").alias("options_at"),
        F.sum("event_count").alias("event_count"))
    return agg.withColumn("duration_ms", millis_between("started_at", "finished_at"))


def opt_outs(wide_full: DataFrame) -> DataFrame:
    """Earliest time each project switched anonymous usage statistics off."""
    ev = wide_full.filter((F.col("event_name") == "telemetry_state_change_event")
                          & (F.col("setting_name") == "send_anonymous_usage_stats")
                          & (F.lower(trim_whitespace("changed_to")) == "false")
                          & F.col("project_id").isNotNull())
    return ev.groupBy("project_id").agg(F.min("event_ts").alias("opted_out_at"))


# ------------------------------------------------------------- plugin blocks

def plugin_key(p: Column) -> Column:
    return md5_key(*[p[f] for f in PLUGIN_FIELDS])


def execution_plugins(executions: DataFrame) -> DataFrame:
    """One row per (execution, block index, plugin position) of its blocks."""
    b = executions.select("execution_id", "command", "exit_code", "duration_ms", "cli_states",
                          "exception_hash", "cause_hash", F.posexplode("plugin_blocks").alias("block_index", "block"))
    p = b.select("*", F.posexplode("block").alias("plugin_position", "plugin"))
    return p.withColumns({"block_index": F.col("block_index").cast("int"),
                          "plugin_position": F.col("plugin_position").cast("int"),
                          "plugin_key": plugin_key(F.col("plugin"))})


def plugin_dimension(executions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct plugin definitions seen in execution blocks, hashed fields
    resolved through the public-value dictionary where known."""
    from cairn.operators.relational import unhash
    plugins = (executions.select(F.explode(F.flatten(F.col("plugin_blocks"))).alias("p"))
               .select("p.*").distinct())
    resolved = unhash(plugins, dictionary, {
        "plugin_name": ("name_hash", "plugin_name"),
        "parent_name": ("parent_name_hash", "plugin_name"),
        "namespace": ("namespace_hash", "namespace"),
        "executable": ("executable_hash", "executable"),
        "pip_url": ("pip_url_hash", "pip_url"),
        "variant_name": ("variant_name_hash", "variant"),
    })
    category = (F.when(F.col("category").isin("extractors", "loaders", "mappers"), "connector")
                .when((F.col("category") == "transformers")
                      | ((F.col("category") == "utilities") & F.col("parent_name").startswith("dbt")), "dbt")
                .otherwise(F.col("parent_name")))
    return resolved.select(
        md5_key(*[F.col(f) for f in PLUGIN_FIELDS]).alias("plugin_key"),
        F.col("category").alias("plugin_type"), F.col("command").alias("plugin_command"),
        "plugin_name", "parent_name", "namespace", "executable", "pip_url", "variant_name",
        category.alias("plugin_category"))


# Texts of runtime errors that name the plugin type at fault.
KNOWN_ERRORS = {"Extractor failed": "extractors", "Loader failed": "loaders", "Mappers failed": "mappers"}


def known_error_map(known_errors: dict[str, str] | None = None) -> Column:
    """Map of SHA-256(error text) to the plugin type at fault, as a literal."""
    import hashlib
    known = KNOWN_ERRORS if known_errors is None else known_errors
    items = []
    for text, ptype in known.items():
        items += [F.lit(hashlib.sha256(text.encode("utf-8")).hexdigest()), F.lit(ptype)]
    return F.create_map(*items) if items else F.create_map().cast("map<string,string>")


def block_outcomes(executions: DataFrame, known_errors: dict[str, str] | None = None) -> DataFrame:
    """Runtime and outcome per plugin of the first block of each elt, run or
    invoke execution; the first matching rule wins:

    1. the execution completed: SUCCESS; it never failed: ABORTED-SKIPPED;
    2. invoke, or run of an invoker block: FAILED;
    3. elt, or run of extract-load blocks: no error hash NULL_EXCEPTION,
       an unknown hash EXCEPTION_PARSING_FAILED, the faulting type is this
       plugin's FAILED, another type INCOMPLETE_EL_PAIR;
    4. anything else: OTHER_FAILURE.

    The error hash is the cause for elt and the exception for run."""
    first = F.get(F.col("plugin_blocks"), 0)
    ex = executions.filter(F.col("command").isin("elt", "run", "invoke")
                           & (F.coalesce(F.size(first), F.lit(0)) > 0))
    rows = ex.select("execution_id", "command", "duration_ms", "cli_states", "block_types",
                     "exception_hash", "cause_hash", F.posexplode(first).alias("plugin_position", "plugin"))
    cmd = F.col("command")
    err = F.when(cmd == "elt", F.col("cause_hash")).when(cmd == "run", F.col("exception_hash"))
    fault = F.element_at(known_error_map(known_errors), err)
    ptype = F.col("plugin.category")
    states = F.coalesce(F.col("cli_states"), F.array().cast("array<string>"))
    kinds = F.coalesce(F.col("block_types"), F.array().cast("array<string>"))
    status = (F.when(F.array_contains(states, "completed"), "SUCCESS")
              .when(~F.array_contains(states, "failed"), "ABORTED-SKIPPED")
              .when((cmd == "invoke") | ((cmd == "run") & F.array_contains(kinds, "InvokerCommand")), "FAILED")
              .when((cmd == "elt") | ((cmd == "run") & F.array_contains(kinds, "ExtractLoadBlocks")),
                    F.when(err.isNull(), "NULL_EXCEPTION")
                    .when(fault.isNull(), "EXCEPTION_PARSING_FAILED")
                    .when(fault == ptype, "FAILED")
                    .otherwise("INCOMPLETE_EL_PAIR"))
              .otherwise("OTHER_FAILURE"))
    return rows.select(
        "execution_id", F.col("plugin_position").cast("int").alias("plugin_position"),
        plugin_key(F.col("plugin")).alias("plugin_key"), ptype.alias("plugin_type"),
        F.col("duration_ms").alias("runtime_ms"), status.alias("plugin_status"))


def fallback_plugin_outcomes(executions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Exit-code outcomes for plugins whose (execution, plugin key) has no
    block outcome."""
    plugins = execution_plugins(executions)
    rest = plugins.join(outcomes.select("execution_id", "plugin_key").distinct(),
                        ["execution_id", "plugin_key"], "left_anti")
    status = (F.when(F.col("exit_code") == 0, "SUCCESS_BLOCK_CLI_LEVEL")
              .when(F.col("command") == "elt", "UNKNOWN_FAILED_OR_ABORTED")
              .otherwise("FAILED_BLOCK_CLI_LEVEL"))
    return rest.select("execution_id", "block_index", "plugin_position", "plugin_key",
                       F.col("duration_ms").alias("runtime_ms"), status.alias("plugin_status"),
                       F.col("plugin.category").alias("plugin_type"))
