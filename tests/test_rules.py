"""Row-level rules on small hand-built inputs: command parsing, metering
credits, shredding, cleaning and page text."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cairn.functions.columns import collapse_whitespace, cidr_bounds, ipv4_to_long
from cairn.plans.commands import command_arguments, command_chains, command_dimension, command_flags
from cairn.plans.events import (block_outcomes, opt_outs, sessionize_executions, shred_contexts, wide_events_full,
                                with_contexts)
from cairn.plans.executions import RUNTIME_BOUNDS, RUNTIME_LABELS
from cairn.functions.columns import bucketize
from cairn.plans import staging
from cairn.plans.staging import dedupe_events, event_candidates, quarantine_invalid, replay_dead_letters, with_ingest_status
from cairn.sources.tables import SCHEMAS


def _commands(spark, rows):
    return spark.createDataFrame(rows, "command string, command_category string")


def test_command_arguments_tokens_environment_and_flags(spark):
    args = command_arguments(_commands(spark, [
        ("run --environment=prod tap-a  target-b --full-refresh", "ferry run"),
        ("ferry elt tap-x target-y --transform=run", "ferry elt")]))
    rows = {r["command"]: r for r in args.collect()}
    r = rows["run --environment=prod tap-a  target-b --full-refresh"]
    assert r["tokens"] == ["ferry", "run", "--environment=prod", "tap-a", "target-b", "--full-refresh"]
    assert r["verb"] == "run" and r["environment"] == "prod" and r["flags"] == ["--full-refresh"]
    assert rows["ferry elt tap-x target-y --transform=run"]["environment"] == ""


def test_command_chains_finds_mappers_between_extractor_and_loader(spark):
    args = command_arguments(_commands(spark, [("run tap-a mask target-b dbt:run", "ferry run"),
                                               ("run tapioca target_x", "ferry run")]))
    chains = {r["command"]: r for r in command_chains(args).collect()}
    c = chains["run tap-a mask target-b dbt:run"]
    assert c["connectors"] == ["tap-a", "mask", "target-b"]
    assert c["mappers"] == ["mask"] and c["others"] == ["dbt:run"]
    # '_' in the pattern matches any one character, so 'tapioca' is an extractor.
    assert chains["run tapioca target_x"]["connectors"] == ["tapioca", "target_x"]


def test_command_dimension_and_flags(spark):
    args = command_arguments(_commands(spark, [
        ("elt tap-a target-b --transform=run", "ferry elt"),
        ("schedule add daily tap-a target-b @daily", "ferry schedule"),
        ("schedule list", "ferry schedule"),
        ("run tap-a m1 m2 target-b", "ferry run"),
        ("add transforms dbt-x", "ferry add transforms")]))
    dim = {r["command"]: r for r in command_dimension(args).collect()}
    assert dim["elt tap-a target-b --transform=run"]["plugins"] == ["tap-a", "target-b", "dbt"]
    s = dim["schedule add daily tap-a target-b @daily"]
    assert s["plugins"] == ["tap-a", "target-b"] and s["schedule_name"] == "daily" and s["interval"] == "@daily"
    assert dim["schedule list"]["command_type"] == "native"
    flags = {r["command"]: r for r in command_flags(args).collect()}
    assert flags["run tap-a m1 m2 target-b"]["is_os_feature_mappers"]
    assert flags["elt tap-a target-b --transform=run"]["is_plugin_singer"]
    assert flags["add transforms dbt-x"]["is_legacy_event"]


def test_runtime_bins_first_match_wins(spark):
    df = spark.createDataFrame([(None,), (5000,), (10001,), (10800001,)], "ms long")
    got = [r[0] for r in df.select(bucketize("ms", RUNTIME_BOUNDS, RUNTIME_LABELS, "N/A", "3hr+")).collect()]
    assert got == ["N/A", "< 5s", "5s - 10s", "3hr+"]


def test_credits_rule(spark):
    from cairn.plans.metering import meter_executions
    start = dt.datetime(2024, 1, 10, 8)
    runs = spark.createDataFrame(
        [(f"e{i}", "t", "p", "d", "s", start, start + dt.timedelta(minutes=m), m * 60000, 0)
         for i, m in enumerate([12, 12, 3, 3])],
        "execution_id string, tenant_resource_key string, cloud_project_id string, deployment_name string, "
        "schedule_name string, started_at timestamp_ntz, finished_at timestamp_ntz, runtime_ms long, exit_code long")
    freq = spark.createDataFrame([("t", "p", "d", "s", dt.date(2024, 1, 10), a) for a in (24,)],
                                 "tenant_resource_key string, cloud_project_id string, deployment_name string, "
                                 "schedule_name string, date_day date, avg_3d long")
    deps = spark.createDataFrame([], "resource_key string, deployment_name string, _sdc_batched_at timestamp_ntz, "
                                     "_sdc_deleted_at timestamp_ntz")
    events = spark.createDataFrame([(dt.datetime(2024, 2, 1),)], "derived_ts timestamp_ntz")
    got = {r["billable_mins"]: float(r["credits"]) for r in meter_executions(runs, freq, deps, events).collect()}
    assert got == {12: 1.2, 3: 1.0}
    freq25 = freq.withColumn("avg_3d", F.lit(25).cast("long"))
    got25 = {r["billable_mins"]: float(r["credits"]) for r in meter_executions(runs, freq25, deps, events).collect()}
    assert got25 == {12: 1.2, 3: 0.5}


def _event(event_id, contexts, payload=None, event="unstruct", name="cli_event"):
    return (event_id, "ferry", event, name, "dev.ferry", "1-0-0", dt.datetime(2024, 1, 1, 12),
            dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 13), "h", None, None, None,
            json.dumps(contexts) if contexts is not None else None,
            json.dumps(payload) if payload is not None else None, False, "1.2.3.4")


STAGED = ("event_id string, app_id string, event string, event_name string, event_vendor string, "
          "event_version string, derived_ts timestamp_ntz, collector_ts timestamp_ntz, uploaded_at timestamp_ntz, "
          "ip_hash string, se_category string, se_action string, se_label string, contexts string, "
          "unstruct_event string, is_replayed boolean, user_ipaddress string")


def _ctx(name, data, version="1-1-0"):
    return {"schema": f"iglu:dev.ferry/{name}/jsonschema/{version}", "data": data}


def test_shredding_reads_every_family_from_one_parse(spark):
    contexts = {"data": [
        _ctx("web_page", {"id": "w"}),
        _ctx("project_context", {"context_uuid": "x1", "project_uuid": "p1", "project_uuid_source": "random",
                                 "send_anonymous_usage_stats": True}),
        _ctx("environment_context", {"ferry_version": "3.1", "is_ci_environment": "true", "num_cpu_cores": 4}),
        _ctx("cli_context", {"command": "elt", "parent_command_hint": None, "options": "{\"state_id\": 1}"}),
        _ctx("cli_context", {"command": "sub", "parent_command_hint": "elt"}),
        _ctx("plugins_context", {"plugins": [[{"category": "loaders", "name_hash": "b"}],
                                             [{"category": "extractors", "name_hash": "a"}]]}),
        _ctx("exception_context", {"exception": {"type": "E", "str_hash": "s", "cause": {"str_hash": "c"}}}),
    ]}
    payload = {"schema": "iglu:x/unstruct_event/jsonschema/1-0-0",
               "data": {"schema": "iglu:dev.ferry/exit_event/jsonschema/1-0-0",
                        "data": {"exit_code": 1, "process_duration_microseconds": 5}}}
    # Invented events for the test; the legacy row carries its project in se_label.
    legacy = ("l1", "ferry", "struct", "event", "x", "1", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1),
              dt.datetime(2024, 1, 1), None, "ferry run", "run tap-a target-b", "p9", None, None, False, None)
    df = spark.createDataFrame([_event("e1", contexts, payload, name="exit_event"), legacy], STAGED)
    rows = {r["event_id"]: r for r in wide_events_full(df).collect()}
    r = rows["e1"]
    assert (r["execution_id"], r["project_id"], r["project_id_source"]) == ("x1", "p1", "random")
    assert r["is_ci"] is True and r["num_cpu_cores"] == 4 and r["tool_version"] == "3.1"
    assert (r["command"], r["sub_command"]) == ("elt", "sub")
    assert [[p["name_hash"] for p in b] for b in r["plugin_blocks"]] == [["a"], ["b"]]
    assert (r["exception_type"], r["exception_hash"], r["cause_hash"]) == ("E", "s", "c")
    assert (r["exit_code"], r["duration_us"]) == (1, 5)
    lg = rows["l1"]
    assert lg["is_legacy"] and lg["project_id"] == "p9" and lg["command"] == "run" and lg["execution_id"] == "l1"


def test_block_outcome_rules(spark):
    schema = ("execution_id string, command string, duration_ms long, cli_states array<string>, "
              "block_types array<string>, exception_hash string, cause_hash string, "
              "plugin_blocks array<array<struct<category:string,command:string,name_hash:string,"
              "parent_name_hash:string,namespace_hash:string,executable_hash:string,pip_url_hash:string,"
              "variant_name_hash:string>>>")
    import hashlib
    loader_err = hashlib.sha256(b"Loader failed").hexdigest()

    def block(*cats):
        return [[(c, None, c[0], None, None, None, None, None) for c in cats]]
    rows = [("ok", "elt", 1, ["completed"], [], None, None, block("extractors")),
            ("abort", "elt", 1, ["started"], [], None, None, block("extractors")),
            ("inv", "invoke", 1, ["failed"], [], None, None, block("extractors")),
            ("elt", "elt", 1, ["failed"], [], None, loader_err, block("extractors", "loaders")),
            ("nul", "elt", 1, ["failed"], [], None, None, block("extractors")),
            ("unk", "run", 1, ["failed"], ["ExtractLoadBlocks"], "zzz", None, block("extractors")),
            ("oth", "run", 1, ["failed"], [], None, None, block("extractors"))]
    got = {(r["execution_id"], r["plugin_type"]): r["plugin_status"]
           for r in block_outcomes(spark.createDataFrame(rows, schema)).collect()}
    assert got[("ok", "extractors")] == "SUCCESS"
    assert got[("abort", "extractors")] == "ABORTED-SKIPPED"
    assert got[("inv", "extractors")] == "FAILED"
    assert got[("elt", "extractors")] == "INCOMPLETE_EL_PAIR" and got[("elt", "loaders")] == "FAILED"
    assert got[("nul", "extractors")] == "NULL_EXCEPTION"
    assert got[("unk", "extractors")] == "EXCEPTION_PARSING_FAILED"
    assert got[("oth", "extractors")] == "OTHER_FAILURE"


def test_collapse_whitespace_is_idempotent_and_unicode_aware(spark):
    texts = ["  a  b\n\tc\u001f d  ", "x​y", None, "", "　"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = [r[0] for r in df.select(collapse_whitespace("t")).collect()]
    assert once == ["a b c d", "x​y", None, "", ""]
    assert once == [(" ".join(t.split()) if t is not None else None) for t in texts]
    twice = [r[0] for r in df.select(collapse_whitespace(collapse_whitespace("t"))).collect()]
    assert twice == once


def test_ip_arithmetic(spark):
    df = spark.createDataFrame([("10.1.2.3", "10.1.0.0/16"), ("256.1.1.1", "1.2.3.4/32"), ("::1", "bad")],
                               "ip string, p string")
    s, e = cidr_bounds(F.col("p"))
    got = df.select(ipv4_to_long("ip"), s, e).collect()
    assert tuple(got[0]) == (167838211, 167837696, 167903231)
    assert tuple(got[1]) == (None, 16909060, 16909060)
    assert tuple(got[2]) == (None, None, None)


def test_early_command_contexts_name_the_tool_or_the_verb(spark):
    # Invented events for the test.
    contexts = {"verb": {"command": "elt", "sub_command": "x"}, "tool": {"command": "ferry", "sub_command": "run"},
                "none": {"command": "ferry"}}
    rows = [_event(name, {"data": [_ctx("cli_context", data, "1-0-0"), _ctx("plugins_context", {})]}) for name, data in contexts.items()]
    found = {r["event_id"]: (r["command"], r["sub_command"], r["plugin_blocks"])
             for r in shred_contexts(spark.createDataFrame(rows, STAGED)).collect()}
    assert found == {"verb": ("elt", "x", None), "tool": ("run", None, None), "none": (None, None, None)}


def test_opting_out_ignores_case_and_all_white_space(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("p", "\t False\n", at), ("q", "true", at), ("r", "\u2003FALSE", at)]
    wide = spark.createDataFrame(rows, "project_id string, changed_to string, event_ts timestamp_ntz").withColumns({
        "event_name": F.lit("telemetry_state_change_event"), "setting_name": F.lit("send_anonymous_usage_stats")})
    assert sorted(r["project_id"] for r in opt_outs(wide).collect()) == ["p", "r"]


def test_old_but_readable_times_are_valid(spark):
    rows = [("a", "1970-01-01 00:00:00", None, None, dt.datetime(2024, 1, 1)), ("b", "", None, None, dt.datetime(2024, 1, 1))]
    raw = spark.createDataFrame(rows, "event_id string, derived_tstamp string, contexts string, unstruct_event string, uploaded_at timestamp_ntz")
    letters = spark.createDataFrame([], "jsontext string, uploaded_at timestamp_ntz")
    assert [(r["event_id"], r["reason"]) for r in quarantine_invalid(raw, letters).collect()] == [("b", "invalid_timestamp")]
    assert {r["event_id"]: r["ingest_status"] for r in with_ingest_status(raw).collect()} == {"a": "ok", "b": "rejected"}


def test_events_are_sorted_only_after_the_shuffle(spark):
    """Sorting the long texts of whole file splits spills, and drops hardly a row before the shuffle."""
    events = event_candidates(spark.createDataFrame([], SCHEMAS["raw_events"]),
                              spark.createDataFrame([], replay_dead_letters(spark.createDataFrame([], SCHEMAS["bad_events"])).schema))
    plan = dedupe_events(events)._jdf.queryExecution().executedPlan().toString()
    shuffled = plan.index("Exchange hashpartitioning(event_id")
    assert plan.count("Exchange") == 1 and plan.rindex("Sort [") < shuffled


def test_only_events_whose_id_repeats_are_moved(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(staging, "dedupe_events", lambda events: compared.append(events) or dedupe_events(events))
    at = dt.datetime(2024, 1, 1)
    # Invented events: "again" landed twice, "both" landed and came back as a dead letter, "letter" only did the latter.
    ids = [f"e{i}" for i in range(50)] + ["again", "again", "both", None, None]
    raw = spark.createDataFrame([(i, "2024-01-01 00:00:00", "{}", n, at) for n, i in enumerate(ids)],
                                "event_id string, derived_tstamp string, contexts string, se_action string, uploaded_at timestamp_ntz")
    raw = raw.select(*[F.col(f.name) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS["raw_events"].fields])
    letters = replay_dead_letters(spark.createDataFrame([], SCHEMAS["bad_events"]))
    replayed = spark.createDataFrame([("both",), ("letter",), (None,)], "event_id string")
    replayed = replayed.select(*[F.col(c) if c == "event_id" else F.lit(None).cast(letters.schema[c].dataType).alias(c)
                                 for c in letters.columns])
    staged = staging.stage_events(raw, replayed).select("event_id", "is_replayed").collect()
    assert {r["event_id"]: r["is_replayed"] for r in staged} == dict.fromkeys(ids, False) | {"letter": True}
    assert len(staged) == len(set(ids)) + 1
    assert sorted(str(r["event_id"]) for r in compared[0].collect()) == ["None", "None", "again", "again", "both", "both", "letter"]


def test_contexts_are_parsed_once(spark):
    # Invented contexts with fields of a wrong type, which must not hide the others.
    elements = [_ctx("cli_context", {"command": "elt", "plugins": "none"}), {"schema": None, "data": "text"},
                _ctx("project_context", {"context_uuid": "x", "project_uuid": {"id": 1}})]
    events = spark.createDataFrame([_event("a", {"data": elements})], STAGED)
    found = with_contexts(events).select("command", "execution_id", "project_id")
    assert [tuple(r) for r in found.collect()] == [("elt", "x", '{"id":1}')]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_executions_keep_every_text_of_their_plugins(spark):
    # Made-up values: hashes in small and capital letters, short ones, other texts, none.
    names = ["ab" * 32, "AB" * 32, "ab", "abc", "", "é\n", None, "ab" * 32 + "\n"]
    contexts = {"data": [_ctx("project_context", {"context_uuid": "x1", "project_uuid": "p1"}),
                         _ctx("plugins_context", {"plugins": [[{"name_hash": n} for n in names], [None], []]})]}
    df = spark.createDataFrame([_event(i, contexts, None) for i in ("e1", "e2")], STAGED)
    blocks = sessionize_executions(wide_events_full(df)).first()["plugin_blocks"]
    assert sorted([p and p["name_hash"] for p in b] for b in blocks if b != [None]) == [[], names]
    assert [None] in blocks and len(blocks) == 3
