"""Versions, options, errors, address origins, backlogs and dead letters against plain walks over the same rows."""

import datetime as dt
import hashlib
import ipaddress
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cairn import datasets
from cairn.plans.community import repository_backlog
from cairn.plans.network import execution_origins
from cairn.plans.product import error_groups, execution_options
from cairn.plans.staging import stage_code_items, with_ingest_status
from cairn.plans.warehouse import Warehouse
from cairn.sources.tables import read_table
from tests.compare import norm, rows_of_spark
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


def _sorted(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def _monday(at):
    return (at - dt.timedelta(days=at.weekday())).date()


def test_version_shares(spark, base):
    weeks = defaultdict(list)
    for r in datasets.sessionize_executions(spark, base).collect():
        if r["tool_version"] is not None and r["started_at"] is not None:
            weeks[_monday(r["started_at"])].append(r)
    want = []
    for week, rows in weeks.items():
        last = {}
        for r in sorted(rows, key=lambda r: (r["started_at"], r["execution_id"])):
            last[r["project_id"]] = r["tool_version"]
        last.pop(None, None)
        for version in {r["tool_version"] for r in rows}:
            mine = [r for r in rows if r["tool_version"] == version]
            current = sum(v == version for v in last.values())
            want.append((week, version, len(mine), sum(r["exit_code"] == 0 for r in mine),
                         len({r["project_id"] for r in mine} - {None}), current, current / len(last) if last else None))
    assert rows_of_spark(datasets.version_adoption(spark, base)) == _sorted(want)


def test_origins_are_those_in_force_at_the_start(spark, base):
    w = Warehouse.at(spark, base)
    address = {r["ip_hash"]: r["user_ipaddress"] for r in w.staged_events.select("ip_hash", "user_ipaddress").distinct().collect()}
    ranges = [r for r in w.ip_ranges.collect() if r["start_ip"] is not None]
    want = []
    for e in w.executions.collect():
        try:
            ip = int(ipaddress.IPv4Address(address.get(e["ip_hash"]) or "none"))
        except ValueError:
            ip = None
        day = e["started_at"]

        def valid(r):
            start = dt.datetime.combine(r["valid_from"], dt.time())
            return start <= day and (r["valid_to"] is None or day <= dt.datetime.combine(r["valid_to"], dt.time()))
        held = [r for r in ranges if ip is not None and r["start_ip"] <= ip <= r["end_ip"] and valid(r)]
        texts = [",".join(sorted({r[c] for r in held if r["provider"] != "own" and r[c]})) or None
                 for c in ("provider", "region", "service")]
        own = any(r["provider"] == "own" for r in held)
        want.append((e["execution_id"], day, e["ip_hash"], *texts, own, own or texts[0] is not None))
    assert rows_of_spark(datasets.execution_origins(spark, base)) == _sorted(want)


def test_a_range_that_changed_hands_is_attributed_as_it_was(spark):
    executions = spark.createDataFrame([("old", dt.datetime(2024, 1, 31, 9), "h"), ("new", dt.datetime(2024, 2, 2), "h"),
                                        ("both", dt.datetime(2024, 2, 1), "h"), ("none", dt.datetime(2024, 2, 1), None)],
                                       "execution_id string, started_at timestamp_ntz, ip_hash string")
    events = spark.createDataFrame([("h", "10.0.0.7")], "ip_hash string, user_ipaddress string")
    history = spark.createDataFrame(
        [("aws", "r1", "s", dt.date(2024, 1, 1), dt.date(2024, 2, 1), 167772160, 167772415),
         ("gcp", "", None, dt.date(2024, 2, 1), None, 167772160, 167772415)],
        "provider string, region string, service string, valid_from date, valid_to date, start_ip long, end_ip long")
    found = {r["execution_id"]: r[3:] for r in execution_origins(executions, events, history).collect()}
    assert found == {"old": ("aws", "r1", "s", False, True), "new": ("gcp", None, None, False, True),
                     "both": ("aws,gcp", "r1", "s", False, True), "none": (None, None, None, False, False)}


def test_backlog_of_every_month(spark, base):
    items = stage_code_items(read_table(spark, base, "repo_items"))
    repos, months = defaultdict(list), set()
    for r in items.collect():
        end = None if r["state"] in ("open", None) else max(r["created_at"], r["merged_at"] or r["closed_at"] or r["updated_at"])
        created, ended = r["created_at"].date(), end and end.date()
        repos[(r["platform"], r["org"], r["repo"])].append((created, ended))
        months |= {created.replace(day=1), (ended or created).replace(day=1)}
    want = []
    for key, rows in repos.items():
        month = min(c for c, _ in rows).replace(day=1)
        while month <= max(months):
            following = (month + dt.timedelta(days=32)).replace(day=1)
            still = [c for c, e in rows if c < following and (e is None or e >= following)]
            want.append((*key, month, sum(month <= c < following for c, _ in rows),
                         sum(e is not None and month <= e < following for _, e in rows), len(still),
                         (following - dt.timedelta(days=1) - min(still)).days if still else None))
            month = following
    assert rows_of_spark(repository_backlog(items)) == _sorted(want)


def test_dead_letters_by_week_and_error(spark, base):
    w = Warehouse.at(spark, base)
    good = {r[0] for r in with_ingest_status(w.table("raw_events")).filter("ingest_status = 'ok'").select("event_id").collect()}
    letters = [(r["schema_key"], r["error_message"], r["event_id"], r["uploaded_at"]) for r in w.replayed.collect()]
    broken = {}
    for r in w.table("bad_events").collect():
        try:
            json.loads(r["jsontext"])
        except ValueError:
            broken[r["jsontext"]] = min(r["uploaded_at"], broken.get(r["jsontext"], r["uploaded_at"]))
    letters += [(None, "not valid JSON", None, at) for at in broken.values()]
    groups = defaultdict(list)
    for schema, error, event, at in letters:
        groups[(_monday(at), schema, error)].append((event, at))
    want = [(*key, len(rows), sum(e is not None for e, _ in rows), sum(e in good for e, _ in rows),
             min(a for _, a in rows), max(a for _, a in rows)) for key, rows in groups.items()]
    assert rows_of_spark(datasets.dead_letter_report(spark, base)) == _sorted(want)


def test_errors_by_hash(spark, base):
    rows = [r for r in datasets.sessionize_executions(spark, base).collect() if r["exception_hash"] is not None]
    known = {hashlib.sha256(t.encode()).hexdigest(): t for t in ("Extractor failed", "Loader failed", "Mappers failed")}
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["started_at"], r["execution_id"])):
        groups[(r["exception_hash"], r["cause_hash"])].append(r)
    want = [(*key, known.get(key[1]) or known.get(key[0]), len(g), len({r["project_id"] for r in g} - {None}),
             g[0]["started_at"], g[-1]["started_at"], next((r["tool_version"] for r in g if r["tool_version"]), None),
             len({r["tool_version"] for r in g} - {None}), sorted({r["command"] for r in g} - {None}), len(g) / len(rows))
            for key, g in groups.items()]
    assert rows_of_spark(datasets.error_groups(spark, base)) == _sorted(want)


def test_errors_of_no_executions(spark, base):
    assert error_groups(datasets.sessionize_executions(spark, base).limit(0)).count() == 0


def test_options_become_one_map(spark):
    def context(version, data):
        return {"schema": f"iglu:dev.ferry/cli_context/jsonschema/{version}", "data": data}

    def event(execution, command, *contexts, name="cli_event"):
        return (execution, command, name, False, json.dumps({"data": list(contexts)}))
    # Invented events for the test.
    rows = [event("e1", "run", context("1-1-0", {"command": "run", "options": '{"force": true, "n": 2, "who": "Ann"}'}),
                  context("1-1-0", {"command": "cli", "options": {"log": None, "env": {"a": [1]}}})),
            event("e1", "run", context("1-1-0", {"command": "run", "options": '{"n": 10, "who": null}'})),
            event("e2", "elt", context("1-0-0", {"command": "ferry", "sub_command": "elt", "option_keys": ["state", "dump"]})),
            event("e3", None, context("1-1-0", {"options": '{"lost": 1}'}), context("1-1-0", {"command": "x", "options": "{bro"})),
            event("e4", "run", name="telemetry_state_change_event")]
    wide = spark.createDataFrame(rows, "execution_id string, command string, event_name string, is_legacy boolean, contexts string")
    found = {r["execution_id"]: r["options"] for r in execution_options(wide).collect()}
    assert found == {"e1": {"run.force": "true", "run.n": "2", "run.who": "Ann", "cli.log": None, "cli.env": '{"a":[1]}'},
                     "e2": {"elt.state": None, "elt.dump": None}, "e3": {}}


def test_every_execution_has_its_options(spark, base):
    found = datasets.execution_options(spark, base)
    ids = sorted(r[0] for r in datasets.sessionize_executions(spark, base).select("execution_id").collect())
    assert sorted(r["execution_id"] for r in found.collect()) == ids


# ------------------------------------------------------------------ erased projects, catalog and affinity

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erased_projects_leave_no_trace(spark, tmp_path, scale):
    from cairn.plans.privacy import erase_projects
    tables = {n: read_table(spark, data_dir(scale), n) for n in ("raw_events", "bad_events", "daily_counts", "gateway_logs")}
    rows = {n: t.collect() for n, t in tables.items()}
    uuid = r"X-Project-ID=([0-9a-f-]{36})"
    ids = set(sorted({m for r in rows["gateway_logs"] for m in re.findall(uuid, r["message"])})[:3]
              + sorted({r["ga_eventlabel"] for r in rows["daily_counts"] if len(r["ga_eventlabel"]) == 36})[:2])
    asked = spark.createDataFrame([(i.upper(),) for i in ids] + [("no uuid",), (None,), ("e",)], "project_id string")
    report = {r["table_name"]: tuple(r)[1:] for r in erase_projects(tables, asked, str(tmp_path / "one")).collect()}
    kept = {}
    for name, all_rows in rows.items():
        def text(r):
            return "\n".join(v for v in r if isinstance(v, str)).lower()

        def request(r):
            found = re.match(r"\(([^)]+)\)", r["message"]) or re.match(r'\{.*?"requestId"\s*:\s*"([^"]+)"', r["message"])
            return found and found.group(1)
        hit = [r for r in all_rows if any(i in text(r) for i in ids)]
        gone = {request(r) for r in hit} - {None} if name == "gateway_logs" else set()
        kept[name] = [r for r in all_rows if not any(i in text(r) for i in ids) and not (gone and request(r) in gone)]
        found = sum(any(i in text(r) for r in hit) for i in ids)
        assert report[name] == (len(all_rows), len(all_rows) - len(kept[name]), len(kept[name]), found)
        written = spark.read.parquet(str(tmp_path / "one" / name / "v=1"))
        assert rows_of_spark(written) == _sorted(kept[name])
    assert report["gateway_logs"][1] > 0 and report["daily_counts"][1] > 0
    again = {n: spark.read.parquet(str(tmp_path / "one" / n / "v=1")) for n in tables}
    assert all(r["rows_removed"] == 0 for r in erase_projects(again, asked, str(tmp_path / "two")).collect())


def test_catalog_lookups_that_led_to_runs(spark, base):
    w = Warehouse.at(spark, base)
    requests = defaultdict(lambda: [set(), set(), []])
    for r in w.table("gateway_logs").collect():
        name = re.match(r"\(([^)]*)\)", r["message"])
        if name and name.group(1):
            one = requests[name.group(1)]
            one[0] |= set(re.findall(r"HTTP Method: GET, Resource Path: (\S*/plugins/[^/\s]+/[^/\s]+--[^/\s]+)$", r["message"]))
            one[1] |= set(re.findall(r"X-Project-ID=([^,}]+)[,}]", r["message"]))
            one[2].append(r["created_at"])
    asked, runs = defaultdict(list), defaultdict(list)
    for paths, projects, times in requests.values():
        if paths and projects:
            _, kind, name = max(paths).rsplit("/", 2)
            asked[kind, name.rsplit("--", 1)[0], max(projects)].append(min(times))
    for r in w.usage.select("plugin_type", "plugin_name", "project_id", "event_ts").collect():
        runs[r[0], r[1], r[2]].append(r[3])
    groups = defaultdict(lambda: [0, 0, 0, 0])
    for key, times in asked.items():
        known = any(t < min(times) for t in runs[key])
        won = not known and any(t >= min(times) for t in runs[key])
        groups[key[:2]] = [a + b for a, b in zip(groups[key[:2]], (len(times), 1, known, won))]
    want = [(*key, *g, g[3] / (g[1] - g[2]) if g[1] > g[2] else None) for key, g in groups.items()]
    assert rows_of_spark(datasets.catalog_conversion(spark, base)) == _sorted(want)


def test_plugins_of_the_same_projects(spark, base):
    w = Warehouse.at(spark, base)
    public = {r["name"] for r in w.table("plugin_catalog").select("name").collect()}
    projects = defaultdict(set)
    for r in w.usage.select("plugin_name", "project_id").collect():
        if r["plugin_name"] in public and r["project_id"] is not None:
            projects[r["plugin_name"]].add(r["project_id"])
    total = len(set().union(*projects.values()))
    want = [(a, b, len(pa), len(pb), len(pa & pb), len(pa & pb) / len(pa), len(pa & pb) * total / (len(pa) * len(pb)))
            for a, pa in projects.items() for b, pb in projects.items() if a != b and pa & pb]
    assert rows_of_spark(datasets.plugin_affinity(spark, base)) == _sorted(want)


def test_erasure_searches_each_text_once_per_pass(spark):
    """Made-up rows. Ids that overlap or stand in longer runs of hex digits are found as well."""
    from cairn.plans.privacy import rows_held, without_projects
    one, two = "11111111-2222-3333-4444-55555555aaaa", "5555aaaa-6666-7777-8888-999999999999"
    rows = [(1, f"x{one[:-8]}{two}y"), (2, f"ab{one}-cd"), (3, two.upper()), (4, "no id"), (5, None), (6, one[:-1])]
    df = spark.createDataFrame(rows, "n int, message string")
    group = F.when(F.col("n") > 3, F.lit("kept")).otherwise(F.col("n").cast("string"))
    held = rows_held(df, spark.createDataFrame([(one,), (two,)], "id string"), group)
    kept = without_projects(df, held.localCheckpoint(), group)
    assert sorted(r["n"] for r in kept.collect()) == [4, 5, 6]
    assert sorted(r["id"] for r in held.collect()) == [one, one, two, two]
    for found in (held, kept):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("(?=(") == 1
