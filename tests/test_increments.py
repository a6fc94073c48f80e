"""Events, contexts and executions that grow from run to run."""

import datetime as dt
import json
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cairn.plans import increments
from cairn.plans.events import explode_contexts, merge_executions, sessionize_executions, wide_events_full
from cairn.plans.increments import EventStore, Run, load_telemetry_increments, next_run
from cairn.plans.staging import STAGED_EVENT_COLUMNS, event_candidates, replay_dead_letters, stage_events
from cairn.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def _scratch():
    return tempfile.mkdtemp(prefix="cairn-test-")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(spark, request):
    base = data_dir(request.param)
    return read_table(spark, base, "raw_events"), replay_dead_letters(read_table(spark, base, "bad_events"))


def _nulls_last(value):
    return (value is None, value)


def _ledger_by_hand(candidates):
    """The ledger, from a walk over all candidate rows in plain Python."""
    quarters = defaultdict(list)
    for r in candidates:
        at = r["uploaded_at"]
        quarters[dt.date(at.year, (at.month - 1) // 3 * 3 + 1, 1)].append(r)
    stored, executions, newest, lines = set(), set(), None, []
    for quarter, rows in sorted(quarters.items()):
        best = {}
        for r in rows:
            age = None if r["derived_ts"] is None else -(r["derived_ts"] - dt.datetime(1900, 1, 1)).total_seconds()
            order = (r["is_replayed"], _nulls_last(age), r["uploaded_at"], _nulls_last(r["collector_ts"]),
                     _nulls_last(r["unstruct_event"]), _nulls_last(r["contexts"]))
            if r["event_id"] not in stored and (r["event_id"] not in best or order < best[r["event_id"]][0]):
                best[r["event_id"]] = (order, r)
        late, contexts, touched, seen = 0, 0, set(), newest
        for _, r in best.values():
            found = [c for c in json.loads(r["contexts"] or "{}").get("data", []) if "/web_page/" not in (c.get("schema") or "")]
            too_old = newest is not None and (r["derived_ts"] is None or r["derived_ts"] < newest - dt.timedelta(days=10))
            late += bool(found) and too_old
            if found and not too_old:
                contexts += len(found)
                touched |= {c["data"].get("context_uuid") for c in found if "/project_context/" in c["schema"]} - {None}
                seen = max(x for x in (seen, r["derived_ts"]) if x is not None) if seen or r["derived_ts"] else None
        newest, executions = seen, executions | touched
        stored |= set(best)
        lines.append((quarter, len(best), late, contexts, len(touched), len(executions)))
    return lines


def test_quarterly_runs_match_a_walk_over_all_rows(spark, landed):
    raw, replayed = landed
    folder = _scratch()
    ledger = load_telemetry_increments(raw, replayed, folder)
    found = sorted(tuple(r) for r in ledger.collect())
    assert found == _ledger_by_hand(event_candidates(raw, replayed).collect())
    assert sum(r[1] for r in found) == stage_events(raw, replayed).count()
    files = sorted(os.path.join(p, f) for p, _, names in os.walk(folder) for f in names)
    again = load_telemetry_increments(raw, replayed, folder)
    assert sorted(tuple(r) for r in again.collect()) == found
    assert files == sorted(os.path.join(p, f) for p, _, names in os.walk(folder) for f in names)


def test_runs_add_up_to_a_full_build_and_unfinished_ones_do_not_count(spark):
    base, folder = data_dir("sf0.001"), _scratch()
    raw, replayed = read_table(spark, base, "raw_events"), replay_dead_letters(read_table(spark, base, "bad_events"))
    loads = raw.withColumn("_load", F.ntile(3).over(Window.orderBy("uploaded_at", F.xxhash64(*raw.columns)))).persist()
    on_time, parts = [], {}
    for last, stops_early in ((1, False), (2, True), (2, False), (3, False), (3, False)):
        store = EventStore(spark, folder)
        run = next_run(store, loads.filter(F.col("_load") <= last).drop("_load"), replayed)
        if stops_early:
            run.executions.count()  # leaves files that nobody reads
            continue
        before = rows_of_spark(store.table("events")) if store.runs else []
        on_time.append([r["event_id"] for r in run.added_events.filter(~run._is_late()).select("event_id").collect()])
        executions = run.executions
        untouched = {p: f for p, f in parts.items() if f == run.parts[p]}
        assert all(r["seen_in"] not in untouched for r in run.touched.select("seen_in").distinct().collect())
        parts = run.parts
        run.finish()
        assert set(before) <= set(rows_of_spark(EventStore(spark, folder).table("events")))
    assert len(EventStore(spark, folder).runs) == 4 and run.added_events.count() == 0
    events = EventStore(spark, folder).table("events")
    full = stage_events(raw, replayed)
    assert sorted(r[0] for r in events.select("event_id").collect()) == sorted(r[0] for r in full.select("event_id").collect())
    ids = spark.createDataFrame([(i,) for batch in on_time for i in batch], "event_id string")
    want = sessionize_executions(wide_events_full(events.join(ids, "event_id")))
    assert rows_of_spark(executions.select(*want.columns)) == rows_of_spark(want)
    contexts = EventStore(spark, folder).table("contexts")
    assert rows_of_spark(contexts) == rows_of_spark(explode_contexts(events.join(ids, "event_id")))


def test_one_run_equals_a_full_build(spark, landed):
    raw, replayed = landed
    run = Run(EventStore(spark, _scratch()), raw, replayed)
    full = stage_events(raw, replayed)
    assert rows_of_spark(run.events.select(*STAGED_EVENT_COLUMNS)) == rows_of_spark(full.select(*STAGED_EVENT_COLUMNS))
    want = sessionize_executions(wide_events_full(full))
    assert rows_of_spark(run.executions.select(*want.columns)) == rows_of_spark(want)


def test_a_store_without_any_rows_stays_empty(spark, landed):
    raw, replayed = landed
    folder = _scratch()
    run = Run(EventStore(spark, folder), raw.limit(0), replayed.limit(0))
    assert run.executions.count() == 0 and run.contexts.count() == 0
    run.finish()
    line = EventStore(spark, folder).runs[0]
    assert (line["events_added"], line["executions_total"], line["parts"]) == (0, 0, [])


def test_texts_of_events_are_stored_once(spark):
    base, folder = data_dir("sf0.001"), _scratch()
    run = Run(EventStore(spark, folder), read_table(spark, base, "raw_events"),
              replay_dead_letters(read_table(spark, base, "bad_events")))
    assert 0 < run.wide.count() <= run.events.count()
    run.finish()
    tables = {name: spark.read.parquet(f"{folder}/{name}/{run.folder}").columns for name in os.listdir(folder) if name != "ledger"}
    assert [name for name, columns in tables.items() if "unstruct_event" in columns] == ["events"]


def test_only_executions_that_go_on_are_merged(spark, monkeypatch):
    base, folder = data_dir("sf0.001"), _scratch()
    raw = read_table(spark, base, "raw_events")
    letters = replay_dead_letters(read_table(spark, base, "bad_events"))
    halves = raw.withColumn("_half", F.pmod(F.xxhash64("event_id"), F.lit(2))).persist()
    merged = []

    def merge(pieces, keys):
        merged.extend(r[0] for r in pieces.select("execution_id").collect())
        return merge_executions(pieces, keys)
    monkeypatch.setattr(increments, "merge_executions", merge)
    for half in (0, 1):
        run = Run(EventStore(spark, folder), halves.filter(F.col("_half") == half).drop("_half"), letters)
        run.finish()
    again = {r[0] for r in run.touched.filter("NOT is_new").select("execution_id").collect()}
    assert again and set(merged) <= again
    ids = [r[0] for r in run.executions.select("execution_id").collect()]
    assert len(ids) == len(set(ids)) > len(again)
