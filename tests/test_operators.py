"""Custom operators against brute-force versions on small hand-built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cairn.operators.grouping import activity_runs, latest_per_key, rolling_counts
from cairn.operators.relational import range_join
from cairn.plans.activity import active_runs, activity_lifecycle, growth_accounting
from cairn.plans.catalog import type2_history


def d(s):
    return dt.date.fromisoformat(s)


def test_rolling_distinct_matches_brute_force(spark):
    rng = random.Random(7)
    start = d("2024-01-01")
    rows = [(f"p{rng.randrange(12)}", start + dt.timedelta(days=rng.randrange(90))) for _ in range(150)]
    rows += [("p0", start), ("p0", start)]  # repeated rows
    df = spark.createDataFrame(rows, "entity string, day date")
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(d("2024-01-10")), F.lit(d("2024-04-30")))).alias("date_day"))
    odd = F.col("entity").isin("p1", "p3", "p5")
    got = {r["date_day"]: r for r in rolling_counts(df, ["entity"], "day", spine, {"n": (28, F.lit(True)), "m": (3, odd)}).collect()}
    for k in range(0, 112):
        day = d("2024-01-10") + dt.timedelta(days=k)
        assert got[day]["n"] == len({e for e, a in rows if day - dt.timedelta(days=28) <= a <= day}), day
        assert got[day]["m"] == len({e for e, a in rows if e in ("p1", "p3", "p5") and day - dt.timedelta(days=3) <= a <= day}), day


def test_rolling_count_with_spine_matches_brute_force(spark):
    rows = [("a", d("2024-01-01")), ("a", d("2024-01-30")), ("b", d("2024-01-31")), ("b", d("2024-03-15"))]
    df = spark.createDataFrame(rows, "entity string, day date")
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(d("2023-12-25")), F.lit(d("2024-04-20")))).alias("date_day"))
    got = {r["date_day"]: r["n"] for r in rolling_counts(df, ["entity"], "day", spine, {"n": (7, F.lit(True))}).collect()}
    for day, n in got.items():
        assert n == len({e for e, a in rows if day - dt.timedelta(days=7) <= a <= day})


def test_activity_runs_merge_touching_windows(spark):
    df = spark.createDataFrame([("p", d("2024-01-01")), ("p", d("2024-01-30")), ("q", d("2024-01-01")),
                                ("q", d("2024-01-31"))], "project_id string, activity_date date")
    runs = {(r["project_id"], r["run_start"]): r["run_end"]
            for r in activity_runs(df, ["project_id"], "activity_date", 28).collect()}
    assert runs == {("p", d("2024-01-01")): d("2024-02-27"), ("q", d("2024-01-01")): d("2024-01-29"),
                    ("q", d("2024-01-31")): d("2024-02-28")}


def test_lifecycle_flags_and_cut(spark):
    df = spark.createDataFrame([("q", d("2024-01-01")), ("q", d("2024-01-31"))], "project_id string, activity_date date")
    rows = {r["date_day"]: r for r in activity_lifecycle(active_runs(df, "2024-02-10")).collect()}
    assert rows[d("2024-01-01")]["is_added"]
    assert rows[d("2024-01-29")]["is_last_active"]
    assert d("2024-01-30") not in rows
    assert rows[d("2024-01-31")]["is_reactivated"]
    assert max(rows) == d("2024-02-10") and not rows[d("2024-02-10")]["is_last_active"]


def test_lifecycle_matches_brute_force(spark):
    rng = random.Random(3)
    acts = sorted({(f"p{rng.randrange(5)}", d("2024-01-01") + dt.timedelta(days=rng.randrange(120)))
                   for _ in range(40)})
    df = spark.createDataFrame(acts, "project_id string, activity_date date")
    as_of = d("2024-04-15")
    got = {(r["project_id"], r["date_day"]): r for r in activity_lifecycle(active_runs(df, as_of.isoformat())).collect()}

    def active(p, day):
        return any(q == p and day - dt.timedelta(days=28) <= a <= day for q, a in acts)
    want = set()
    for p in {p for p, _ in acts}:
        first = min(a for q, a in acts if q == p)
        day = first
        while day <= as_of:
            if active(p, day):
                want.add((p, day))
                r = got[(p, day)]
                assert r["is_added"] == (day == first)
                assert r["is_reactivated"] == (day != first and not active(p, day - dt.timedelta(days=1)))
                assert r["is_last_active"] == (not active(p, day + dt.timedelta(days=1)))
            day += dt.timedelta(days=1)
    assert set(got) == want


def test_growth_accounting_statuses(spark):
    df = spark.createDataFrame([("p", d("2024-01-15")), ("p", d("2024-03-20"))],
                               "project_id string, activity_date date")
    runs = active_runs(df, "2024-04-30")
    g = {r["month_start"]: r["status"] for r in growth_accounting(runs, "2024-04-30").collect()}
    assert g[d("2024-01-01")] == "added"
    assert g[d("2024-02-01")] == "churned"
    assert g[d("2024-03-01")] == "reactivated"
    assert g[d("2024-04-01")] == "churned"


def test_range_join_matches_nested_loop(spark):
    rng = random.Random(11)
    ranges = []
    for i in range(40):
        s = rng.randrange(0, 2 ** 32 - 2 ** 20)
        ranges.append((i, s, s + rng.choice([0, 255, 65535, 2 ** 18, 2 ** 20])))
    points = [(j, rng.choice([r[1] for r in ranges]) + rng.randrange(0, 300)) for j in range(300)]
    points += [(900, 0), (901, 2 ** 32 - 1)]
    r = spark.createDataFrame(ranges, "rid int, start_ip long, end_ip long")
    p = spark.createDataFrame(points, "pid int, ip long")
    got = sorted((x["pid"], x["rid"]) for x in range_join(p, "ip", r, "start_ip", "end_ip").collect())
    want = sorted((pid, rid) for pid, ip in points for rid, s, e in ranges if s <= ip <= e)
    assert got == want


def test_latest_per_key_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("b", None), ("b", 2)], "k string, v int")
    got = sorted((r["k"], r["v"]) for r in latest_per_key(df, ["k"], [F.col("v").desc_nulls_last()]).collect())
    assert got == [("a", 3), ("b", 2)]


def test_type2_history_opens_closes_and_reopens(spark):
    rows = [("x", "2024-01-01", "a"), ("x", "2024-01-02", "a"), ("x", "2024-01-03", "b"),
            ("y", "2024-01-01", "c"), ("y", "2024-01-03", "c"), ("z", "2024-01-02", None)]
    df = spark.createDataFrame(rows, "id string, load string, v string").withColumn("load", F.col("load").cast("date"))
    hist = sorted((r["id"], str(r["valid_from"]), str(r["valid_to"]))
                  for r in type2_history(df, ["id"], "load", ["v"]).collect())
    assert hist == [("x", "2024-01-01", "2024-01-03"), ("x", "2024-01-03", "None"),
                    ("y", "2024-01-01", "2024-01-02"), ("y", "2024-01-03", "None"),
                    ("z", "2024-01-02", "2024-01-03")]
