"""Values of published datasets on small hand-built inputs."""

import datetime as dt
import hashlib
import os

import pytest

from cairn.operators.relational import join_null_safe
from cairn.plans.activity import adoption_breadth, project_command_counts
from cairn.plans.calendar import calendar
from cairn.plans.commands import command_arguments, command_flags, command_plugin_executions
from cairn.plans.community import contributions, ecosystem_contributions, resolve_identities
from cairn.plans.metering import SCHEDULE_KEY, schedule_frequency
from cairn.plans.staging import stage_chat_members
from cairn.sources.files import list_versions, read_current, write_new_version


def test_null_keys_join(spark):
    left = spark.createDataFrame([(None, "x", 1), ("a", "x", 2), ("b", None, 3)], "k string, l string, v int")
    right = spark.createDataFrame([(None, "x", 10), ("b", None, 30)], "k string, l string, w int")
    rows = {r["v"]: r["w"] for r in join_null_safe(left, right, ["k", "l"], "left").collect()}
    assert rows == {1: 10, 2: None, 3: 30}


def test_environment_flag_needs_the_option_in_the_command_itself(spark):
    rows = [("--environment=prod run tap-a target-b", "ferry run"), ("run --environment=prod tap-a", "ferry run")]
    args = command_arguments(spark.createDataFrame(rows, "command string, command_category string"))
    found = {r["command"]: r["is_os_feature_environments"] for r in command_flags(args).collect()}
    assert found == {rows[0][0]: False, rows[1][0]: True}


def test_schedules_without_a_project_keep_their_runs(spark):
    runs = spark.createDataFrame([(*[None] * len(SCHEDULE_KEY), dt.datetime(2024, 1, 2, 3), "e1")],
                                 ", ".join(f"{k} string" for k in SCHEDULE_KEY) + ", started_at timestamp_ntz, execution_id string")
    schedules = runs.select(*SCHEDULE_KEY).limit(0)
    rows = {r["date_day"]: r["runs"] for r in schedule_frequency(runs, schedules, "2024-01-03").collect()}
    assert rows == {dt.date(2024, 1, 2): 1, dt.date(2024, 1, 3): 0}


def test_two_repository_ids_of_one_name_do_not_double_items(spark):
    items = spark.createDataFrame(
        [("github", 1, "issue", "o", "tap-a", 7, dt.datetime(2024, 1, 1), "open", False)],
        "platform string, item_id long, item_type string, org string, repo string, author_id long, created_at timestamp_ntz,"
        " state string, is_bot boolean")
    connectors = spark.createDataFrame([("github", "o/tap-a", "extractor", "https://x/o/tap-a")] * 2,
                                       "platform string, full_name string, connector_type string, repo_url string")
    catalog = spark.createDataFrame([("https://x/O/tap-a/", True)], "repo string, is_default boolean")
    rows = ecosystem_contributions(items, connectors, catalog).collect()
    assert len(rows) == 1 and rows[0]["is_catalog_listed"] and rows[0]["is_default"]


def test_calendar_names_weeks_and_fiscal_periods(spark):
    events = spark.createDataFrame([(dt.datetime(2024, 2, 29, 5),)], "uploaded_at timestamp_ntz")
    days = calendar(events)
    r = days.where("date_day = '2024-03-03'").first()
    assert (r["day_name"], r["day_of_week"], r["month_name"], r["quarter_name"]) == ("Sun", 1, "March", "2024-Q1")
    assert (r["fiscal_quarter_name"], r["fiscal_quarter_name_fy"], r["fiscal_month_name_fy"]) == ("2025-Q1", "FY25-Q1", "FY25-Mar")
    assert (r["first_day_of_fiscal_year"], r["last_day_of_fiscal_year"]) == (dt.date(2024, 2, 1), dt.date(2025, 1, 31))
    # Mondays after Thursday 1 February up to Sunday 3 March: 5, 12, 19 and 26 February.
    assert r["week_of_fiscal_year"] == 5 and r["week_of_year"] == 10
    assert days.selectExpr("max(date_day)").first()[0] == dt.date(2064, 2, 28)


def test_command_counts_are_weighted_and_never_null(spark):
    rows = [("p", "run", 0, 3), ("p", "run", None, 2), ("p", "RUN", 0, 9), ("q", None, 1, 1)]
    got = {r["project_id"]: r for r in project_command_counts(
        spark.createDataFrame(rows, "project_id string, verb string, exit_code long, event_count long")).collect()}
    assert (got["p"]["run_count_all"], got["p"]["run_count_success"], got["p"]["add_count_all"]) == (5, 3, 0)
    assert got["q"]["run_count_all"] == 0


def test_versions_are_found_by_uri_and_without_a_commit_they_do_not_count(spark, tmp_path):
    target = f"file://{tmp_path}/table"
    assert read_current(spark, target) is None
    write_new_version(spark.range(1), target)
    write_new_version(spark.range(2), target)
    (tmp_path / "table" / "v=9").mkdir()
    assert list_versions(target) == [1, 2] and read_current(spark, target).count() == 2


def test_tables_are_packed_with_zstd_and_texts_are_not(spark, tmp_path):
    table, texts = str(tmp_path / "table"), str(tmp_path / "texts")
    write_new_version(spark.range(3), table)
    write_new_version(spark.range(3).selectExpr("string(id)"), texts, fmt="text")
    names = [f for folder in (table, texts) for f in os.listdir(f"{folder}/v=1") if f.startswith("part-")]
    assert {f.split(".", 1)[1] for f in names} == {"zstd.parquet", "txt"}


def test_plugins_of_a_command_without_a_category_are_kept(spark):
    runs = spark.createDataFrame([("e1", "elt tap-a target-b", None, 1), ("e2", "run tap-a mask:x target-b", "ferry run", 2),
                                  ("e3", None, "ferry run", 1), ("e4", None, None, 1)],
                                 "execution_id string, command string, command_category string, event_count long")
    catalog = spark.createDataFrame([("tap-a", "extractors"), ("target-b", "loaders")], "name string, plugin_type string")
    words = spark.createDataFrame([("plugin_name", "tap-a")], "category string, value string")
    found = sorted((r["execution_id"], r["plugin_position"], r["plugin_name"], r["plugin_command"], r["plugin_type"])
                   for r in command_plugin_executions(runs, catalog, words).collect())
    assert found == [("e1", 0, "tap-a", None, "extractors"), ("e1", 1, None, None, "loaders"),
                     ("e2", 0, "tap-a", None, "extractors"), ("e2", 1, None, "x", "mappers"), ("e2", 2, None, None, "loaders")]


def test_mail_addresses_lose_all_white_space_around_them(spark):
    rows = [("m", "n", ("\t Ann@Post.example\n", None), False, False, 0, dt.datetime(2024, 1, 1))]
    members = spark.createDataFrame(rows, "id string, name string, profile struct<email: string, title: string>, is_bot boolean,"
                                          " deleted boolean, updated long, _sdc_batched_at timestamp_ntz")
    row = stage_chat_members(members).first()
    assert (row["email_domain"], row["email_hash"]) == ("post.example", hashlib.md5(b"ann@post.example").hexdigest())


def test_a_repository_without_a_visibility_is_not_public(spark):
    at = dt.datetime(2024, 1, 1)
    items = spark.createDataFrame([("github", i, "issue", "o", name, "u", 7, "a", "open", at, None, None, 0, False) for i, name in enumerate("abcd")],
                                  "platform string, item_id long, item_type string, org string, repo string, html_url string, author_id long,"
                                  " author_login string, state string, created_at timestamp_ntz, closed_at timestamp_ntz,"
                                  " merged_at timestamp_ntz, comments long, is_bot boolean")
    repos = spark.createDataFrame([("github", "o/a", "public"), ("github", "o/b", None), ("github", "o/c", "private")],
                                  "platform string, full_name string, visibility string")
    found = contributions(items, repos, resolve_identities(items)).collect()
    assert sorted(r["repo"] for r in found) == ["a", "d"]


def test_breadth_has_no_days_after_the_reporting_date(spark):
    activity = spark.createDataFrame([(dt.date(2023, 2, 5), "p", "singer")], "activity_date date, project_id string, category string")
    assert adoption_breadth(activity, "2015-01-01").count() == 0
    days = adoption_breadth(activity, "2023-02-06").collect()
    assert sorted(r["date_day"] for r in days) == [dt.date(2023, 2, 5), dt.date(2023, 2, 6)]
