"""Re-runs, split loads and stream restarts leave the same tables."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cairn import datasets
from cairn.plans.catalog import CATALOG_CHECK_COLUMNS, apply_load
from cairn.plans.staging import (apply_batch, quarantine_invalid, raw_upsert, replay_dead_letters,
                                 stage_events)
from cairn.sources.files import list_versions, read_current, write_new_version
from cairn.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def _scratch():
    return tempfile.mkdtemp(prefix="cairn-test-")


def test_catalog_load_reapplied_changes_nothing(spark):
    cols = [c for c in CATALOG_CHECK_COLUMNS if c != "id"]
    schema = ", ".join(f"{c} string" if c != "is_default" else "is_default boolean" for c in CATALOG_CHECK_COLUMNS)
    load1 = spark.createDataFrame([("a", "n", None, "v", "extractors", None, "u1", None, None, True, None),
                                   ("b", "m", None, "v", "loaders", None, "u2", None, None, False, None)], schema)
    load2 = spark.createDataFrame([("a", "n", None, "v", "extractors", None, "u9", None, None, True, None)], schema)
    h1 = apply_load(None, load1, "id", "2024-01-01 00:00:00", cols)
    h2 = apply_load(h1, load2, "id", "2024-02-01 00:00:00", cols)
    h3 = apply_load(h2, load2, "id", "2024-02-01 00:00:00", cols)
    assert rows_of_spark(h2) == rows_of_spark(h3)
    got = sorted((r["id"], r["pip_url"], str(r["valid_from"])[:10], str(r["valid_to"])[:10]) for r in h2.collect())
    assert got == [("a", "u1", "2024-01-01", "2024-02-01"), ("a", "u9", "2024-02-01", "None"),
                   ("b", "u2", "2024-01-01", "2024-02-01")]


def test_batch_upserts_equal_the_final_state_and_reapply_is_harmless(spark, sf001):
    members = read_table(spark, sf001, "chat_members")
    final = raw_upsert(members)
    stored = None
    for b in sorted(r[0] for r in members.select("_sdc_batched_at").distinct().collect()):
        batch = members.filter(F.col("_sdc_batched_at") == F.lit(b))
        stored = apply_batch(stored, batch)
        stored = spark.createDataFrame(stored.collect(), members.schema)
        again = apply_batch(stored, batch)
        assert rows_of_spark(again) == rows_of_spark(stored)
    assert rows_of_spark(stored.select(*final.columns)) == rows_of_spark(final)


def _loads(table, parts=3):
    """The rows in several loads, in order of load time, with some rows of each load at another's time."""
    number = F.ntile(parts).over(Window.orderBy("uploaded_at", F.xxhash64(*table.columns)))
    return table.withColumn("_load", number).persist()


def test_a_second_publish_updates_the_stored_feed(spark):
    base, feed = data_dir("sf0.001"), _scratch()
    first = rows_of_spark(datasets.company_feed_upsert(spark, base, feed=feed))
    columns = datasets.company_feed_upsert(spark, base, feed=feed).columns
    other = spark.createDataFrame([("made-up.example", *[None] * (len(columns) - 1))],
                                  read_current(spark, feed).schema)
    write_new_version(read_current(spark, feed).unionByName(other), feed)
    again = datasets.company_feed_upsert(spark, base, feed=feed)
    assert len(list_versions(feed)) == 4
    assert rows_of_spark(again.filter("domain <> 'made-up.example'")) == first and again.count() == len(first) + 1
