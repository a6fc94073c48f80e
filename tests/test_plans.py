"""Physical plans: no Cartesian products or nested-loop joins anywhere, Python
only where HTML is parsed, and filters pushed to the Parquet scan."""

import inspect
import os

import pytest

from cairn import datasets
from cairn.plans.warehouse import Warehouse

WRITING = {"ingest_event_stream", "stream_stage_events", "refresh_telemetry_marts", "publish_hub_metrics",
           "publish_org_activity", "reload_vector_index", "load_telemetry_increments", "land_code_items", "erase_projects"}
NAMES = sorted(n for n, f in inspect.getmembers(datasets, inspect.isfunction)
               if f.__module__ == datasets.__name__ and not n.startswith("_") and n not in WRITING)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(spark):
    Warehouse.forget_all()
    yield os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    Warehouse.forget_all()


@pytest.mark.parametrize("name", NAMES)
def test_no_nested_loops_or_row_python(spark, small, name):
    plan = _plan(getattr(datasets, name)(spark, small))
    hits = [f for f in FORBIDDEN if f in plan]
    assert not hits
    if name != "extract_page_text":
        assert "MapInPandas" not in plan


def test_incremental_read_pushes_its_filter(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(datasets.extract_since(spark, small))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan
