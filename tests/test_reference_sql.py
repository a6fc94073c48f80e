"""Every dataset with reference SQL equals that SQL's result on the sf0.01 tables."""

import pytest

from cairn import datasets
from cairn.plans.sql import reference_sql
from tests.compare import duck, rows_of_duck, rows_of_spark

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_dataset_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(datasets, name)(spark, sf001)
    expected = rows_of_duck(duck(sf001), sql, df.columns)
    actual = rows_of_spark(df)
    assert len(actual) == len(expected)
    mismatched = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not mismatched, mismatched[:3]
