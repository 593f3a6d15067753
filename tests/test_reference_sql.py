"""Every ready-made job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from tickforge.plans import catalog
from tickforge.plans.reference_sql import all_reference_sql

from .conftest import assert_same_rows, data_dir, duckdb_rows

REFERENCE = all_reference_sql()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, name, dataset):
    root = data_dir(dataset)
    df = getattr(catalog, name)(spark, root)
    expected = duckdb_rows(root, REFERENCE[name])
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, f"{name} on {dataset}")
