"""Every job that has reference SQL returns exactly the rows DuckDB computes
from the same tables, on the sf0.01 input and on the small input with odd rows."""

from __future__ import annotations

import os

import pytest

from contrail.plans import aircraft, flights, reference_sql, reference_sql_names, requests, results, streams, training
from tests.oracle import difference, duckdb_connection, duckdb_rows, spark_rows

MODULES = (flights, aircraft, training, requests, results, streams)


def job(name: str):
    for module in MODULES:
        if callable(getattr(module, name, None)):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def input_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} input")
    return path


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, fresh_warehouse, input_dir, name):
    result = job(name)(spark, input_dir)
    cols, expected = duckdb_rows(duckdb_connection(input_dir), reference_sql(name))
    assert result.columns == cols
    diff = difference(spark_rows(result), expected)
    assert not diff, diff
