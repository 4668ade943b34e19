"""Compare every query that can be expressed in SQL against its DuckDB reference result."""

from functools import partial

import pytest

from soundloom import queries
from tests.support import (
    REFERENCE_SQL,
    assert_same_rows,
    run_duckdb_query,
    run_concurrently,
)


def compare(session, data_dir, name):
    assert_same_rows(
        getattr(queries, name)(session, data_dir).toArrow(),
        run_duckdb_query(data_dir, REFERENCE_SQL[name]),
    )


def run_comparisons(request, test_func, session, data_dir):
    """Run the Spark and DuckDB comparisons concurrently for the selected cases of a parametrized test."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    return run_concurrently(
        {name: partial(compare, session, data_dir, name) for name in query_names}
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_comparisons(request, test_on_the_sample_tables, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, tight, awkward_dir):
    return run_comparisons(
        request,
        test_on_awkward_tables_by_the_methods_for_large_inputs,
        tight,
        awkward_dir,
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_on_the_sample_tables(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_on_awkward_tables_by_the_methods_for_large_inputs(on_awkward, name):
    on_awkward[name].result()
