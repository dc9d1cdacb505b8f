"""Check that every query with reference SQL returns the same rows as that SQL."""

import importlib
import inspect
import pkgutil

import pytest

import starcast.plans
from tests.support import assert_same_rows, collect_rows, run_sql


def _queries_with_sql():
    """Yield a test case for each function `name` whose companion `_sql` module defines `NAME`."""
    for module_info in pkgutil.iter_modules(starcast.plans.__path__, "starcast.plans."):
        if module_info.name.endswith("_sql"):
            sql_module = importlib.import_module(module_info.name)
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(module, inspect.isfunction):
                if sql := getattr(sql_module, name.upper(), None):
                    yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def results(request, spark, pool):
    """Submit the queries of all selected tests and return futures keyed by query and dataset."""

    def run_query(query, data_dir):
        df = query(spark, data_dir)
        return df.columns, collect_rows(df)

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in selected]
    return {
        (case["query"], case["data"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }


@pytest.mark.parametrize("data", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(request, results, query, sql, data):
    expected = run_sql(request.getfixturevalue(data), sql)
    columns, rows = results[query, data].result()
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
