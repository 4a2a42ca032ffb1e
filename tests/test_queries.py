"""Test built-in queries against their reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from rookwatch.queries.catalog import discover_queries, get_reference_sql
from tests.compare import assert_same_rows, collect_dicts, run_sql
from tests.settings import LARGE_DATA_CONF, changed

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def run_selected_queries(request, spark, folder: str) -> dict[str, Future]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            n: pool.submit(lambda q: collect_dicts(q(spark, folder)), QUERIES[n])
            for n in query_names
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_folder):
    return run_selected_queries(request, spark, sample_folder)


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_folder):
    with changed(spark, LARGE_DATA_CONF):
        return run_selected_queries(request, spark, odd_folder)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_folder):
    return run_selected_queries(request, spark, empty_folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(on_sample, sample_folder, name):
    assert_same_rows(
        on_sample[name].result(),
        run_sql(sample_folder, get_reference_sql(QUERIES[name])),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_large_data_conf(on_odd, odd_folder, name):
    expected = run_sql(odd_folder, get_reference_sql(QUERIES[name]))
    assert expected
    assert_same_rows(on_odd[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty, empty_folder, name):
    rows = on_empty[name].result()
    if name in QUERIES_WITH_SQL:
        assert_same_rows(rows, run_sql(empty_folder, get_reference_sql(QUERIES[name])))
    else:
        assert len(rows) == {"approx_band_summary": 6, "cohort_bootstrap": 3}.get(
            name, 0
        )


def test_docs_list_every_query():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)) == list(QUERIES)
