"""Fixtures that precompute the results of the queries under test.

Planning dominates query time on small tables, so running several concurrently is much faster.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyweir import catalog
from tallyweir.streaming.backfill import MIN_DELIVERIES


def _get_query_name(test):
    marker = test.get_closest_marker("query")
    return marker and marker.args[0]


@pytest.fixture(scope="session")
def query_runs(request, spark, data_dir):
    query_names = dict.fromkeys(
        filter(None, map(_get_query_name, request.session.items))
    )
    queries = catalog.discover_queries()
    # With three deliveries, every job has a batch that both reads the previous batch's state
    # and writes state for the next.
    default_deliveries = 3 if Path(data_dir).name.startswith("awkward") else 1
    spark.conf.set(
        MIN_DELIVERIES, request.config.getoption("--deliveries") or default_deliveries
    )
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {
            name: pool.submit(queries[name], spark, data_dir) for name in query_names
        }
    yield futures
    spark.conf.unset(MIN_DELIVERIES)


@pytest.fixture
def result(request, query_runs):
    """Return the result of the query named by the test's `query` marker, run on `data_dir`."""
    return query_runs[_get_query_name(request.node)].result()
