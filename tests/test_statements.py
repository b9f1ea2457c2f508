"""Verify that every query with an exact result matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.support import LARGE_DATA_CONF, assert_matches_sql, get_data_dir
from tillhouse import catalog, specs
from tillhouse.session import settings
from tillhouse.sources.scratch import scratch_scope

QUERIES = catalog.queries()
STATEMENTS = specs.load_statements()


@pytest.fixture(scope="module", params=["shop", "awkward", "empty"])
def comparisons(request, shared_session, awkward_snapshot, empty_snapshot):
    """Run the selected comparisons on one snapshot concurrently, since no single query saturates the cores.

    The edge-case ("awkward") snapshot uses the large-table execution paths and a non-UTC session time zone.
    """
    data_dir, conf = {
        "shop": (get_data_dir("sf0.01"), {}),
        "awkward": (
            awkward_snapshot,
            LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/New_York"},
        ),
        "empty": (empty_snapshot, {}),
    }[request.param]

    def compare(name):
        with scratch_scope():
            assert_matches_sql(
                QUERIES[name](shared_session, data_dir), STATEMENTS[name], data_dir
            )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with settings(shared_session, conf), ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(inheritable_thread_target(shared_session)(compare), name)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
