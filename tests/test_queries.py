"""Check that each catalog query with a SQL equivalent returns the same columns and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linemill.plans import catalog
from linemill.storage import scratch
from tests.awkward_data import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, write_warehouse

QUERIES = {
    name: query
    for name, query in catalog.get_queries().items()
    if catalog.get_equivalent_sql(query)
}
CASES = [
    (warehouse, name)
    for warehouse in ("sample", "awkward", "empty")
    for name in QUERIES
]


@pytest.fixture(scope="module")
def warehouses(spark, data_dir, tmp_path_factory):
    """Return a session and directory per warehouse. The edge-case one uses large-data settings."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)
    return {
        "sample": (spark.newSession(), str(data_dir / "sf0.001")),
        "awkward": (
            large_data_session,
            write_warehouse(
                tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
            ),
        ),
        "empty": (
            spark.newSession(),
            write_warehouse(tmp_path_factory.mktemp("empty")),
        ),
    }


@pytest.fixture(scope="module")
def comparisons(request, warehouses):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def compare_with_sql(warehouse, name):
        session, warehouse_dir = warehouses[warehouse]
        with scratch.scope(session):
            result_df = QUERIES[name](session, warehouse_dir)
            assert_matches_sql(
                result_df, catalog.get_equivalent_sql(QUERIES[name]), warehouse_dir
            )

    selected_cases = [
        (item.callspec.params["warehouse"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("warehouse", "name"), CASES)
def test_query_matches_equivalent_sql(comparisons, warehouse, name):
    comparisons[warehouse, name].result()
