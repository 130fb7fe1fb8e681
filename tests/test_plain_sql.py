"""Check that each query with a plain SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from claimlens.catalog import QUERY_PACKAGES, get_package_queries
from claimlens.plain_sql import load_sql
from tests.compare import assert_same_table, run_sql_to_arrow

EXACT_QUERIES = {
    name: query
    for package in QUERY_PACKAGES
    if package not in ("plans.estimates", "models")
    for name, query in get_package_queries(package).items()
    # These two queries report on their output files, which are covered by test_exports.py.
    if name not in ("dashboard_csv_export", "ordered_report_pack")
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, sharded, data_dir, awkward_dir, empty_dir):
    """Yield the dataset directory and a future per selected query. Small jobs mostly wait, so run them concurrently."""
    session, dataset_dir = {
        "sample": (spark, str(data_dir / "sf0.01")),
        "awkward": (sharded, awkward_dir),
        "empty": (spark, empty_dir),
    }[request.param]
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames
    )

    def run_query(name):
        return EXACT_QUERIES[name](session, dataset_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield dataset_dir, {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(runs, name):
    dataset_dir, futures = runs
    assert_same_table(
        futures[name].result(), run_sql_to_arrow(load_sql(name), dataset_dir)
    )


@pytest.mark.parametrize(
    "other",
    [
        {"id": [1, 3], "x": [0.5, None]},
        {"id": [1, 2], "x": [0.500001, None]},
        {"id": [1, 2], "x": [0.5, 0.0]},
        {"id": [1, 2, 2], "x": [0.5, None, None]},
        {"id": [1.0, 2.0], "x": [0.5, None]},
    ],
)
def test_assert_same_table_detects_value_row_count_and_type_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"id": [2, 1], "x": [None, 0.5]}), pa.table(other))
