"""Parity tests for every job that has a reference SQL statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest

from coilwatch import catalog, statements
from coilwatch.operators.skew import MAX_GROUP_ROWS_CONF_KEY
from tests.markets import write_edge_case_market
from tests.support import assert_tables_equal, run_sql

JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if name in statements.names()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""
    data_dirs = {"awkward": write_edge_case_market(tmp_path_factory.mktemp("data"))}
    with suppress(pytest.skip.Exception):
        data_dirs["sample"] = request.getfixturevalue("sample_market")

    def compare(market: str, name: str) -> None:
        session = spark.newSession()
        if market == "awkward":
            session.conf.set(MAX_GROUP_ROWS_CONF_KEY, "3")
        expected = run_sql(name, data_dirs[market])
        assert expected.num_rows, "two empty results would prove nothing"
        assert_tables_equal(JOBS[name](session, data_dirs[market]), expected)

    cases = [
        (item.callspec.params["market"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            case: pool.submit(compare, *case) for case in cases if case[0] in data_dirs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("market", ["sample", "awkward"])
def test_job_matches_reference_sql(comparisons, market, name):
    if (market, name) not in comparisons:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    comparisons[market, name].result()
