"""Check that each query with a reference SQL statement returns the same rows as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from heliofleet import queries
from tests.support import assert_same_rows, run_sql

QUERIES = queries.get_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark, any_fleet) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single query on this little data leaves most cores idle."""
    selected_names = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if "results" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda name=name: QUERIES[name](spark, any_fleet).toArrow()
            )
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, any_fleet, name):
    expected = run_sql(SQL_STATEMENTS[name], any_fleet)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
