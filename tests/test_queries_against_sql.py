"""Check that each named query returns the same result as its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from radiolog import catalog
from tests import awkward
from tests.compare import assert_matches_sql

QUERIES = catalog.discover_queries()
QUERIES_WITH_SQL = sorted(filter(catalog.has_sql, QUERIES))


@pytest.fixture(scope="module")
def folders(sample_tables, awkward_tables, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(sample_tables / "sf0.01"),
        "awkward": awkward_tables,
        "empty": awkward.write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently because small queries leave most cores idle."""

    def compare(tables: str, name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folders[tables]), folders[tables], name)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_query_without_sql_is_empty_on_empty_tables(spark, folders, name):
    assert QUERIES[name](spark, folders["empty"]).collect() == []
