"""Test that queries match their reference SQL, where it exists, and that all queries handle empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from lotledger.catalog import discover_queries
from lotledger.sql_files import load_sql, list_sql_names
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
SQL_NAMES = list_sql_names()
CASES = [
    (name, data)
    for name in QUERIES
    if name in SQL_NAMES
    for data in ("given", "awkward")
]
CASES += [(name, "empty") for name in QUERIES]


def check(spark: SparkSession, name: str, data_dir: str, has_rows: bool) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if name in SQL_NAMES:
        row_count = assert_matches_sql(result_df, load_sql(name), data_dir)
        assert row_count > 0 or not has_rows
    elif name.endswith("_index"):
        assert [row.price_index for row in result_df.collect()] == [100.0] + [None] * 23
    elif name == "warehouse_catalog":
        assert {
            row.row_count
            for row in result_df.collect()
            if row.table_name != "dim_dates"
        } == {0}
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data): pool.submit(
            check, spark, name, request.getfixturevalue(f"{data}_dir"), data != "empty"
        )
        for name, data in ((case["name"], case["data"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query(checks, name, data):
    checks[name, data].result()
