"""Tests that every query with a SQL equivalent returns the same columns and rows in Spark and DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from wickline.plans import (
    accuracy,
    accuracy_sql,
    dashboard,
    dashboard_sql,
    features,
    features_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    streams,
    streams_sql,
)

MODULES = {
    ingest: ingest_sql,
    history: history_sql,
    features: features_sql,
    accuracy: accuracy_sql,
    dashboard: dashboard_sql,
    streams: streams_sql,
}
QUERIES = {
    name: (query, getattr(sql_module, name.upper()))
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
}
# Loading a folder without CSV files is an error, which test_history_csv covers.
CASES = [
    (dataset, name)
    for dataset in ("medium_data", "awkward_data", "empty_data")
    for name in QUERIES
    if (dataset, name) != ("empty_data", "history_load")
]


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def compare(data_dir: str, name: str) -> None:
        query, sql = QUERIES[name]
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["data"], case["name"]): pool.submit(
            compare, request.getfixturevalue(case["data"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()
