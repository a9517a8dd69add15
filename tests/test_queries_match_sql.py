"""Tests that each query with a SQL equivalent returns the same columns, types and rows as that SQL in DuckDB."""

import pytest

from cabstand.catalog import all_queries, equivalent_sql
from tests.support import assert_same_rows, raw, run_sql, write_datasets

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}
SIZE_DEPENDENT = [
    "assign_trip_ids",
    "bulk_load_csv",
    "insert_missing_trips",
    "merge_trip_amendments",
    "refund_pairs",
    "replace_trip_month",
    "report_date_coverage",
    "request_distance_histograms",
    "request_kpis",
    "request_previews",
    "roll_forward_trips",
    "top_routes",
    "trip_report",
    "trip_version_history",
]


def check(spark, name, data_dir):
    actual = QUERIES_WITH_SQL[name](spark, data_dir).toArrow()
    expected = run_sql(equivalent_sql(QUERIES_WITH_SQL[name]), data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, name, data_dir):
    check(spark, name, data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_input_plan_matches_sql(spark, name, awkward, as_if_huge):
    check(spark, name, awkward)


@pytest.fixture(scope="module")
def overcrowded(tmp_path_factory):
    """Write datasets whose February batch has a complete trip with a passenger count that overflows a 32-bit integer."""
    rows = [raw(1), raw(2, "2025-02-01 08:00", month="2025-02", passengers=3e9)]
    return write_datasets(tmp_path_factory.mktemp("overcrowded"), raw_trips=rows)
