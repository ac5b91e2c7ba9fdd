"""Compare queries with their SQL definitions on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chairside.catalog import get_all_queries
from chairside.definitions import build_sql_definition
from chairside.sources.schemas import TABLE_SCHEMAS
from tests.odd_data import write_edge_case_tables
from tests.support import LARGE_DATA_CONFIG, assert_matches_sql, save_tables, settings

QUERIES = get_all_queries()

# These have no SQL definition: they parse files, chain jobs, approximate or train models. Each is tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_active_clients",
    "approx_gap_quantiles",
    "approx_heavy_clients",
    "client_segments",
    "client_value_model",
    "erase_clients",
    "holt_winters_forecast",
    "ingest_workbooks",
    "no_show_model",
    "outreach_by_future_value",
    "overall_outreach_lift",
    "profile_exports",
    "reconcile_retention_summaries",
    "refresh_warehouse",
    "return_model",
    "scan_workbooks",
    "split_merged_namesakes",
    "stream_workbook_ingest",
    "upcoming_no_show_risk",
}
SQL_DEFINITIONS = {
    name: name for name in QUERIES if name not in QUERIES_WITHOUT_SQL
} | {
    "dim_stylists": "stylist_activity",
    "stream_booking_calendar": "booking_calendar",
    "stream_cancellation_rebooking": "cancellation_rebooking",
    "stream_daily_revenue": "daily_revenue",
    "stream_overdue_regulars": "overdue_regulars",
    "stream_visits": "client_visits",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark, medium_data, tmp_path_factory):
    """Return a future for each selected query's SQL comparison on one dataset. They are small, so run concurrently."""
    tmp_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "odd":
        data_dir, spark_conf = (
            write_edge_case_tables(tmp_dir, seed=1),
            LARGE_DATA_CONFIG,
        )
    elif request.param == "empty":
        data_dir, spark_conf = (
            save_tables(tmp_dir, **dict.fromkeys(TABLE_SCHEMAS, [])),
            {},
        )
    else:
        data_dir, spark_conf = medium_data, {}

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir).drop("public_label"),
            SQL_DEFINITIONS[name],
            data_dir,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with settings(spark, spark_conf), ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in query_names}


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_queries_without_sql_handle_empty_tables(spark, tmp_path, name):
    empty_data_dir = save_tables(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []))
    expected_row_counts = {
        "ingest_workbooks": 4,
        "erase_clients": 12,
        "overall_outreach_lift": 1,
        "refresh_warehouse": 23,
    }
    assert QUERIES[name](spark, empty_data_dir).count() == expected_row_counts.get(
        name, 0
    )


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        build_sql_definition("no_such_query")
