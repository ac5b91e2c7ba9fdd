"""Tests for build validation, deduplication and reconciliation. All names are fictional."""

from collections import Counter
from datetime import date

import pytest

from chairside.ingest.layouts import TRANSACTIONS
from chairside.quality.loads import deduplicate_exports, load_deltas
from chairside.quality.queries import get_build_verdict, reconcile_retention_summaries
from chairside.quality.reconciliation import (
    SUMMARY_LAYOUTS,
    reconcile_retention,
    reconcile_services,
)
from chairside.settings import AS_OF, Band, CheckBands
from chairside.sources.tables import read_table
from tests.exports import make_grid_rows, report, make_ticket_line
from tests.support import (
    make_service_lines_df,
    make_regular_client_sales,
    sale,
    save_tables,
    table,
    collect_sorted_tuples,
)


def test_bounds_are_inclusive_and_every_check_is_reported(spark, tmp_path):
    data_dir = save_tables(
        tmp_path,
        raw_transactions=[
            *make_regular_client_sales("a", [30, 30], 100),
            sale(None, AS_OF),
        ],
    )
    assert get_build_verdict(
        spark, data_dir, bands=CheckBands(Band(4, 4), Band(200, 200), Band(1, 1))
    ).usable
    verdict = get_build_verdict(
        spark, data_dir, bands=CheckBands(Band(5), Band(0, 199.99), Band(1))
    )
    assert len(verdict.results) == 7
    assert verdict.failed == ["transaction_rows", "total_revenue"]


def test_null_total_revenue_fails_validation(spark, tmp_path):
    data_dir = save_tables(tmp_path, raw_transactions=[sale("a", AS_OF, None)] * 2)
    assert get_build_verdict(
        spark, data_dir, bands=CheckBands(Band(0), Band(0), Band(0))
    ).failed == ["total_revenue"]


def make_sales_per_load(client, *load_months):
    return [
        sale(client, "2026-01-15", None, load_date=date(2026, month, 1))
        for month in load_months
    ]


def test_deduplication_keeps_duplicates_only_from_earliest_load(spark):
    lines_df = table(
        spark,
        "raw_transactions",
        make_sales_per_load("twice", 2, 2, 3, 3)
        + make_sales_per_load("late", 3, 3, 3, 5)
        + make_sales_per_load(None, 2, 3, 5),
    )
    deduplicated_df = deduplicate_exports(lines_df)
    assert Counter(
        (row.client_id, row.load_date.month) for row in deduplicated_df.collect()
    ) == {
        ("twice", 2): 2,
        ("late", 3): 3,
        (None, 2): 1,
    }
    assert collect_sorted_tuples(
        deduplicate_exports(deduplicated_df)
    ) == collect_sorted_tuples(deduplicated_df)
    assert [row[1:] for row in collect_sorted_tuples(load_deltas(lines_df))] == [
        (3, None, None, 0, 0),
        (6, 3, 1.0, 6, 3),
        (2, -4, -4 / 6, 2, 2),
    ]


def test_deduplication_raises_on_null_load_date(spark):
    with pytest.raises(Exception, match="no load_date"):
        deduplicate_exports(
            table(spark, "raw_transactions", [sale("a", AS_OF, load_date=None)])
        ).collect()


def test_deduplication_scans_source_once(spark, small_data):
    deduplicated_df = deduplicate_exports(
        read_table(spark, small_data, "raw_transactions")
    )
    deduplicated_df.collect()
    final_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_service_reconciliation_uses_one_percent_tolerance(spark):
    lines_df = make_service_lines_df(
        spark,
        [
            sale("a", AS_OF, price, item=item)
            for item, price in (("A", 101), ("B", 101.01), ("C", None))
        ],
    )
    summaries_df = table(
        spark,
        "raw_services",
        [
            {"service_name": name, "addon_sales": 100}
            for name in ("A", "B", "Total", None)
        ],
    )
    verdicts = collect_sorted_tuples(
        reconcile_services(lines_df, summaries_df), "service_name", "verdict"
    )
    assert verdicts == [
        ("A", "match"),
        ("B", "mismatch"),
        ("C", "lines_only"),
        ("Total", "summary_only"),
    ]


def test_summaries_are_reconciled_against_exports_per_branch(spark):
    def make_summary(layout, *rows):
        return report(
            layout,
            [
                dict(zip((field.column for field in layout.fields), row, strict=True))
                for row in rows
            ],
        )

    rebooking, retention, new_vs_returning = SUMMARY_LAYOUTS
    north_lines = [
        make_ticket_line("1", "Ana Lee", 200),
        make_ticket_line("2", "ANA LEE", 150),
        make_ticket_line("3", "Bo Tamm", 100),
        make_ticket_line("4", "Cy Dorn", 5),
    ]
    sheets = {
        "TransactionList_2026-07-01_North Park.xlsx": report(
            TRANSACTIONS, north_lines[:3]
        ),
        "TransactionList_2026-08-01_North Park.xlsx": report(
            TRANSACTIONS, [*north_lines[1:], make_ticket_line("5", None, 5)]
        ),
        "TransactionList_2026-08-01_North Hill St..xlsx": report(
            TRANSACTIONS, [make_ticket_line("6", "Bo Tamm", 95)]
        ),
        "Rebooking_2026-07-01_North Park.xlsx": make_summary(
            rebooking, ("Chair 1", "3", "3")
        ),
        "Rebooking_2026-08-01_North Park (1).xlsx": make_summary(
            rebooking, ("1", "3", "1"), ("2", "1", "n/a"), ("Total", "4", "1")
        ),
        "Retention_2026-08-01_North Park.xlsx": make_summary(
            retention, ("Chair 1", "2", "2")
        ),
        "NewVsReturning_2026-08-01_North Hill St..xlsx": {
            5: ["Chair", "Newcomers"],
            6: ["1", "1"],
        },
        "NewVsReturning_2026-08-01_east.xlsx": make_summary(
            new_vs_returning, ("Chair 1", "1", "3")
        ),
    }
    rows = reconcile_retention(
        table(spark, "report_rows", make_grid_rows(sheets)), AS_OF
    ).collect()
    results = {
        (row.branch, row.metric): (row.computed, row.reported, row.verdict)
        for row in rows
    }
    assert len(results) == len(rows) == 8 + 8 + 3
    assert results["North Park", "visits"] == (4, 4, "match")
    assert results["North Park", "rebook_rate"] == (1 / 3, 0.25, "mismatch")
    assert {row.metric for row in rows if row.is_proxy} == {"rebook_rate"}
    assert results["North Park", "new_clients"] == (2, 2, "match")
    assert results["North Park", "retention_rate"] == (0.5, 1, "mismatch")
    assert results["North Park", "new_share"] == (0.75, None, "no_summary")
    assert results["North Hill St.", "new_visits"] == (1, None, "summary_rejected")
    assert results["east", "new_share"] == (None, 0.25, "summary_only")


def test_sample_rebooking_report_joins_to_its_branch(spark, medium_data):
    compared_df = reconcile_retention_summaries(spark, medium_data).filter(
        "verdict IN ('match', 'mismatch')"
    )
    assert {row.metric for row in compared_df.collect()} == {"visits", "rebook_rate"}
