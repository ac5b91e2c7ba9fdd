"""End-to-end job tests: outputs, PII isolation and failure recovery. All names are fictional."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from chairside.definitions import build_sql_definition
from chairside.ingest.layouts import LAYOUTS, TRANSACTIONS
from chairside.ingest.queries import scan_workbooks
from chairside.marts.visits import select_visit_facts
from chairside.plans import queries
from chairside.plans.build import UnusableBuildError, build_marts, read_marts
from chairside.plans.incremental import IncrementalMarts
from chairside.plans.ingest import ingest_folder, rejected_files
from chairside.plans.merge_appointments import AppointmentStore
from chairside.plans.refresh import refresh
from chairside.settings import AS_OF, NON_EMPTY_BOUNDS
from chairside.sources.tables import read_table
from tests.exports import (
    make_grid_rows,
    report,
    make_salon_exports,
    make_ticket_line,
    write_workbooks,
)
from tests.odd_data import write_edge_case_tables
from tests.support import (
    make_appointments_df,
    assert_matches_sql,
    read_csv_rows,
    run_sql,
    sale,
    save_tables,
    stopped_at,
    read_stored_text,
    table,
    collect_sorted_tuples,
)


def read_published_outputs(output_dir: Path) -> dict:
    csv_paths = [
        *output_dir.glob("dashboard/*.csv"),
        *output_dir.glob("owner_only/*.csv"),
    ]
    return {path.name: read_csv_rows(path) for path in csv_paths}


def test_ingest_reports_rejected_files_isolates_pii_and_is_idempotent(spark, tmp_path):
    invalid_files = {
        "TransactionList_cut.xlsx": b"PK",
        "TransactionList_none.xlsx": b"",
        "Cancellations_blank.xlsx": {},
    }
    exports_dir = write_workbooks(
        tmp_path / "exports",
        make_salon_exports() | invalid_files | {"~$Customers_.xlsx": b"lock"},
    )
    for _ in range(2):
        result = ingest_folder(spark, exports_dir, str(tmp_path))
        assert collect_sorted_tuples(result.summary()) == [
            ("cancellations", 1, 1, 1, 1, 1, None),
            ("customers", 1, 1, 1, 1, 0, 1000),
            ("services", 1, 0, 1, 0, 0, 250),
            ("transactions", 1, 2, 5, 2, 1, 250),
        ]
    reasons = [row.reason for row in rejected_files(result.files).collect()]
    assert reasons == ["empty", "missing headings: Name", "unreadable", "unreadable"]
    shared_text = read_stored_text(tmp_path / "raw") + read_stored_text(
        tmp_path / "operations"
    )
    assert not any(
        pii in shared_text for pii in ("neil", "tamm", "dorn", "quill", "mail.invalid")
    )
    assert "cy dorn" in read_stored_text(
        tmp_path / "identities"
    ) and "di ek" not in read_stored_text(tmp_path / "identities")


def test_sample_workbook_ingest_matches_sql_definitions(spark, medium_data, tmp_path):
    summary = {
        row.table_name: row
        for row in queries.ingest_workbooks(spark, medium_data, str(tmp_path)).collect()
    }
    decoded_rows = scan_workbooks(spark, medium_data).drop("readable").toArrow()
    files = run_sql(
        medium_data, build_sql_definition("conform_exports"), report_rows=decoded_rows
    ).to_pylist()
    for layout in LAYOUTS:
        written_df = spark.read.parquet(
            str(tmp_path / "raw" / f"{layout.table}.parquet")
        ).drop("load_date")
        assert_matches_sql(
            written_df, f"ingest_{layout.kind}", medium_data, report_rows=decoded_rows
        )
        accepted_flags = [
            file["accepted"] for file in files if file["kind"] == layout.kind
        ]
        assert summary[layout.kind][1:4] == (
            accepted_flags.count(True),
            accepted_flags.count(False),
            written_df.count(),
        )


def test_read_marts_requires_complete_validated_build_for_as_of_date(
    spark, small_data, tmp_path
):
    marts_dir = str(tmp_path)
    assert not build_marts(spark, small_data, marts_dir, AS_OF).verdict.usable
    with pytest.raises(UnusableBuildError):
        read_marts(spark, marts_dir, AS_OF)

    assert build_marts(
        spark, small_data, marts_dir, AS_OF, NON_EMPTY_BOUNDS
    ).verdict.usable
    definitions = (
        "client_visits",
        "client_retention",
        "overdue_regulars",
        "visit_categories",
        "service_cycles",
    )
    for mart_df, definition in zip(
        read_marts(spark, marts_dir, AS_OF), definitions, strict=True
    ):
        assert_matches_sql(mart_df, definition, small_data)
    with pytest.raises(UnusableBuildError, match="as of"):
        read_marts(spark, marts_dir, date(2026, 9, 1))

    with mock.patch(
        "chairside.plans.build.check_tables", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        build_marts(spark, small_data, marts_dir, AS_OF, NON_EMPTY_BOUNDS)
    with pytest.raises(UnusableBuildError):
        read_marts(spark, marts_dir, AS_OF)


def test_findings_report_orders_sections_and_rows(spark, small_data):
    rows = queries.build_findings_report(spark, small_data).collect()
    assert list(dict.fromkeys(row.section for row in rows)) == [
        "revenue",
        "conversion",
        "cycles",
        "unconverted",
        "overdue",
    ]
    years = [row.label for row in rows if row.section == "revenue"]
    visit_counts = [row.value for row in rows if row.metric == "visits"]
    assert years == sorted(years) and visit_counts == sorted(visit_counts, reverse=True)


def test_dashboard_tabs_are_sorted_across_part_files(
    spark, as_if_large, small_data, tmp_path
):
    queries.export_dashboard(spark, small_data, output_dir=str(tmp_path))
    tabs = read_published_outputs(tmp_path)
    revenues = [int(row["lifetime_revenue"]) for row in tabs["outreach.csv"]]
    periods = [
        (row["month"], row["primary_category"])
        for row in tabs["category_mix_monthly.csv"]
    ]
    assert (
        len(tabs) == 5
        and revenues == sorted(revenues, reverse=True)
        and periods == sorted(periods)
    )


@pytest.fixture(scope="module")
def unbroken_run(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refresh")
    result = refresh(
        spark,
        write_workbooks(output_dir / "exports", make_salon_exports()),
        str(output_dir),
        AS_OF,
    )
    return output_dir, result


def test_refresh_publishes_names_only_to_owner(unbroken_run):
    output_dir, result = unbroken_run
    assert result.verdict.usable
    assert collect_sorted_tuples(result.rejected) == [
        ("Customers_2026-08-01_south.xlsx", "missing headings: Name")
    ]
    outputs = read_published_outputs(output_dir)
    assert [
        list(row.items()) for row in outputs.pop("outreach_list_2026-08-01.csv")
    ] == [
        [
            ("Client", "Mary-Jo O'Neil"),
            ("Their stylist", "Zoë Quill"),
            ("Total visits", "3"),
            ("Last visit", "2026-04-23"),
            ("Days since", "100"),
            ("Usually comes every (days)", "30.0"),
            ("Lifetime spend ($)", "200"),
        ]
    ]
    expected_columns = [
        "client",
        "n_visits",
        "last_visit",
        "days_since_last",
        "typical_gap_days",
        "lifetime_revenue",
        "stylist",
    ]
    assert list(outputs.pop("outreach.csv")[0]) == expected_columns
    assert "neil" not in str(outputs).lower() + read_stored_text(
        output_dir / "raw"
    ) + read_stored_text(output_dir / "marts")


def test_refresh_interrupted_at_each_stage_matches_uninterrupted_run(
    spark, unbroken_run, tmp_path
):
    baseline_dir, baseline_result = unbroken_run
    refresh_args = spark, str(baseline_dir / "exports"), str(tmp_path), AS_OF
    for stage in ("ingest.raw_table", "build.check_tables", "refresh.write_call_list"):
        with mock.patch(
            f"chairside.plans.{stage}", side_effect=InterruptedError
        ), pytest.raises(InterruptedError):
            refresh(*refresh_args)
    with mock.patch("chairside.plans.refresh.ingest_folder") as mock_ingest:
        assert collect_sorted_tuples(
            refresh(*refresh_args).outreach
        ) == collect_sorted_tuples(baseline_result.outreach)
    mock_ingest.assert_not_called()
    assert read_published_outputs(tmp_path) == read_published_outputs(baseline_dir)


def test_failed_validation_preserves_published_outputs(spark, tmp_path):
    exports_dir = write_workbooks(tmp_path / "exports", make_salon_exports())
    refresh(spark, exports_dir, str(tmp_path), AS_OF)
    previous_outputs = read_published_outputs(tmp_path)
    no_overdue_report = report(TRANSACTIONS, [make_ticket_line("1", "Bo Tamm", 5)] * 2)
    write_workbooks(
        tmp_path / "exports",
        {"TransactionList_2026-08-01_north.xlsx": no_overdue_report},
    )
    result = refresh(spark, exports_dir, str(tmp_path), AS_OF)
    assert result.verdict.failed == ["outreach_rows"] and result.outreach.isEmpty()
    assert read_published_outputs(tmp_path) == previous_outputs


def test_merge_replaces_whole_tickets_idempotently(spark, tmp_path):
    existing_sales = [
        sale("client_0007", AS_OF, 1, transaction_id=ticket_id)
        for ticket_id in ("amended", "amended", "kept", None)
    ]
    sheets = {
        "TransactionList_1.xlsx": report(
            TRANSACTIONS,
            [
                make_ticket_line("amended", "Ana Lee", 1, price="2"),
                make_ticket_line(None, "Ana Lee", 1),
            ],
        ),
        "TransactionList_2.xlsx": report(
            TRANSACTIONS, [make_ticket_line("amended", "Bo Tamm", 1, price="3")] * 3
        ),
    }
    identities = [
        {"entity": "client", "name_key": "bo tamm", "pseudo_id": "client_0007"}
    ]
    data_dir = save_tables(
        tmp_path,
        raw_transactions=existing_sales,
        identity_map=identities,
        report_rows=make_grid_rows(sheets),
    )
    output_dir = tmp_path / "out"
    with stopped_at("sale_lines", step=1):
        queries.merge_new_exports(spark, data_dir, output_dir=str(output_dir))
    for _ in range(2):
        merged_df = queries.merge_new_exports(
            spark, data_dir, output_dir=str(output_dir)
        )
        assert collect_sorted_tuples(merged_df, "transaction_id", "price") == [
            (None, 1),
            *[("amended", 3)] * 3,
            ("kept", 1),
        ]
        assert {row.client_id for row in merged_df.collect()} == {"client_0007"}
    operations_text = read_stored_text(output_dir / "operations")
    assert (
        "client_0008" in operations_text
        and "ana lee" not in operations_text + read_stored_text(output_dir / "raw")
    )


def test_appointment_merge_ignores_stale_and_replayed_updates(spark, tmp_path):
    def make_updates_df(*rows):
        columns = ("update_id", "appointment_id", "updated_at", "status")
        return table(
            spark,
            "appointment_updates",
            [dict(zip(columns, row, strict=True)) for row in rows],
        )

    store = AppointmentStore(spark, str(tmp_path))
    store.start_from(make_appointments_df(spark, [{"updated_at": "2026-02-01"}] * 3))
    first_batch_df = make_updates_df(
        (5, 1, "2026-03-01", "deleted"),
        (6, 2, "2026-02-01", None),
        (7, 4, "2026-02-01", "booked"),
    )
    second_batch_df = make_updates_df(
        (8, 1, "2026-02-15", "booked"),
        (4, 2, "2026-02-01", "booked"),
        (9, 3, "2026-01-01", "deleted"),
    )
    with stopped_at("appointments"):
        store.merge(first_batch_df)
    for batch_df in (first_batch_df, second_batch_df, first_batch_df):
        store.merge(batch_df)
    merged_rows = collect_sorted_tuples(
        store.read(), "appointment_id", "status", "action"
    )
    assert merged_rows == [
        (2, None, "updated"),
        (3, "completed", "kept"),
        (4, "booked", "inserted"),
    ]


def test_incremental_marts_apply_pending_loads_and_recover_from_interruptions(
    spark, tmp_path
):
    data_dir = write_edge_case_tables(tmp_path / "data", seed=4)
    transactions_df = read_table(spark, data_dir, "raw_transactions")
    marts = IncrementalMarts(spark, str(tmp_path / "marts"))
    with stopped_at("client_rhythms"):
        marts.catch_up(transactions_df.filter("load_date < '2026-07-01'"))
    with stopped_at("client_rhythms", step=AS_OF.toordinal()):
        marts.catch_up(transactions_df)
    marts.catch_up(transactions_df)
    marts.apply_load(transactions_df.filter(f"load_date = '{AS_OF}'"), AS_OF)
    assert_matches_sql(marts.retention(AS_OF), "refresh_marts_incrementally", data_dir)
    assert_matches_sql(
        select_visit_facts(marts.visits.read()), "client_visits", data_dir
    )
