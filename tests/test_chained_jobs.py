"""Integration tests for jobs run in sequence on one directory across monthly loads. All names are fictional."""

from contextlib import suppress
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from chairside.identity.pseudonyms import IdentityConflictError, read_identity_map
from chairside.identity.queries import extend_identity_map
from chairside.ingest.layouts import CUSTOMERS, TRANSACTIONS
from chairside.ingest.queries import clean_money
from chairside.marts.queries import client_visits
from chairside.plans import queries
from chairside.plans.erasure import erase_clients
from chairside.plans.ingest import ingest_folder
from chairside.plans.merge_sales import SalesStore
from chairside.plans.monthly import SalonStore
from chairside.plans.refresh import refresh
from chairside.quality.queries import deduplicate_exports
from chairside.settings import AS_OF
from tests.exports import make_grid_rows, report, make_ticket_line, write_workbooks
from tests.support import (
    read_csv_rows,
    sale,
    save_tables,
    stopped_at,
    read_stored_text,
    collect_sorted_tuples,
)

JULY = date(2026, 7, 1)
ANA = [
    make_ticket_line(f"A{days_ago}", "Ana Lee", days_ago)
    for days_ago in (160, 130, 100, 100)
]
BO = [
    make_ticket_line(f"B{days_ago}", "Bo Tamm", days_ago, price="20")
    for days_ago in (161, 131, 101)
]
JULY_EXPORTS = {
    "TransactionList_2026-07-01_north.xlsx": report(
        TRANSACTIONS, [*ANA, *BO, make_ticket_line(None, "Ana Lee", 99)]
    )
}
AUGUST_EXPORTS = {
    "TransactionList_2026-08-01_north.xlsx": report(
        TRANSACTIONS, [make_ticket_line("C", "Cy Dorn", 5), *ANA[2:]]
    ),
    "Customers_2026-08-01_north.xlsx": report(
        CUSTOMERS, [{"client_id": "ANA LEE"}] * 2
    ),
}


def save_previous_loads(data_dir, sheets):
    identity_rows = [
        {"entity": "client", "name_key": "di ek", "pseudo_id": "client_0001"}
    ]
    transactions = [sale("client_0001", AS_OF)]
    return save_tables(
        data_dir,
        raw_transactions=transactions,
        identity_map=identity_rows,
        report_rows=make_grid_rows(sheets),
    )


@pytest.fixture(scope="module")
def two_months(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("monthly")
    store = SalonStore(spark, str(base_dir / "store"))
    store.refresh(write_workbooks(base_dir / "july", JULY_EXPORTS), JULY, JULY)
    august_dir = write_workbooks(
        base_dir / "august", AUGUST_EXPORTS | {"Customers_cut.xlsx": b"PK"}
    )
    with stopped_at("services"):
        store.refresh(august_dir, AS_OF, AS_OF)
    return base_dir / "store", store.refresh(august_dir, AS_OF, AS_OF)


def test_overlapping_loads_are_deduplicated_after_interrupted_refresh(
    spark, two_months
):
    store_dir, refresh_result = two_months
    revenue = [
        (row["month"], row["service_revenue"])
        for row in read_csv_rows(store_dir / "dashboard" / "monthly_revenue.csv")
    ]
    assert revenue == [
        ("2026-02-01", "70"),
        ("2026-03-01", "70"),
        ("2026-04-01", "120"),
        ("2026-07-01", "50"),
    ]
    assert collect_sorted_tuples(refresh_result.rejected) == [
        ("Customers_cut.xlsx", "unreadable")
    ]
    summary = {
        (row.section, row.label): row[2:] for row in refresh_result.summary().collect()
    }
    assert summary["load", "2026-07-01"] == (5, 0, None) and summary[
        "load", "2026-08-01"
    ] == (3, 0, None)
    assert (
        summary["table", "dim_clients"][0] == 3
        and summary["integrity", "duplicate_customers"][0] == 1
    )
    assert summary["validation", "total_revenue"] == (1, 400, None)
    assert summary["outreach", "client_0001"] == (3, 200, "Ana Lee")


def test_erased_client_is_absent_from_all_files_in_new_store(
    spark, two_months, tmp_path
):
    store_dir = str(two_months[0])
    names = spark.sql("VALUES (' ANA  lee'), ('Zoë Quill'), ('Nobody'), (NULL)")
    with mock.patch(
        "chairside.plans.erasure.build_marts", side_effect=InterruptedError
    ), pytest.raises(OSError):
        erase_clients(spark, store_dir, str(tmp_path), names, AS_OF)
    counts = {
        row[0]: row[1:]
        for row in erase_clients(
            spark, store_dir, str(tmp_path), names, AS_OF
        ).collect()
    }
    assert counts["raw_transactions"] == (8, 4, 1, 2) and counts["identity_map"] == (
        4,
        3,
        1,
        2,
    )
    assert counts["mart_outreach"] == (2, 1, 1, 1) and counts["appointments"] == (
        0,
        0,
        0,
        0,
    )
    stored_text = read_stored_text(tmp_path)
    assert (
        "ana lee" not in stored_text
        and "client_0001" not in stored_text
        and "zoë quill" in stored_text
    )
    assert [
        row["Client"]
        for row in read_csv_rows(tmp_path / "owner_only" / f"outreach_list_{JULY}.csv")
    ] == ["Bo Tamm"]
    with pytest.raises(ValueError, match="new folder"):
        erase_clients(spark, store_dir, store_dir, None, AS_OF)


def test_stylist_metrics_are_exported_only_to_owner_only_dir(
    spark, small_data, tmp_path
):
    queries.export_owner_views(spark, small_data, output_dir=str(tmp_path))
    assert [path.parent.name for path in tmp_path.glob("*/*")] == ["owner_only"] * 4


def test_ingested_lines_can_be_deduplicated(spark, tmp_path):
    ingest_folder(
        spark,
        write_workbooks(tmp_path / "exports", JULY_EXPORTS | AUGUST_EXPORTS),
        str(tmp_path),
    )
    counts_by_load_date = (
        deduplicate_exports(spark, str(tmp_path / "raw")).groupBy("load_date").count()
    )
    assert collect_sorted_tuples(counts_by_load_date) == [(JULY, 8), (AS_OF, 1)]


def test_refresh_rejects_empty_export_and_later_jobs_reject_conflicting_identity_map(
    spark, tmp_path
):
    exports_dir = write_workbooks(tmp_path / "exports", AUGUST_EXPORTS)
    output_dir = tmp_path / "out"
    refresh(spark, exports_dir, str(output_dir), AS_OF)
    write_workbooks(tmp_path / "exports", {"Customers_empty.xlsx": b""})
    assert collect_sorted_tuples(
        refresh(spark, exports_dir, str(output_dir), AS_OF).rejected
    ) == [("Customers_empty.xlsx", "unreadable")]

    data_dir = save_previous_loads(tmp_path / "data", JULY_EXPORTS)
    paths_before = sorted(output_dir.rglob("*"))
    for job in (queries.merge_new_exports, extend_identity_map):
        with pytest.raises(IdentityConflictError):
            job(spark, data_dir, output_dir=str(output_dir))
    assert sorted(output_dir.rglob("*")) == paths_before


def test_later_jobs_preserve_identity_map_and_quarantine_after_merge(spark, tmp_path):
    output_dir = tmp_path / "out"
    for month, sheets in enumerate((JULY_EXPORTS, AUGUST_EXPORTS)):
        queries.merge_new_exports(
            spark,
            save_previous_loads(tmp_path / str(month), sheets),
            output_dir=str(output_dir),
        )
    assert SalesStore(spark, str(output_dir)).quarantine.read().count() == 1
    assert client_visits(spark, str(output_dir / "raw")).count() == 8
    identities_before = collect_sorted_tuples(
        read_identity_map(spark, str(output_dir / "identities"))
    )
    ingest_folder(
        spark, write_workbooks(tmp_path / "exports", AUGUST_EXPORTS), str(output_dir)
    )
    assert (
        collect_sorted_tuples(read_identity_map(spark, str(output_dir / "identities")))
        == identities_before
    )


def test_clean_money_handles_extreme_exponents_without_checkpointing_client_names(
    spark, as_if_large, tmp_path
):
    cells = [
        "1e-1000",
        "0e1000",
        "0e50",
        "(5e-3)",
        "1e1000",
        f"0.{'0' * 1999}25E2001",
        "1e-" + "9" * 30,
    ]
    sheet = report(
        TRANSACTIONS,
        [make_ticket_line("T", "Only Here", 1, price=cell) for cell in cells],
    )
    amounts = clean_money(
        spark,
        save_tables(
            tmp_path, report_rows=make_grid_rows({"TransactionList.xlsx": sheet})
        ),
    )
    actual = [
        str(amount)
        for _, amount in collect_sorted_tuples(
            amounts.filter("heading = 'Price'"), "row_no", "amount"
        )
    ]
    assert actual == ["0.00", "0.00", "0.00", "-0.01", "None", "25.00", "0.00"]
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    start_time = (tmp_path / "report_rows.parquet").stat().st_mtime
    assert not any(
        b"Only Here" in content
        for content in list_files_since(checkpoint_dir, start_time)
    )


def list_files_since(directory, min_mtime):
    """Yield the bytes of part files modified since `min_mtime`, skipping any removed by Spark's checkpoint cleanup."""
    for path in directory.rglob("part-*"):
        with suppress(FileNotFoundError):
            if path.stat().st_mtime >= min_mtime:
                yield path.read_bytes()
