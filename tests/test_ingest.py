"""Test header detection, layout validation, parsing and profiling on synthetic exports. All names are fictional."""

from datetime import datetime
from decimal import Decimal

from chairside.identity.pseudonyms import IdentityMap, assign_pseudonyms
from chairside.ingest.conform import Exports
from chairside.ingest.headers import detect_header_by_fill, detect_header_by_keywords
from chairside.ingest.layouts import (
    CANCELLATIONS,
    CUSTOMERS,
    SERVICES,
    TRANSACTIONS,
    ContentType,
)
from chairside.ingest.queries import scan_workbooks
from chairside.ingest.records import extract_name_occurrences, raw_table, parse_cells
from chairside.plans.ingest import profile_folder
from chairside.plans.queries import profile_exports
from tests.exports import make_grid_rows, report, make_ticket_line, write_workbooks
from tests.support import table, collect_sorted_tuples


def grid(spark, **sheets):
    return table(
        spark,
        "report_rows",
        make_grid_rows({f"{name}.xlsx": sheet for name, sheet in sheets.items()}),
    )


def test_keyword_header_detection_requires_three_matching_cells_within_first_40_rows(
    spark,
):
    header = [" CHECKOUT ", None, "Checkout time", "checkout"]
    report_rows = grid(
        spark,
        a={0: ["customer service qty", "Customer"], 3: header, 4: header * 2},
        b={39: header},
        c={40: header},
    )
    assert collect_sorted_tuples(detect_header_by_keywords(report_rows)) == [
        ("a.xlsx", 3, 3),
        ("b.xlsx", 39, 3),
        ("c.xlsx", None, None),
    ]


def test_fill_header_detection_allows_20_percent_unnamed_columns(spark):
    report_rows = grid(
        spark,
        a={0: ["Banner"], 5: ["a", "b", "\xa0", "d", "e"]},
        b={14: ["a", "b", "c"], 19: list("vwxyz")},
        c={0: ["Banner"], 6: list("abcde")},
    )
    assert collect_sorted_tuples(detect_header_by_fill(report_rows)) == [
        ("a.xlsx", 5, 5, 1),
        ("b.xlsx", None, None, None),
        ("c.xlsx", 0, 1, 0),
    ]


def test_file_is_accepted_only_with_all_required_headings(spark):
    report_rows = grid(
        spark,
        Services_Classes={
            5: [None, "Notes", "", *SERVICES.headings, "Average Sale"],
            6: ["x"],
            39: ["x"],
            70: ["x"],
        },
        Cancellation={5: ["customer", *CANCELLATIONS.headings[2:]], 6: ["x"]},
        Customers_={6: CUSTOMERS.headings},
        Rebooking={5: SERVICES.headings},
    )
    missing_headings = ["Customer", "Service Provider"]
    assert collect_sorted_tuples(
        Exports(report_rows).conformance().drop("file_name")
    ) == [
        (
            "cancellations",
            5,
            1,
            missing_headings,
            1,
            False,
            "missing headings: Customer, Service Provider",
        ),
        ("customers", None, 0, sorted(CUSTOMERS.headings), 0, False, "no header row"),
        ("services", 5, 3, [], 2, True, None),
    ]


def test_columns_are_resolved_by_leftmost_matching_heading(spark):
    sheet = {
        5: ["Average Sale", *SERVICES.headings],
        6: ["$1", "Cut", "2", "2", "junk", " "],
    }
    cells = parse_cells(
        Exports(grid(spark, Services_Classes=sheet)), ContentType.MONEY, "amount"
    )
    assert collect_sorted_tuples(cells, "heading", "amount", "unreadable") == [
        ("Average Sale", Decimal(1), False),
        ("Cost To Business", None, False),
        ("Service Add-on Sale", None, False),
        ("Service Sale", None, True),
    ]


def test_pseudonyms_are_assigned_in_report_file_row_order(spark):
    def make_client_report(layout, *names):
        return report(layout, [{"client_id": name} for name in names])

    report_rows = grid(
        spark,
        Cancellation=report(CANCELLATIONS, [{"client_id": "Eve", "stylist_id": "Bo"}]),
        Customers_=make_client_report(CUSTOMERS, "Di", " AL "),
        Customers_rejected={5: ["Name"], 6: ["Flo"]},
        TransactionList_a=make_client_report(TRANSACTIONS, "Cy"),
        TransactionList_B=make_client_report(TRANSACTIONS, "Bo", "None", "Al", "bo"),
    )
    pseudonyms = collect_sorted_tuples(
        assign_pseudonyms(extract_name_occurrences(Exports(report_rows))),
        "pseudo_id",
        "name_key",
    )
    expected_clients = [
        (f"client_000{number}", name)
        for number, name in enumerate(["bo", "al", "cy", "di", "eve"], 1)
    ]
    assert pseudonyms == [*expected_clients, ("stylist_0001", "bo")]


def test_drops_only_lines_missing_checkout_date_but_still_assigns_their_pseudonyms(
    spark,
):
    lines = [
        make_ticket_line("1", "Al", 1, checkout_date="--"),
        make_ticket_line("2", "Bo", 1, appointment_date="--"),
        make_ticket_line("3", " ", 1),
    ]
    exports = Exports(grid(spark, TransactionList=report(TRANSACTIONS, lines)))
    transactions = raw_table(
        exports,
        TRANSACTIONS,
        IdentityMap(assign_pseudonyms(extract_name_occurrences(exports))),
    )
    checkout_time = datetime(2026, 7, 31, 14, 7)
    columns = "transaction_id", "client_id", "checkout_date", "appointment_date"
    assert collect_sorted_tuples(transactions, *columns) == [
        ("2", "client_0002", checkout_time, None),
        ("3", None, checkout_time, None),
    ]


def test_profile_reports_structure_without_cell_values(spark, tmp_path):
    rows = {
        n: [
            "Ana Lee",
            f"${n}.00",
            datetime(2026, 1, n),
            " ",
            None,
            *(["x"] if n == 13 else []),
        ]
        for n in range(6, 14)
    }
    sheets = {
        "a.xlsx": {0: ["Banner"], 2: ["Name", "Paid", "When", "Notes", None], **rows},
        "header only.xlsx": {0: ["Name"]},
        "blank.xlsx": {},
        "broken.xlsx": b"?",
    }
    null_fields = (None,) * 5
    assert collect_sorted_tuples(
        profile_folder(spark, write_workbooks(tmp_path, sheets))
    ) == [
        ("a.xlsx", 0, "ok", 2, 8, "Name", 100, "text"),
        ("a.xlsx", 1, "ok", 2, 8, "Paid", 100, "number"),
        ("a.xlsx", 2, "ok", 2, 8, "When", 100, "timestamp"),
        ("a.xlsx", 3, "ok", 2, 8, "Notes", 0, "empty"),
        ("a.xlsx", 4, "ok", 2, 8, None, 0, "empty"),
        ("a.xlsx", 5, "ok", 2, 8, None, 12, "text"),
        ("blank.xlsx", -1, "no_header", *null_fields),
        ("broken.xlsx", -1, "unreadable", *null_fields),
        ("header only.xlsx", 0, "ok", 0, 0, "Name", None, "empty"),
    ]


def test_sample_workbook_profiles_match_python_reference(spark, medium_data):
    readable_rows = scan_workbooks(spark, medium_data).filter("readable")
    sheets = {}
    for file_name, row_no, cells, _ in readable_rows.collect():
        sheets.setdefault(file_name, {})[row_no] = dict(enumerate(cells))
    expected = []
    for file_name, header_row in collect_sorted_tuples(
        detect_header_by_fill(readable_rows).dropna(), "file_name", "header_row"
    ):
        header, *data_rows = [
            cells
            for row_no, cells in sorted(sheets[file_name].items())
            if row_no >= header_row
        ]
        for column_no in range(max(map(len, [header, *data_rows]))):
            filled_count = sum(
                bool((cells.get(column_no) or "").strip()) for cells in data_rows
            )
            expected.append(
                (
                    file_name,
                    column_no,
                    len(data_rows),
                    header.get(column_no),
                    round(100 * filled_count / len(data_rows)) if data_rows else None,
                )
            )
    profile = profile_exports(spark, medium_data).filter("status = 'ok'")
    assert (
        collect_sorted_tuples(
            profile, "file_name", "column_no", "n_rows", "heading", "pct_filled"
        )
        == expected
    )
