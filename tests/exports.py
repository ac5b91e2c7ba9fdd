"""Builders for test report exports, as cell grids and workbook files. All names and contact details are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

from chairside.ingest.layouts import (
    CANCELLATIONS,
    CUSTOMERS,
    SERVICES,
    TRANSACTIONS,
    Layout,
)
from tests.support import days_ago

Sheet = Mapping[int, Sequence]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date format, 2 a built-in amount, 3 a custom date and 4 a custom number with literal text.
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="d.m.yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    "<cellXfs>"
    + "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 22, 4, 164, 165))
    + "</cellXfs>"
)


def report(layout: Layout, records: Iterable[Mapping], header_row: int = 5) -> Sheet:
    """Build a sheet with a banner, the layout's headers plus an email column, and one row per record."""
    rows = [
        [*(record.get(field.column) for field in layout.fields), "someone@mail.invalid"]
        for record in records
    ]
    return {
        0: ["Printed for the owner"],
        **dict(enumerate([[*layout.headings, "Email"], *rows], header_row)),
    }


def make_ticket_line(
    transaction_id: str | None, customer: str | None, age_days: int, **overrides
) -> dict:
    """Build a service line in export format, checked out ``age_days`` days before the reporting date."""
    line = {
        "transaction_id": transaction_id,
        "client_id": customer,
        "checkout_date": f"{days_ago(age_days):%m/%d/%Y} 2:07 PM",
    }
    amounts = {"price": "$50.00", "amount_paid": "$50.00"}
    return {
        **line,
        **amounts,
        "transaction_type": "Services",
        "item": "Haircut",
        "stylist_id": "Zoë Quill",
        **overrides,
    }


def make_salon_exports() -> dict[str, Sheet]:
    """Build one export of each type with one overdue regular, plus a customer export missing a required header."""
    visits = [
        make_ticket_line(f"T{age_days}", name, age_days)
        for age_days, name in ((160, "Mary-Jo O'Neil"), (130, "MARY-JO  O'NEIL"))
    ]
    lines = [
        *visits,
        *[make_ticket_line("T100", "mary-jo o'neil", 100)] * 2,
        make_ticket_line("T5", "Bo Tamm", 5),
        {"checkout_date": "Total"},
    ]
    return {
        "TransactionList_2026-08-01_north.xlsx": report(
            TRANSACTIONS, lines, header_row=3
        ),
        "Customers_2026-08-01_north.xlsx": report(
            CUSTOMERS, [{"client_id": "Cy Dorn", "lifetime_paid": "$1,000.00"}]
        ),
        "Customers_2026-08-01_south.xlsx": {
            5: ["Full Name", *CUSTOMERS.headings[1:]],
            6: ["Di Ek"],
        },
        "Cancellations_2026-08-01_north.xlsx": report(
            CANCELLATIONS, [{"client_id": "Bo Tamm", "stylist_id": "Al Fy"}]
        ),
        "Services_Classes_2026-08-01_north.xlsx": report(
            SERVICES, [{"service_name": "Haircut", "service_sales": "250"}]
        ),
    }


def make_grid_rows(sheets: Mapping[str, Sheet]) -> list[dict]:
    """Convert sheets to rows of the ``report_rows`` table."""
    return [
        {"file_name": file_name, "row_no": row_no, "cells": list(row)}
        for file_name, sheet in sheets.items()
        for row_no, row in sheet.items()
    ]


def write_workbooks(folder: Path, sheets: Mapping[str, Sheet | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for file_name, sheet in sheets.items():
        (folder / file_name).write_bytes(
            sheet if isinstance(sheet, bytes) else workbook(sheet)
        )
    return str(folder)


def workbook(sheet: Sheet, inline: bool = False) -> bytes:
    """Serialize a sheet of strings, numbers and datetimes as the first worksheet of an XLSX file."""
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, datetime):
            return f'<c r="{cell_ref}" s="1"><v>{(value - datetime(1899, 12, 30)).total_seconds() / 86_400}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{cell_ref}" s="2"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(text_xml)
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{column_name(i + 1)}{row_number}", value)
            for i, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return build_xlsx(
        "".join(
            render_row(row_no + 1, values) for row_no, values in sorted(sheet.items())
        ),
        shared_strings,
    )


def build_xlsx(
    rows_xml: str, shared_strings: Sequence[str] = (), book_xml: str = ""
) -> bytes:
    """Build an XLSX file from row XML. The first worksheet is stored as ``sheet2.xml``, after another sheet's part."""

    def render_relationships(targets: Sequence[tuple[str, str]]) -> str:
        relationships = [
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    def render_worksheet(rows: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    sheets_xml = '<sheets><sheet name="Report" sheetId="7" r:id="r0"/><sheet name="Filters" sheetId="1" r:id="r1"/></sheets>'
    sheet_targets = [
        ("worksheet", "worksheets/sheet2.xml"),
        ("worksheet", "worksheets/sheet1.xml"),
    ]
    parts = {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{book_xml}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            [
                *sheet_targets,
                ("styles", "/xl/styles.xml"),
                ("sharedStrings", "strings.xml"),
            ]
        ),
        "xl/worksheets/sheet1.xml": render_worksheet(
            '<row r="1"><c r="A1"><v>404</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": render_worksheet(rows_xml),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES_XML}</styleSheet>',
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{text}</si>" for text in shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def column_name(index: int) -> str:
    """Convert a 1-based column index to Excel column letters, e.g. 1 to A and 27 to AA."""
    return (
        ""
        if index == 0
        else column_name((index - 1) // 26) + chr(ord("A") + (index - 1) % 26)
    )
