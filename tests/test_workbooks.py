"""Tests for workbook parsing: exact round trips, corrupt files and file names. All cell values are synthetic."""

import random
from datetime import datetime, timedelta

import pytest

from chairside.ingest.queries import scan_workbooks
from chairside.sources.workbooks import read_workbooks, unpack_files
from chairside.sources.xlsx import iter_first_sheet_rows
from tests.exports import build_xlsx, workbook, write_workbooks
from tests.support import save_tables, table, collect_sorted_tuples


def test_random_sheets_round_trip_exactly(spark, tmp_path):
    rng = random.Random(1)

    def make_value():
        timestamp = datetime(2022, 1, 1) + timedelta(seconds=rng.randrange(10**8))
        return rng.choice(
            [
                " padded\t",
                "",
                'a,"b"\r\n<&>',
                "Zoë 𠀀",
                "x" * 5_000,
                12,
                -45.5,
                1e-07,
                timestamp,
            ]
        )

    def make_sheet(n_rows):
        row_numbers = rng.sample(range(3 * n_rows), n_rows)
        return {
            n: [rng.choice([None, make_value()]) for _ in range(rng.randrange(30))]
            + [make_value()]
            for n in row_numbers
        }

    sheets = {
        f"Réception {number} (1) 50%.xlsx": make_sheet(20) for number in range(12)
    }
    sheets["long.xlsx"] = {row_no: [row_no] for row_no in range(25_000)}
    files = [
        {"file_name": name, "content": workbook(rows, rng.random() < 0.5)}
        for name, rows in sheets.items()
    ]
    expected = [
        (name, row_no, [None if cell is None else str(cell) for cell in cells], True)
        for name, rows in sheets.items()
        for row_no, cells in rows.items()
    ]
    assert collect_sorted_tuples(
        scan_workbooks(spark, save_tables(tmp_path, workbook_files=files))
    ) == sorted(expected)


def test_scan_flags_corrupt_files_and_skips_irrelevant_files(spark, tmp_path):
    valid_xlsx = workbook({0: ["a"]})
    readable = dict.fromkeys(
        ["good.xlsx", "_draft.xlsx", ".hidden.xlsx", "[2] {a,b}*.xlsx", "10:30.xlsx"],
        valid_xlsx,
    )
    corrupt = {
        "cut off.xlsx": valid_xlsx[:300],
        "empty.xlsx": b"",
        "text.xlsx": b"no workbook",
        "bad ending.xlsx": build_xlsx('<row r="1"><c r="A1"><v>1</v></c></row><row'),
        "far row.xlsx": build_xlsx(f'<row r="{2**70}"><c><v>1</v></c></row>'),
        "lost string.xlsx": build_xlsx('<row r="1"><c r="A1" t="s"><v>3</v></c></row>'),
    }
    skipped = {
        "~$good.xlsx": valid_xlsx,
        "good.XLSX": valid_xlsx,
        "notes.txt": b"",
        "blank.xlsx": workbook({}),
    }
    files = [
        {"file_name": name, "content": content}
        for name, content in (readable | corrupt | skipped).items()
    ]
    expected = [(name, 0, ["a"], True) for name in readable] + [
        (name, -1, None, False) for name in corrupt
    ]
    assert collect_sorted_tuples(
        scan_workbooks(spark, save_tables(tmp_path, workbook_files=files))
    ) == sorted(expected)


def test_files_are_matched_by_name_prefix(spark, tmp_path):
    input_dir = write_workbooks(
        tmp_path / "my exports",
        {"A1.xlsx": {0: ["a"]}, "A2.xlsx": {}, "B.xlsx": b"", "a.xlsx": b""},
    )
    actual = collect_sorted_tuples(
        read_workbooks(spark, input_dir, ("A", "B")), "file_name", "row_no", "readable"
    )
    assert actual == [
        ("A1.xlsx", 0, True),
        ("A2.xlsx", -1, True),
        ("B.xlsx", -1, False),
    ]


def test_parses_uncommon_cell_types():
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c t="b"><v>1</v></c><c t="str"><f>A1</f><v>x</v></c><c t="e"><v>#N/A</v></c></row>'
        '<row><c s="3"><v>45356.999999</v></c><c s="4"><v>7</v></c><c s="1"><v>1e99</v></c><c s="1"/></row>'
        '<row r="9"><c r="B9" s="1"/></row>'
    )
    rich_text_xml = "<r><t>Ro</t></r><r><t>ot</t></r><rPh><t>guide</t></rPh>"
    assert list(iter_first_sheet_rows(build_xlsx(rows_xml, [rich_text_xml]))) == [
        (0, ["Root", "TRUE", "x", "#N/A"]),
        (1, ["2024-03-06 00:00:00", "7", "1e99"]),
    ]


def test_supports_1904_date_system():
    content = build_xlsx(
        '<row><c s="1"><v>1.5</v></c></row>', book_xml='<workbookPr date1904="1"/>'
    )
    assert list(iter_first_sheet_rows(content)) == [(0, ["1904-01-02 12:00:00"])]


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    files_df = table(
        spark, "workbook_files", [{"file_name": "../outside.xlsx", "content": b"x"}]
    )
    with pytest.raises(Exception, match="not the name of a file"):
        unpack_files(files_df, str(tmp_path / "inside"))
    assert not (tmp_path / "outside.xlsx").exists()
