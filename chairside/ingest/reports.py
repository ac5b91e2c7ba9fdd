"""Decode workbooks and project them onto their layouts, pruning unused columns within the decoding task."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from chairside.ingest.headers import (
    HEADER_KEYWORDS,
    KEYWORD_SEARCH_ROWS,
    MIN_KEYWORD_CELLS,
)
from chairside.ingest.layouts import LAYOUTS, Layout
from chairside.session import register_pickle_by_value
from chairside.sources.workbooks import decode_workbooks
from chairside.sources.xlsx import SheetRow

register_pickle_by_value(__name__)

REPORT_PREFIXES = tuple(layout.file_prefix for layout in LAYOUTS)


def read_reports(
    files: DataFrame, folder: str, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Read the listed reports into a cell grid, with ``is_data`` flagging the rows below a valid header.

    Data rows contain only the layout's fields, in order. The header keeps all its cells; other rows keep none.
    """
    by_prefix = {
        layout.file_prefix: (layout.header_row, layout.headings) for layout in layouts
    }
    return decode_workbooks(files, folder, partial(_project_to_layout, by_prefix))


def _project_to_layout(
    by_prefix: dict, file_name: str, rows: Iterator[SheetRow]
) -> Iterator[tuple]:
    header_row, headings = next(
        layout for prefix, layout in by_prefix.items() if file_name.startswith(prefix)
    )
    indices = None
    for row_no, cells in rows:
        if indices:
            yield row_no, [
                cells[index] if index < len(cells) else None for index in indices
            ], True
        elif indices is None and (
            _has_header_keywords(row_no, cells)
            if header_row is None
            else row_no == header_row
        ):
            indices = (
                [cells.index(heading) for heading in headings]
                if set(headings) <= set(cells)
                else []
            )
            yield row_no, cells, False
        else:
            yield row_no, None, False


def _has_header_keywords(row_no: int, cells: list[str | None]) -> bool:
    n_matches = sum(
        any(keyword in cell.lower() for keyword in HEADER_KEYWORDS)
        for cell in cells
        if cell
    )
    return row_no < KEYWORD_SEARCH_ROWS and n_matches >= MIN_KEYWORD_CELLS
