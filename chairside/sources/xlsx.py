"""Parse cell values from a workbook's first sheet (ECMA-376) inside a Spark task, using the standard library."""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from chairside.session import register_pickle_by_value

register_pickle_by_value(__name__)

SheetRow = tuple[int, list[str | None]]

# Exceptions raised by the zip and XML readers for truncated, encrypted or non-XLSX files.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Number format IDs that the spec reserves for dates and times.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_MAX_COLUMNS = 16_384
_MAX_ROWS = 1_048_576


def iter_first_sheet_rows(content: bytes) -> Iterator[SheetRow]:
    """Yield the 0-based index and cell values, starting at column A, of each non-empty row."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        yield from _Workbook(package).rows()


class _Workbook:
    """Reader that decodes the first sheet using the workbook's shared strings, styles and date system."""

    def __init__(self, package: zipfile.ZipFile):
        self._package = package
        main_part = self._linked_parts("")["officeDocument"]
        parts = self._linked_parts(main_part)
        workbook = self._parse(main_part)
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self._sheet_part = parts[
            {_local_name(key): value for key, value in first_sheet.items()}["id"]
        ]
        self._namespace = workbook.tag.removesuffix("workbook")
        uses_1904_epoch = any(
            options.get("date1904") in ("1", "true")
            for options in workbook.iterfind("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._date_styles = (
            _date_styles(self._parse(parts["styles"])) if "styles" in parts else set()
        )
        shared_strings = (
            self._stream(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [self._text(item) for item in shared_strings]

    def rows(self) -> Iterator[SheetRow]:
        row_no = -1
        for row in self._stream(self._sheet_part, "row"):
            row_no = int(row.get("r", row_no + 2)) - 1
            if not 0 <= row_no < _MAX_ROWS:
                raise ValueError("a row number lies outside the sheet")
            values: dict[int, str] = {}
            column_no = -1
            for cell in row:
                column_no = (
                    _parse_column_index(cell.get("r"))
                    if cell.get("r")
                    else column_no + 1
                )
                if (value := self._value(cell)) is not None:
                    values[column_no] = value
            if values:
                yield row_no, [values.get(index) for index in range(max(values) + 1)]

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline_string = cell.find(self._namespace + "is")
            return None if inline_string is None else self._text(inline_string)
        raw_value = cell.findtext(self._namespace + "v")
        if not raw_value:
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "d":
            return raw_value.replace("T", " ")[:19]
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return self._moment(raw_value)
        return raw_value

    def _moment(self, serial: str) -> str:
        """Format an Excel serial date as a timestamp to the nearest second, or return it unchanged if out of range."""
        try:
            return (
                self._day_zero
                + timedelta(seconds=math.floor(float(serial) * 86_400 + 0.5))
            ).isoformat(" ")
        except (OverflowError, ValueError):
            return serial

    def _text(self, item: Element) -> str:
        """Return the plain text or concatenated rich text runs, excluding phonetic guides."""
        elements = (item, *item.findall(self._namespace + "r"))
        return "".join(
            element.findtext(self._namespace + "t", "") for element in elements
        )

    def _linked_parts(self, part: str) -> dict[str, str]:
        """Return the target paths of the relationships of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        paths = {}
        for relationship in self._parse(
            posixpath.join(folder, "_rels", f"{name}.rels")
        ):
            path = posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            ).lstrip("/")
            paths[relationship.attrib["Id"]] = paths[
                posixpath.basename(relationship.attrib["Type"])
            ] = path
        return paths

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._package.read(part))

    def _stream(self, part: str, tag_name: str) -> Iterator[Element]:
        """Incrementally parse a large part, yielding each ``tag_name`` element and clearing it after use."""
        tag = self._namespace + tag_name
        with self._package.open(part) as source:
            for _, element in ElementTree.iterparse(source):
                if element.tag == tag:
                    yield element
                    element.clear()


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _parse_column_index(cell_ref: str) -> int:
    """Return the 0-based column index of a cell reference, e.g. 0 for ``A7`` and 27 for ``AB7``."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"{cell_ref} is no cell of a sheet")
    return number - 1


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of date and time styles, as strings to match a cell's ``s`` attribute."""
    is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date[int(custom_format.attrib["numFmtId"])] = any(
            letter in format_code.lower() for letter in "ymdhs"
        )
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if is_date.get(int(style.get("numFmtId", "0")))
    }
