"""Parse the text rows of a report into typed records."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.parsing import parse_count, parse_money, parse_timestamp
from chairside.functions.text import is_filled, name_key
from chairside.functions.values import typed_literal
from chairside.identity.pseudonyms import ENTITY_OF_COLUMN, IdentityMap
from chairside.ingest.conform import Exports
from chairside.ingest.layouts import ContentType, Layout
from chairside.settings import AS_OF
from chairside.sources.schemas import TABLE_SCHEMAS

_PARSERS: Mapping[ContentType, Callable[[Column], Column]] = {
    ContentType.COUNT: parse_count,
    ContentType.MONEY: parse_money,
    ContentType.TIME: parse_timestamp,
    ContentType.NAME: name_key,
}


def parse_named_records(exports: Exports, layout: Layout) -> DataFrame:
    """Parse a report into typed records. If the layout has a date column, drop undated rows such as footers.

    ``client_id`` and ``stylist_id`` still contain real names, so the result must not be stored.
    """
    parsed_columns = {
        f.column: _PARSERS[f.content](F.col(f.column))
        for f in layout.fields
        if f.content in _PARSERS
    }
    records = exports.data_rows(layout).withColumns(parsed_columns)
    return (
        records.filter(F.col(layout.dated_by).isNotNull())
        if layout.dated_by
        else records
    )


def raw_table(exports: Exports, layout: Layout, identities: IdentityMap) -> DataFrame:
    """Return a report's typed, pseudonymized records, ready for storage."""
    return identities.pseudonymize(
        parse_named_records(exports, layout), spread_by=["file_name", "row_no"]
    )


def with_load_date(df: DataFrame, layout: Layout) -> DataFrame:
    """Add ``load_date`` if the target schema has it, using the date in the file name or falling back to ``AS_OF``."""
    export_date = F.regexp_substr("file_name", F.lit(r"\d{4}-\d\d-\d\d")).try_cast(
        "date"
    )
    has_load_date = "load_date" in TABLE_SCHEMAS[layout.table]
    return (
        df.withColumn("load_date", F.coalesce(export_date, F.lit(AS_OF)))
        if has_load_date
        else df
    )


def extract_name_occurrences(exports: Exports) -> DataFrame:
    """Return all name cells, including those in undated rows, with a ``place`` sort key of report, file and row."""
    return exports.cells(ContentType.NAME).select(
        typed_literal(ENTITY_OF_COLUMN, "map<string,string>")[F.col("column")].alias(
            "entity"
        ),
        name_key(F.col("cell")).alias("name_key"),
        F.struct("report_no", "file_name", "row_no").alias("place"),
    )


def parse_cells(
    exports: Exports, content_type: ContentType, output_col: str
) -> DataFrame:
    """Parse all cells of a content type across reports, one row per cell, to audit data loss during ingestion.

    The ``output_col`` column holds the parsed value, and ``unreadable`` flags non-empty cells that failed to parse.
    """
    cell = F.col("cell")
    parsed_df = exports.cells(content_type).withColumn(
        output_col, _PARSERS[content_type](cell)
    )
    parse_failed = F.col(output_col).isNull() & is_filled(cell)
    return parsed_df.select(
        "file_name", "row_no", "heading", output_col, parse_failed.alias("unreadable")
    )
