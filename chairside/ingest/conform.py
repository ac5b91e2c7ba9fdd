"""Validate exports against their layouts and map each row's cells to columns.

Column order varies between files, so each file's header is converted to a small array of positions
that is joined to the file's rows. Workbooks read through ``read_reports`` skip this join because
their cells are already in layout order.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.measures import zero_if_null
from chairside.functions.values import any_of, typed_literal
from chairside.ingest.headers import KEYWORD_SEARCH_ROWS, count_keyword_hits
from chairside.ingest.layouts import LAYOUTS, ContentType, Layout
from chairside.operators.joins import Lookup


class Exports:
    """Provides access to the reports in a grid. Headers are detected once and reused across reads."""

    def __init__(self, grid: DataFrame, layouts: Sequence[Layout] = LAYOUTS):
        self.grid = grid
        self.layouts = tuple(layouts)
        self._is_kind = {layout.kind: layout.matches_file() for layout in self.layouts}

    def data_rows(self, layout: Layout) -> DataFrame:
        """Return the rows below the header of each accepted file for a layout, with one string column per field."""
        exprs = [
            f"get(cells, positions[{index}]) AS `{field.column}`"
            for index, field in enumerate(layout.fields)
        ]
        return self._below_header([layout]).selectExpr("file_name", "row_no", *exprs)

    def cells(self, content_type: ContentType) -> DataFrame:
        """Return one row per data cell of the given content type, reading all accepted files in one pass.

        The columns are ``file_name``, ``row_no``, the ``report_no`` of the file's layout, the field's
        ``heading`` and ``column``, and the ``cell``.
        """

        def get_field_specs(layout: Layout) -> list[dict]:
            report_no = self.layouts.index(layout)
            return [
                {
                    "index": index,
                    "report_no": report_no,
                    "heading": field.heading,
                    "column": field.column,
                }
                for index, field in enumerate(layout.fields)
                if field.content is content_type
            ]

        specs = self._by_kind(
            get_field_specs,
            "array<struct<index:int,report_no:int,heading:string,column:string>>",
        )
        return (
            self._below_header(
                [layout for layout in self.layouts if layout.fields_of(content_type)]
            )
            .select("file_name", "row_no", "cells", "positions", F.inline(specs))
            .selectExpr(
                "file_name",
                "row_no",
                "report_no",
                "heading",
                "column",
                "get(cells, positions[index]) AS cell",
            )
        )

    def conformance(self) -> DataFrame:
        """Report the header row, row count, missing and extra headings, and status of each file of a known kind.

        ``reason`` holds the rejection reason and is null for accepted files.
        """
        row_no = F.col("row_no")
        # Headers are always in the top rows, so a bitmask of those rows lets one pass count the rows below any header.
        top_row_bit = F.when(
            row_no.between(0, KEYWORD_SEARCH_ROWS - 1), F.expr("shiftleft(1L, row_no)")
        )
        data_row_count = F.bit_count(
            F.expr("shiftright(top_rows, header_row + 1)")
        ) + F.col("further_rows")
        file_stats = self._known_files.groupBy("file_name", "kind").agg(
            F.bit_or(top_row_bit).alias("top_rows"),
            F.count_if(row_no >= KEYWORD_SEARCH_ROWS).alias("further_rows"),
            F.bool_and(
                "readable" if "readable" in self.grid.columns else F.lit(True)
            ).alias("readable"),
        )
        required = self._needed_headings
        missing = F.sort_array(
            F.coalesce(F.array_except(required, "headings"), required)
        )
        extra = F.filter(
            "headings", lambda heading: ~F.array_contains(required, heading)
        )
        is_accepted = F.size(missing) == 0
        rejection_reason = (
            F.when(~F.col("readable"), "unreadable")
            .when(F.col("top_rows").isNull() & (F.col("further_rows") == 0), "empty")
            .when(F.col("header_row").isNull(), "no header row")
            .when(
                ~is_accepted,
                F.concat(F.lit("missing headings: "), F.array_join(missing, ", ")),
            )
        )
        return file_stats.join(self._headers, ["file_name", "kind"], "left").select(
            "file_name",
            "kind",
            "header_row",
            zero_if_null(data_row_count).alias("data_rows"),
            missing.alias("missing_headings"),
            zero_if_null(F.array_size(extra)).cast("bigint").alias("dropped_columns"),
            is_accepted.alias("accepted"),
            rejection_reason.alias("reason"),
        )

    def _below_header(self, layouts: Sequence[Layout]) -> DataFrame:
        return self._located_rows.filter(
            any_of(self._is_kind[layout.kind] for layout in layouts)
        )

    @cached_property
    def _located_rows(self) -> DataFrame:
        """Data rows of accepted files with their field ``positions``. They contain names and are never persisted."""
        if "is_data" in self.grid.columns:
            sequential_positions = self._by_kind(
                lambda layout: list(range(len(layout.fields))), "array<int>"
            )
            return self._known_files.filter("is_data").withColumn(
                "positions", sequential_positions
            )
        joined = self._positions.join(
            self._known_files.drop("kind"), "inner", spread_by=["row_no"]
        )
        return joined.filter("row_no > header_row")

    @cached_property
    def _positions(self) -> Lookup:
        """The 0-based position of each field per accepted file. Duplicate headings resolve to the leftmost one."""
        positions = F.transform(
            self._needed_headings,
            lambda name: F.array_position("headings", name).cast("int") - 1,
        )
        file_positions = self._headers.select(
            "file_name", "kind", "header_row", positions.alias("positions")
        )
        return Lookup.computed(
            file_positions.filter("array_min(positions) >= 0"), "file_name"
        )

    @cached_property
    def _headers(self) -> DataFrame:
        """One row per file that has a header, with its ``kind``, ``header_row`` and ``headings``."""
        fixed_header_row = self._by_kind(lambda layout: layout.header_row, "bigint")
        is_header = F.coalesce(
            F.col("row_no") == fixed_header_row, count_keyword_hits().isNotNull()
        )
        return (
            self._known_files.filter(
                (F.col("row_no") < KEYWORD_SEARCH_ROWS) & is_header
            )
            .groupBy("file_name", "kind")
            .agg(
                F.min("row_no").alias("header_row"),
                F.min_by("cells", "row_no").alias("headings"),
            )
        )

    @cached_property
    def _known_files(self) -> DataFrame:
        kind = F.coalesce(
            *[F.when(is_kind, name) for name, is_kind in self._is_kind.items()]
        )
        return self.grid.filter(any_of(self._is_kind.values())).withColumn("kind", kind)

    @cached_property
    def _needed_headings(self) -> Column:
        return self._by_kind(lambda layout: layout.headings, "array<string>")

    def _by_kind(self, get_value: Callable[[Layout], object], data_type: str) -> Column:
        """Look up a layout property for each row by its ``kind`` column."""
        values_by_kind = {layout.kind: get_value(layout) for layout in self.layouts}
        return typed_literal(values_by_kind, f"map<string,{data_type}>")[F.col("kind")]
