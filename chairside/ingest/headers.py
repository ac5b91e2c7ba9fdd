"""Detect the header row below the banner rows of an export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.text import is_filled, contains_any

# Keywords expected in the header of a transaction report.
HEADER_KEYWORDS = ("checkout", "transaction", "customer", "service", "qty")
MIN_KEYWORD_CELLS = 3
KEYWORD_SEARCH_ROWS = 40

FILL_SEARCH_ROWS = 15
FILL_LOOKAHEAD_ROWS = 5
MAX_UNNAMED_PERCENT = 20


def count_keyword_hits(keywords: Sequence[str] = HEADER_KEYWORDS) -> Column:
    """Count the cells in a grid row that contain a keyword. Return null if the row is not a header candidate."""
    hits = F.size(F.filter("cells", lambda cell: contains_any(cell, keywords))).cast(
        "bigint"
    )
    return F.when(
        F.col("row_no").between(0, KEYWORD_SEARCH_ROWS - 1)
        & (hits >= MIN_KEYWORD_CELLS),
        hits,
    )


def detect_header_by_keywords(
    grid: DataFrame, keywords: Sequence[str] = HEADER_KEYWORDS
) -> DataFrame:
    """Return each file's first row with enough keyword hits and its hit count, or nulls if no row qualifies."""
    candidate_row_no = F.when(F.col("hits").isNotNull(), F.col("row_no"))
    return (
        grid.withColumn("hits", count_keyword_hits(keywords))
        .groupBy("file_name")
        .agg(
            F.min(candidate_row_no).alias("header_row"),
            F.min_by("hits", candidate_row_no).alias("hits"),
        )
    )


def find_nearly_full_headers(grid: DataFrame) -> DataFrame:
    """Find each file's first row that is non-blank in nearly all columns used by the rows just below it.

    Files with no such row are omitted. No layout is needed, and only the top twenty rows of each file are shuffled.
    """
    top_rows = grid.filter(
        F.col("row_no").between(0, FILL_SEARCH_ROWS - 1 + FILL_LOOKAHEAD_ROWS)
    )
    lookahead_window = (
        Window.partitionBy("file_name")
        .orderBy("row_no")
        .rangeBetween(0, FILL_LOOKAHEAD_ROWS)
    )
    filled_count = F.size(F.filter("cells", is_filled))
    row_stats = top_rows.withColumn(
        "width", F.max(F.size("cells").cast("bigint")).over(lookahead_window)
    ).withColumn("unnamed", F.col("width") - filled_count)
    meets_fill_threshold = (filled_count > 0) & (
        F.col("unnamed") * 100 <= F.col("width") * MAX_UNNAMED_PERCENT
    )
    header = F.struct(
        F.col("row_no").alias("header_row"),
        "width",
        "unnamed",
        F.col("cells").alias("headings"),
    )
    return (
        row_stats.filter((F.col("row_no") < FILL_SEARCH_ROWS) & meets_fill_threshold)
        .groupBy("file_name")
        .agg(F.min_by(header, "row_no").alias("header"))
        .select("file_name", "header.*")
    )


def detect_header_by_fill(grid: DataFrame) -> DataFrame:
    """Return each file's first nearly full row with its width and unnamed column count, or nulls if it has none."""
    return (
        grid.select("file_name")
        .distinct()
        .join(find_nearly_full_headers(grid).drop("headings"), "file_name", "left")
    )
