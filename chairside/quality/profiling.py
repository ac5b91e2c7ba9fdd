"""Profile the size and completeness of loaded tables without exposing their values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.measures import whole_percent
from chairside.operators.reshape import union_by_name


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its data type, non-null count and fill rate. Each table is scanned once."""
    profiles = union_by_name(
        _profile_table(name, table) for name, table in tables.items()
    )
    return profiles.withColumn("pct_filled", whole_percent("n_filled", "n_rows"))


def load_summary(tables: Mapping[str, DataFrame], identity_map: DataFrame) -> DataFrame:
    """Return each table's row and column counts, plus one row per entity with its count of mapped names."""
    table_sizes = [
        table.selectExpr(
            f"'{name}' AS subject",
            "count(*) AS n_rows",
            f"{len(table.columns)}L AS n_columns",
        )
        for name, table in tables.items()
    ]
    name_counts = identity_map.groupBy(
        F.concat("entity", F.lit(" names")).alias("subject")
    ).agg(F.count("*").alias("n_rows"))
    return union_by_name([*table_sizes, name_counts])


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.lit(len(table.columns)).cast("bigint").alias("n_columns"),
            F.count(table[index]).alias("n_filled"),
        )
        for index, (column, data_type) in enumerate(table.dtypes)
    ]
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
