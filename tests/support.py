"""Test helpers for building small tables and comparing results with their SQL definitions."""

import csv
import math
import random
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, suppress
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from chairside.definitions import build_sql_definition
from chairside.marts.visits import aggregate_visits, service_lines
from chairside.settings import AS_OF
from chairside.sources.folders import write_marker
from chairside.sources.schemas import TABLE_SCHEMAS

# Force large-data query plans on small inputs by disabling auto-broadcast joins and AQE partition coalescing.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,0)": pa.decimal128(18, 0),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema. Omitted columns are null; times may be ISO strings and decimals plain numbers."""
    rows = list(rows)
    assert all(
        set(row) <= set(TABLE_SCHEMAS[table_name]) for row in rows
    ), "a row has a column that its table lacks"
    return pa.table(
        {
            column: pa.array(
                [_coerce_value(row.get(column), dtype) for row in rows],
                _ARROW_TYPES[dtype],
            )
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        ", ".join(
            f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[table_name].items()
        ),
    )


def save_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table as a Parquet file in ``output_dir`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def sale(
    client: str | None, day: date | str, price: float | None = 50, **columns
) -> dict:
    """Build a service line item paid in full on ``day``."""
    line = {
        "client_id": client,
        "checkout_date": str(day),
        "price": price,
        "amount_paid": price,
    }
    return {
        **line,
        "transaction_type": "Services",
        "item": "Haircut",
        "load_date": "2026-08-01",
        **columns,
    }


def make_regular_client_sales(
    client: str, gap_days: Iterable[int], days_since_last_visit: int, **columns
) -> list[dict]:
    """Build one sale per visit, spaced by ``gap_days`` and ending ``days_since_last_visit`` days before ``AS_OF``."""
    visit_dates = [days_ago(days_since_last_visit)]
    for gap in reversed(list(gap_days)):
        visit_dates.insert(0, visit_dates[0] - timedelta(days=gap))
    return [sale(client, day, **columns) for day in visit_dates]


def make_incompressible_sales(count: int, **columns) -> list[dict]:
    """Build one line item per transaction, with a random synthetic item name to defeat compression."""
    items = [random.Random(n).randbytes(4000).hex() for n in range(count)]
    return [
        sale("a", "2026-01-15", transaction_id=f"T{n}", item=item, **columns)
        for n, item in enumerate(items)
    ]


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days=days)


def make_service_lines_df(spark: SparkSession, sales: Iterable[Mapping]) -> DataFrame:
    return service_lines(table(spark, "raw_transactions", sales))


def make_visits_df(spark: SparkSession, sales: Iterable[Mapping]) -> DataFrame:
    return aggregate_visits(make_service_lines_df(spark, sales))


def make_appointments_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build an appointments DataFrame with IDs starting at 1 and a default status of completed."""
    defaults = {"status": "completed", "updated_at": "2026-01-01"}
    return table(
        spark,
        "appointments",
        [{"appointment_id": n, **defaults, **row} for n, row in enumerate(rows, 1)],
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def run_sql(data_dir: str, statement: str, **table_overrides: pa.Table) -> pa.Table:
    """Run a DuckDB statement over the tables in ``data_dir``, with ``table_overrides`` taking precedence."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if table_name in table_overrides:
                connection.register(table_name, table_overrides[table_name])
            elif path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, definition: str, data_dir: str, **table_overrides: pa.Table
) -> None:
    """Assert that the result has the same columns, types and rows as the output of a SQL definition."""
    expected = run_sql(data_dir, build_sql_definition(definition), **table_overrides)
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert [_normalize_type_name(dtype) for dtype in actual.schema.types] == [
        _normalize_type_name(dtype) for dtype in expected.schema.types
    ]
    assert_same_rows(
        *[
            [tuple(row.values()) for row in arrow_table.to_pylist()]
            for arrow_table in (actual, expected)
        ]
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets. Doubles use a tolerance because summation order is nondeterministic."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


@contextmanager
def settings(spark: SparkSession, options: Mapping[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at(table_name: str, step: int | None = None):
    """Inject a failure between writing a stored table's files and committing them, and assert that the block raises."""

    def write_marker_or_fail(
        spark: SparkSession, location: str, text: str = ""
    ) -> None:
        if (
            f"/{table_name}/_commits/{'' if step is None else f'{step:010d}'}"
            in location
        ):
            raise RuntimeError("stopped on purpose")
        write_marker(spark, location, text)

    with mock.patch("chairside.sources.stored.write_marker", write_marker_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle data file in a local session."""
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def get_shuffle_bytes_since(spark: SparkSession, baseline: Mapping[Path, int]) -> int:
    """Return the total size of shuffle files not in ``baseline``, a snapshot from :func:`get_shuffle_file_sizes`."""
    return sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in baseline
    )


def read_stored_text(output_dir: Path | str) -> str:
    """Return the lowercased contents of all Parquet, CSV and JSON part files under a directory, for leak checks."""
    files = [path for path in Path(output_dir).rglob("part-*") if path.is_file()]
    assert files, f"nothing was written under {output_dir}"
    return "".join(
        str(pq.read_table(f).to_pylist()) if f.suffix == ".parquet" else f.read_text()
        for f in files
    ).lower()


def read_csv_rows(output_dir: Path | str) -> list[dict]:
    """Read the rows of a CSV output in part-file order."""
    parts = [
        path.read_text().splitlines(keepends=True)
        for path in sorted(Path(output_dir).glob("part-*"))
    ]
    return [row for lines in parts for row in csv.DictReader(lines)]


def _coerce_value(value, dtype: str):
    if value is None:
        return None
    if dtype == "timestamp_ntz":
        return datetime.fromisoformat(str(value))
    if dtype == "date":
        return date.fromisoformat(str(value))
    return Decimal(str(value)) if dtype.startswith("decimal") else value


def _normalize_type_name(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ],
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
