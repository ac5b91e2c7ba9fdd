"""Tests for stored tables, CSV output and the shared working directory."""

from datetime import date
from types import SimpleNamespace

import pytest

from chairside.session import SHARED_FOLDER_SETTING, get_shared_folder
from chairside.sources.stored import TOMBSTONE_COLUMN, StoredTable
from chairside.sources.tables import write_csv
from tests.support import (
    LARGE_DATA_CONFIG,
    read_csv_rows,
    settings,
    stopped_at,
    collect_sorted_tuples,
)

SCHEMA = {"key": "string", "value": "bigint"}


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from key-value pairs. A ``None`` value marks a tombstone."""

    def make_df(*pairs):
        return spark.createDataFrame(
            [(*pair, pair[1] is None) for pair in pairs],
            f"key string, value int, {TOMBSTONE_COLUMN} boolean",
        )

    return make_df


def test_upsert_inserts_updates_and_deletes_rows(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ("key",))
    assert collect_sorted_tuples(table.read()) == []
    table.start_from(rows(("a", 1), ("b", 1), ("c", 1)))
    table.apply(1, rows(("a", 2), ("b", None), ("d", 2)))
    table.apply(5, rows(("b", 3), ("d", None)))
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("b", 3), ("c", 1)]
    assert collect_sorted_tuples(
        table.read(matching=spark.createDataFrame([("c",), ("d",)], "key string"))
    ) == [("c", 1)]
    assert collect_sorted_tuples(table.read(before=5)) == [("a", 2), ("c", 1), ("d", 2)]


def test_apply_is_idempotent_and_rejects_out_of_order_steps(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for step in (1, 3, 3, 1):
        table.apply(step, rows(("a", step)))
    table.start_from(rows(("late", 0)))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", 3)]
    with pytest.raises(ValueError, match="too late"):
        table.apply(2, rows(("a", 2)))


def test_uncommitted_write_is_not_visible(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, ("key",))
    table.start_from(rows(("a", 1)))
    with stopped_at("table"):
        table.replace(rows(("b", 2)))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.replace(rows(("c", 3)))
    assert collect_sorted_tuples(table.read()) == [("c", 3)]


def test_upsert_replaces_all_rows_for_key(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ("key",), many_rows_per_key=True)
    table.start_from(rows(("a", 1), ("a", 2), ("b", 1), (None, 7), (None, 7)))
    table.apply(1, rows(("a", 3), ("a", 3), ("a", 3)))
    assert collect_sorted_tuples(table.read()) == [
        (None, 7),
        (None, 7),
        ("a", 3),
        ("a", 3),
        ("a", 3),
        ("b", 1),
    ]


@pytest.mark.parametrize("options", [{}, LARGE_DATA_CONFIG], ids=["small", "large"])
def test_copy_on_write_rewrites_only_affected_files_and_reads_without_joins(
    spark, tmp_path, rows, options, capsys
):
    table = StoredTable(
        spark, str(tmp_path / "table"), SCHEMA, ("key",), many_rows_per_key=True
    )
    with settings(spark, options):
        table.start_from(rows(("a", 1), ("a", 1), ("b", 1), (None, 1)).coalesce(1))
        table.apply(1, rows(("c", 2), ("d", 2)).coalesce(1))
        with stopped_at("table"):
            table.apply(2, rows(("c", 9)))
        table.apply(2, rows(("a", 3)))
        (commit_path,) = tmp_path.glob("table/_commits/0000000002-*")
        rewritten_df = spark.read.parquet(str(tmp_path / "table" / commit_path.name))
        assert collect_sorted_tuples(rewritten_df, *SCHEMA) == [
            (None, 1),
            ("a", 3),
            ("b", 1),
        ]
        for superseded_file in tmp_path.glob("table/*-full-*/*.parquet"):
            superseded_file.write_bytes(b"damaged on purpose")
        table.apply(3, rows(("b", None), ("d", 4), ("d", 4)))
        assert collect_sorted_tuples(table.read()) == [
            (None, 1),
            ("a", 3),
            ("c", 2),
            ("d", 4),
            ("d", 4),
        ]
        table.read().explain()
    assert "Join" not in capsys.readouterr().out


def test_compaction_preserves_rows_and_reads_only_snapshot_files(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ("key",), compact_every=2)
    for step in (1, 2, 3):
        table.apply(step, rows(("a", step), (f"k{step}", step)))
    assert collect_sorted_tuples(table.read()) == [
        ("a", 3),
        ("k1", 1),
        ("k2", 2),
        ("k3", 3),
    ]
    assert all("-full-" in path for path in table.read().inputFiles())
    assert collect_sorted_tuples(table.read(before=3)) == [
        ("a", 2),
        ("k1", 1),
        ("k2", 2),
    ]


def test_append_only_table_is_compacted(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, compact_every=2)
    for step in (1, 2, 3):
        table.apply(step, rows(("a", step)))
    assert all("-full-" in path for path in table.read().inputFiles())
    assert table.read().count() == 3 and collect_sorted_tuples(table.read_step(3)) == [
        ("a", 3)
    ]


def test_month_filter_prunes_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), {"day": "date"}, dated_by="day")
    for step in (1, 2):
        table.apply(
            step,
            spark.sql(
                f"VALUES (DATE '2026-01-0{step}'), (DATE '2026-02-0{step}') AS days(day)"
            ),
        )
    for january_file in tmp_path.glob("*/_month=2026-01-01/*.parquet"):
        january_file.write_bytes(b"damaged on purpose")
    assert collect_sorted_tuples(table.read(months=[date(2026, 2, 1)])) == [
        (date(2026, 2, 1),),
        (date(2026, 2, 2),),
    ]


def test_key_filter_is_pushed_down_for_clustered_table(spark, tmp_path, rows, capsys):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ("key",), clustered_by="key")
    table.start_from(rows(("a", 1), ("b", 1), ("c", 1)))
    table.read(matching=spark.sql("SELECT 'b' AS key")).explain("formatted")
    assert "EqualTo(key,b)" in capsys.readouterr().out


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'say "hi", twice',
        "back\\slash\\",
        "two\nlines",
        "Zoë",
        "#hash",
        "null",
    ]
    input_df = spark.createDataFrame(
        [(text, n) for n, text in enumerate(texts)], "`Their text ($)` string, n int"
    )
    output = write_csv(input_df, str(tmp_path), "tab")
    assert output.n_rows == len(texts)
    assert collect_sorted_tuples(output.rows) == collect_sorted_tuples(input_df)
    assert [row["Their text ($)"] for row in read_csv_rows(output.path)] == [
        text or "" for text in texts
    ]


def make_stub_session(master: str, options: dict):
    return SimpleNamespace(
        conf=options,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_uses_configured_shared_folder_without_local_fallback():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session("yarn", {}))
