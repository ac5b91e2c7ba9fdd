"""Prefilter tests: rows that cannot match are not shuffled, and false positives do not affect results."""

from datetime import date

import pytest

from chairside.ingest.layouts import TRANSACTIONS
from chairside.operators import sieve
from chairside.operators.joins import Lookup
from chairside.plans.queries import refresh_warehouse
from chairside.quality.loads import (
    deduplicate_exports,
    load_deltas,
    build_duplicate_filter,
)
from tests.exports import make_grid_rows, report, make_ticket_line
from tests.support import (
    make_incompressible_sales,
    sale,
    save_tables,
    get_shuffle_file_sizes,
    get_shuffle_bytes_since,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(params=[sieve.MAX_WORDS, 1], ids=["roomy", "full"])
def max_words(request, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_WORDS", request.param)
    return request.param


def test_sparse_join_matches_plain_join(spark, as_if_large, max_words):
    df = spark.range(400).selectExpr("nullif(id % 200, 7) AS key", "id")
    lookup_df = spark.range(2, 300, 5).selectExpr(
        "nullif(id, 7) AS key", "-id AS value"
    )
    lookup = Lookup(lookup_df, "key")
    for how in ("left", "inner", "left_semi", "left_anti"):
        assert collect_sorted_tuples(
            lookup.sparse_join(df, how)
        ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_deduplication_handles_hash_collisions(spark, max_words):
    # Hashing skips nulls, so rows with the same amount in either tax or tip collide.
    taxed_sales = [
        sale("a", "2026-01-15", price, tax=1, load_date="2026-02-01")
        for price in range(60)
    ]
    tipped_sales = [sale("a", "2026-01-15", price, tip=1) for price in range(30)]
    lines_df = table(
        spark,
        "raw_transactions",
        [*taxed_sales, *tipped_sales, sale("a", "2026-01-15", 40, tax=1)],
    )
    duplicate_filter = build_duplicate_filter(lines_df)
    assert duplicate_filter.words.count() == min(31, max_words)
    assert collect_sorted_tuples(
        deduplicate_exports(lines_df, duplicate_filter)
    ) == collect_sorted_tuples(
        table(spark, "raw_transactions", [*taxed_sales, *tipped_sales])
    )
    load_stats = collect_sorted_tuples(
        load_deltas(lines_df, duplicate_filter), "load_date", "n_rows", "resent_rows"
    )
    assert load_stats == [(date(2026, 2, 1), 60, 0), (date(2026, 8, 1), 31, 1)]


def test_warehouse_refresh_avoids_shuffling_unique_unchanged_lines(
    spark, as_if_large, tmp_path
):
    lines = [
        *make_incompressible_sales(500, load_date="2026-02-01"),
        *make_incompressible_sales(2, load_date="2026-02-01"),
        *make_incompressible_sales(3),
    ]
    # The client name is fictional.
    amended_rows = make_grid_rows(
        {
            "TransactionList_2026-09-01_north.xlsx": report(
                TRANSACTIONS, [make_ticket_line("T9", "Ana Lee", 5)]
            )
        }
    )
    data_dir = save_tables(
        tmp_path / "data",
        raw_transactions=lines,
        identity_map=[],
        report_rows=amended_rows,
        appointment_updates=[],
    )
    shuffle_baseline = get_shuffle_file_sizes(spark)
    result_df = refresh_warehouse(spark, data_dir, output_dir=str(tmp_path / "store"))
    assert (
        get_shuffle_bytes_since(spark, shuffle_baseline)
        < sum(len(line["item"]) for line in lines) / 4
    )
    summary = {
        (row.section, row.label): (row.n, row.figure) for row in result_df.collect()
    }
    assert summary["load", "2026-02-01"] == (501, 0) and summary[
        "load", "2026-08-01"
    ] == (3, 3)
    assert summary["integrity", "duplicate_lines"] == (2, None)
    assert summary["validation", "transaction_rows"] == (1, 502)
