"""Tests for mid-batch failure recovery and incremental input in streaming jobs. All names are fictional."""

import re
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest

from chairside.definitions import build_sql_definition
from chairside.ingest.layouts import TRANSACTIONS
from chairside.ingest.queries import scan_workbooks
from chairside.settings import AS_OF
from chairside.streaming import queries
from chairside.streaming.job import read_table_stream
from chairside.streaming.revenue import DailyRevenueStream
from chairside.streaming.visits import OutreachStream, VisitStream
from chairside.streaming.workbooks import WorkbookStream
from tests.exports import report, make_ticket_line, write_workbooks
from tests.odd_data import write_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    days_ago,
    make_incompressible_sales,
    make_regular_client_sales,
    run_sql,
    sale,
    settings,
    get_shuffle_file_sizes,
    get_shuffle_bytes_since,
    stopped_at,
    read_stored_text,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=5)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a sales file to the input directory and returns a stream over that directory."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_sales_file(sales):
        pq.write_table(
            make_arrow_table("raw_transactions", sales),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        return read_table_stream(
            spark, str(input_dir), "raw_transactions", files_per_batch=1
        )

    return add_sales_file


@pytest.mark.parametrize(
    ("query", "last_table", "definition"),
    [
        (queries.stream_visits, "visits", "client_visits"),
        (queries.stream_overdue_regulars, f"outreach_{AS_OF}", "overdue_regulars"),
        (queries.stream_daily_revenue, "daily_revenue", "daily_revenue"),
        (queries.stream_booking_calendar, "calendar", "booking_calendar"),
        (queries.stream_cancellation_rebooking, "rebookings", "cancellation_rebooking"),
    ],
)
def test_output_is_exactly_once_after_failure_between_batch_writes(
    spark, odd_data, tmp_path, query, last_table, definition
):
    with stopped_at(last_table, step=2):
        query(spark, odd_data, output_dir=str(tmp_path))
    assert_matches_sql(
        query(spark, odd_data, output_dir=str(tmp_path)), definition, odd_data
    )
    assert len(list(tmp_path.glob("_checkpoint/commits/[0-9]*"))) == 3


def test_replayed_batch_updates_state_after_failure_before_checkpoint_commit(
    spark, odd_data, tmp_path
):
    original_process = VisitStream.process

    def process_then_fail(job, batch_df, step):
        original_process(job, batch_df, step)
        if step == 2:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(VisitStream, "process", process_then_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        queries.stream_visits(spark, odd_data, str(tmp_path))
    assert_matches_sql(
        queries.stream_visits(spark, odd_data, str(tmp_path)), "client_visits", odd_data
    )


def test_stream_config_is_isolated_from_session_config(spark, tmp_path, deliver):
    original_conf = spark.conf.getAll
    assert (
        VisitStream(spark, str(tmp_path), state_partitions=2)
        .run(deliver(make_regular_client_sales("a", [7], 1)))
        .count()
        == 2
    )
    assert len(list(tmp_path.glob("_checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.getAll == original_conf


def test_outreach_list_reflects_new_sales_and_as_of_date_changes(
    spark, tmp_path, deliver
):
    def run_batch(sales, as_of=AS_OF):
        outreach_df = OutreachStream(spark, str(tmp_path / "job"), as_of).run(
            deliver(sales)
        )
        return collect_sorted_tuples(outreach_df, "n_visits", "typical_gap_days")

    assert run_batch(make_regular_client_sales("a", [40, 40], 100)) == [(3, 40.0)]
    assert run_batch([sale("a", days_ago(120))]) == [(4, 20.0)]
    assert run_batch([sale("a", days_ago(1))]) == []
    assert run_batch([], AS_OF + timedelta(days=60)) == [(5, 30.0)]


def test_deduplication_keeps_earliest_load_even_if_it_arrives_late(
    spark, tmp_path, deliver
):
    def run_batch(n_copies, load_date):
        sales = [sale(None, "2026-01-15", 10, load_date=load_date)] * n_copies
        return collect_sorted_tuples(
            DailyRevenueStream(spark, str(tmp_path / "job")).run(deliver(sales)),
            "n_lines",
            "total_paid",
        )

    assert run_batch(3, "2026-03-01") == [(3, 30)]
    assert run_batch(1, "2026-02-01") == [(1, 10)]
    assert run_batch(1, "2026-02-01") == [(2, 20)]
    assert run_batch(5, "2026-03-01") == [(2, 20)]


def test_new_lines_are_shuffled_only_for_ledger_write(
    spark, as_if_large, tmp_path, deliver
):
    job = DailyRevenueStream(spark, str(tmp_path / "job"))
    lines = make_incompressible_sales(600)
    job.run(deliver(lines[:300]))
    batch = [
        *lines[300:],
        lines[5],
        *make_incompressible_sales(3, load_date="2026-09-01"),
    ]
    shuffle_baseline = get_shuffle_file_sizes(spark)
    daily_revenue_df = job.run(deliver(batch))
    assert get_shuffle_bytes_since(spark, shuffle_baseline) < 1.25 * sum(
        len(line["item"]) for line in batch
    )
    assert collect_sorted_tuples(daily_revenue_df, "n_lines", "total_paid") == [
        (601, 30050)
    ]


def test_daily_revenue_does_not_require_adaptive_execution(spark, odd_data):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_matches_sql(
            queries.stream_daily_revenue(spark, odd_data), "daily_revenue", odd_data
        )


def test_pseudonyms_are_stable_across_batches_and_restarts(spark, tmp_path):
    def make_export(*names):
        return report(TRANSACTIONS, [make_ticket_line("T", name, 1) for name in names])

    job = WorkbookStream(spark, str(tmp_path / "job"))
    input_dir = write_workbooks(
        tmp_path / "inbox",
        {
            "TransactionList_2.xlsx": make_export("Bo Tamm"),
            "TransactionList_x.xlsx": b"?",
        },
    )
    job.watch(input_dir, files_per_batch=5)
    new_files = {
        "TransactionList_1.xlsx": make_export("Ana Lee", "BO  TAMM", "nan"),
        "TransactionList_y.xlsx": {0: ["No header"]},
    }
    write_workbooks(
        tmp_path / "inbox",
        new_files
        | {"TransactionList_z.xlsx": b"", "Customers_1.xlsx": make_export("Cy Dorn")},
    )
    with stopped_at("streamed_sale_lines"):
        job.watch(input_dir, files_per_batch=5)
    rejected_df = job.watch(input_dir, files_per_batch=5)

    assert [reason for _, reason in collect_sorted_tuples(rejected_df)] == [
        "unreadable",
        "no header row",
        "unreadable",
    ]
    client_ids = [
        client_id
        for *_, client_id in collect_sorted_tuples(
            job.read(), "file_name", "row_no", "client_id"
        )
    ]
    assert client_ids == ["client_0002", "client_0001", None, "client_0001"]
    assert "tamm" not in read_stored_text(tmp_path / "job" / "raw")


def test_rejected_files_are_reported_while_stream_is_running(spark, tmp_path):
    class StopAfterReportStream(WorkbookStream):
        def report(self):
            has_batch = self.lines.has_step(1) and self.files.has_step(1)
            super().report()
            if has_batch:
                raise InterruptedError

    input_dir = write_workbooks(
        tmp_path / "inbox",
        {"TransactionList_x.xlsx": b"?", "TransactionList_y.xlsx": b""},
    )
    with mock.patch("chairside.streaming.job.REPORT_SECONDS", 1), pytest.raises(
        InterruptedError
    ):
        StopAfterReportStream(spark, str(tmp_path)).watch(
            input_dir, files_per_batch=5, every="1 second"
        )
    assert (
        spark.read.parquet(
            str(tmp_path / "operations" / "rejected_files.parquet")
        ).count()
        == 2
    )


def test_no_tombstone_is_written_for_client_never_on_outreach_list(
    spark, tmp_path, deliver
):
    OutreachStream(spark, str(tmp_path), AS_OF).run(
        deliver(
            [*make_regular_client_sales("late", [30, 30], 99), sale("newcomer", AS_OF)]
        )
    )
    assert "newcomer" not in read_stored_text(tmp_path / f"outreach_{AS_OF}")


def test_streaming_ingest_matches_batch_except_for_pseudonym_numbering(
    spark, medium_data
):
    report_rows = scan_workbooks(spark, medium_data).drop("readable").toArrow()
    statement = (
        f"{build_sql_definition('ingest_transactions')} ORDER BY file_name, row_no"
    )
    expected = [
        tuple(row.values())
        for row in run_sql(medium_data, statement, report_rows=report_rows).to_pylist()
    ]
    actual = collect_sorted_tuples(queries.stream_workbook_ingest(spark, medium_data))
    assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
    for index, entity in ((-2, "client"), (-1, "stylist")):
        id_pairs = {
            (actual_row[index], expected_row[index])
            for actual_row, expected_row in zip(actual, expected, strict=True)
        } - {(None, None)}
        assert (
            len(id_pairs)
            == len({actual_id for actual_id, _ in id_pairs})
            == len({expected_id for _, expected_id in id_pairs})
        )
        assert all(
            re.fullmatch(rf"{entity}_\d{{4,}}", pseudonym)
            for pair in id_pairs
            for pseudonym in pair
        )
