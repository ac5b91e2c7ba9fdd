"""End-to-end CLI tests, from ingesting exports to writing owner reports. All names are fictional."""

import pyarrow.parquet as pq
import pytest

from chairside.cli import main
from chairside.streaming.visits import VisitStream
from tests.exports import make_salon_exports, write_workbooks
from tests.support import (
    make_arrow_table,
    read_csv_rows,
    make_regular_client_sales,
    save_tables,
)

AS_OF_ARGS = ("--as-of", "2026-08-01")


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""

    def run_command(*args):
        return main([str(arg) for arg in args], spark), capsys.readouterr().out

    return run_command


@pytest.fixture
def exports(tmp_path):
    return write_workbooks(tmp_path / "exports", make_salon_exports())


def test_pipeline_commands_run_end_to_end(run, exports, tmp_path):
    raw_dir = tmp_path / "raw"
    identity_args = ("--identity-dir", tmp_path / "identities")
    marts_args = ("--marts-dir", tmp_path / "marts")
    exit_code, stdout = run("ingest", exports, tmp_path)
    assert (
        exit_code == 0
        and "Customers_2026-08-01_south.xlsx\tmissing headings: Name" in stdout
    )

    assert run("validate", raw_dir, *AS_OF_ARGS)[0] == 1
    exit_code, stdout = run("build", raw_dir, tmp_path, *AS_OF_ARGS)
    assert (
        exit_code == 1 and "must not be used: transaction_rows, total_revenue" in stdout
    )
    assert (
        run("dashboard", raw_dir, tmp_path, *AS_OF_ARGS, *identity_args, *marts_args)[0]
        == 1
    )
    assert not (tmp_path / "dashboard").exists()

    assert (
        run(
            "build",
            raw_dir,
            tmp_path,
            *AS_OF_ARGS,
            "--transaction-rows",
            "1:5",
            "--total-revenue",
            "250:"
        )[0]
        == 0
    )
    assert (
        "overdue\tall\tclients_overdue\t1.0"
        in run("findings", raw_dir, *AS_OF_ARGS, *marts_args)[1]
    )
    assert (
        "monthly_revenue.csv\t4"
        in run(
            "dashboard", raw_dir, tmp_path, *AS_OF_ARGS, *identity_args, *marts_args
        )[1]
    )
    assert run("outreach", raw_dir, tmp_path, *AS_OF_ARGS, *identity_args)[0] == 0
    assert (
        read_csv_rows(tmp_path / "owner_only" / "outreach_list_2026-08-01.csv")[0][
            "Client"
        ]
        == "Mary-Jo O'Neil"
    )
    audit_output = run("audit", raw_dir, *identity_args)[1]
    assert (
        audit_output.splitlines()[1].startswith("client_0001\t3")
        and "neil" not in audit_output.lower()
    )


def test_refresh_fails_when_no_clients_are_overdue(run, exports, tmp_path):
    exit_code, stdout = run("refresh", exports, tmp_path, "--as-of", "2030-01-01")
    assert (
        exit_code == 1
        and "FAILED outreach_rows" in stdout
        and "missing headings" in stdout
    )


def test_profile_prints_headings_without_cell_values(run, exports):
    stdout = run("profile", exports)[1]
    assert "Checkout Date" in stdout and "Tamm" not in stdout


def test_watch_processes_available_data_and_exits(spark, run, tmp_path):
    (tmp_path / "raw_transactions").mkdir()
    pq.write_table(
        make_arrow_table("raw_transactions", make_regular_client_sales("a", [7], 1)),
        tmp_path / "raw_transactions" / "1.parquet",
    )
    assert run("watch", "visits", tmp_path, tmp_path / "live")[0] == 0
    assert VisitStream(spark, str(tmp_path / "live" / "visits")).read().count() == 2


def test_queries_can_be_listed_shown_and_saved(spark, run, small_data, tmp_path):
    assert "yearly_revenue: Money taken" in run("list")[1]
    assert "total_paid" in run("query", "yearly_revenue", small_data)[1]
    run(
        "query",
        "cohort_retention_yearly",
        small_data,
        "--as-of",
        "2023-01-01",
        "--save",
        tmp_path / "result",
    )
    assert [
        row.cohort_year
        for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ] == [2022]


def test_invalid_input_prints_error_message_instead_of_traceback(
    spark, capsys, small_data, tmp_path
):
    undated_data_dir = save_tables(
        tmp_path,
        raw_transactions=make_regular_client_sales("a", [7], 1, load_date=None),
    )
    error_cases = {
        "Path does not exist": ["ingest", str(tmp_path / "nowhere"), str(tmp_path)],
        "takes no --identity-dir": [
            "query",
            "yearly_revenue",
            small_data,
            "--identity-dir",
            undated_data_dir,
        ],
        "without a load_date": [
            "query",
            "refresh_marts_incrementally",
            undated_data_dir,
        ],
    }
    for message, args in error_cases.items():
        assert main(args, spark) == 1
        assert message in capsys.readouterr().err
