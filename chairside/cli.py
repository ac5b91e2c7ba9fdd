"""The command line: one command per job, and ``query`` for any single analysis."""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chairside.catalog import get_all_queries
from chairside.identity.pseudonyms import read_identity_map
from chairside.identity.queries import audit_name_collisions
from chairside.plans import publish
from chairside.plans.build import (
    Marts,
    UnusableBuildError,
    build_marts,
    compute_marts,
    read_marts,
)
from chairside.plans.erasure import erase_clients
from chairside.plans.findings import findings
from chairside.plans.ingest import ingest_folder, profile_folder, rejected_files
from chairside.plans.monthly import SalonStore
from chairside.plans.owner_views import write_owner_views
from chairside.plans.refresh import refresh
from chairside.quality.queries import get_build_verdict
from chairside.session import get_or_create_session
from chairside.settings import NON_EMPTY_BOUNDS, SINGLE_SALON_BOUNDS, Band, CheckBands
from chairside.sources.folders import join_path
from chairside.sources.tables import read_table
from chairside.sources.warehouse import Warehouse
from chairside.streaming.bookings import CalendarStream, RebookingStream
from chairside.streaming.job import read_table_stream
from chairside.streaming.revenue import DailyRevenueStream
from chairside.streaming.visits import OutreachStream, VisitStream
from chairside.streaming.workbooks import WorkbookStream

EXIT_FAILURE = 1

_STREAMS = ("workbooks", "visits", "outreach", "daily-revenue", "calendar", "rebooking")
_FOLDER_HELP = {
    "export_dir": "folder of exported workbooks",
    "exports": "folder of exported workbooks, or a .parquet table of decoded report rows",
    "data_dir": "folder of raw tables, each at <name>.parquet",
    "inbox": "folder in which workbooks arrive, or that has a subfolder of arriving Parquet files per table",
    "output_dir": "folder for the outputs, which are sorted into subfolders",
    "store_dir": "output folder that holds the whole history",
    "successor_dir": "new folder for the store without the erased clients",
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    # The commands print their own reports, which the library's log would only repeat.
    logging.getLogger("chairside").setLevel(logging.ERROR)
    if options.command is _list:
        return _list()
    try:
        return options.command(spark or get_or_create_session(), options) or 0
    except (AnalysisException, UnusableBuildError, ValueError) as error:
        print(f"chairside: {error}", file=sys.stderr)
        return EXIT_FAILURE


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Describe each workbook's header, size and columns without showing any data."""
    _print_report(
        profile_folder(spark, options.export_dir).orderBy("file_name", "column_no")
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn exported workbooks into typed, pseudonymized raw tables and an identity map."""
    ingested = ingest_folder(spark, options.export_dir, options.output_dir)
    _print_report(ingested.summary())
    _print_report(rejected_files(ingested.files))


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build the visit facts and retention marts; fail if a check does."""
    build = build_marts(
        spark,
        options.data_dir,
        Warehouse(options.output_dir).marts,
        options.as_of,
        _get_check_bands(options),
    )
    _print_report(build.summary())
    print(build.verdict)
    return 0 if build.verdict.usable else EXIT_FAILURE


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the build's checks without writing anything; fail if one does."""
    verdict = get_build_verdict(
        spark, options.data_dir, options.as_of, _get_check_bands(options)
    )
    print(verdict)
    return 0 if verdict.usable else EXIT_FAILURE


def _findings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the figures on revenue, conversion, service cycles, unconverted clients and value at risk."""
    _print_report(
        findings(
            read_table(spark, options.data_dir, "raw_transactions"),
            _build_marts(spark, options),
            options.as_of,
        )
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the five CSV tabs of the owner's dashboard."""
    marts = _build_marts(spark, options)
    named = _build_named_outreach(spark, marts, options)
    tabs = publish.write_dashboard(
        marts, named, Warehouse(options.output_dir).dashboard, options.as_of
    )
    for output in tabs.values():
        print(f"{output.path}\t{output.n_rows}")


def _outreach(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the owner's dated call list, with names."""
    named = _build_named_outreach(spark, _build_marts(spark, options), options)
    output = publish.write_call_list(
        named, Warehouse(options.output_dir).owner_only, options.as_of
    )
    print(f"{output.path}\t{output.n_rows}")


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the most frequent visitors, who may be merged namesakes."""
    _print_report(audit_name_collisions(spark, options.data_dir, options.identity_dir))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest, build, validate and publish in one restartable run; fail if a check does."""
    outcome = refresh(
        spark,
        options.exports,
        options.output_dir,
        options.as_of,
        _get_check_bands(options),
    )
    _print_report(outcome.rejected)
    print(outcome.verdict)
    return 0 if outcome.verdict.usable else EXIT_FAILURE


def _monthly(spark: SparkSession, options: argparse.Namespace) -> int:
    """Add fresh exports to the stored history, deduplicate, check, rebuild and publish; fail if a check does."""
    store = SalonStore(spark, options.store_dir)
    if options.history_dir:
        store.start_from(options.history_dir, options.identity_dir)
    updates = (
        read_table(spark, options.updates_dir, "appointment_updates")
        if options.updates_dir
        else None
    )
    run = store.refresh(
        options.exports,
        options.load_date,
        options.as_of,
        updates,
        _get_check_bands(options),
    )
    for report in (run.rejected, run.loads, run.integrity):
        _print_report(report)
    print(run.verdict)
    return 0 if run.verdict.usable else EXIT_FAILURE


def _owner(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the utilization and stylist views as CSV tabs for the owner alone."""
    for output in write_owner_views(
        spark, options.data_dir, options.output_dir, options.as_of
    ).values():
        print(f"{output.path}\t{output.n_rows}")


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a successor to a store in which the named clients, or all data, no longer occur."""
    names = None if options.everything else spark.read.text(options.names)
    _print_report(
        erase_clients(
            spark, options.store_dir, options.successor_dir, names, options.as_of
        ).orderBy("table_name")
    )
    print(
        f"Switch to {options.successor_dir}, then destroy {options.store_dir}: it still holds the erased data."
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a stored table current from arriving files, resuming where the last run stopped."""
    folder = join_path(options.output_dir, options.stream)

    def arriving(table: str) -> DataFrame:
        return read_table_stream(
            spark, join_path(options.inbox, table), table, options.files_per_batch
        )

    match options.stream:
        case "workbooks":
            _print_report(
                WorkbookStream(spark, folder).watch(
                    options.inbox, options.files_per_batch, options.every
                )
            )
        case "visits":
            VisitStream(spark, folder).run(arriving("raw_transactions"), options.every)
        case "outreach":
            OutreachStream(spark, folder, options.as_of).run(
                arriving("raw_transactions"), options.every
            )
        case "daily-revenue":
            DailyRevenueStream(spark, folder).run(
                arriving("raw_transactions"), options.every
            )
        case "calendar":
            calendar = CalendarStream(spark, folder, options.as_of)
            calendar.start_from(read_table(spark, options.inbox, "appointments"))
            calendar.run(arriving("appointment_updates"), options.every)
        case "rebooking":
            source = RebookingStream.both_sides(
                arriving("raw_cancellations"), arriving("appointments")
            )
            RebookingStream(spark, folder).run(source, options.every)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run any query by name; save its whole result, or show its first rows."""
    query = get_all_queries()[options.name]
    given = {
        name: getattr(options, name)
        for name in ("as_of", "load_date", "identity_dir", "output_dir")
    }
    accepted = {
        name: value
        for name, value in given.items()
        if name in inspect.signature(query).parameters
    }
    for folder in ("identity_dir", "output_dir"):
        if given[folder] and folder not in accepted:
            raise ValueError(f"{options.name} takes no --{folder.replace('_', '-')}")
    result = query(spark, options.data_dir, **accepted)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)


def _list() -> int:
    """List the queries that can be run by name."""
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chairside", description="Salon analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    dated, named, built = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="reporting date (today)",
    )
    named.add_argument(
        "--identity-dir", help="folder of the identity map (the data folder)"
    )
    built.add_argument(
        "--marts-dir", help="use this validated build instead of computing the marts"
    )

    def add(
        action: Callable, *folders: str, shared: Sequence = ()
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        command = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        command.set_defaults(command=action)
        _add_folder_arguments(command, *folders)
        return command

    add(_profile, "export_dir")
    add(_ingest, "export_dir", "output_dir")
    _add_band_arguments(
        add(_build, "data_dir", "output_dir", shared=[dated]), SINGLE_SALON_BOUNDS
    )
    _add_band_arguments(add(_validate, "data_dir", shared=[dated]), SINGLE_SALON_BOUNDS)
    add(_findings, "data_dir", shared=[dated, built])
    add(_dashboard, "data_dir", "output_dir", shared=[dated, named, built])
    add(_outreach, "data_dir", "output_dir", shared=[dated, named, built])
    add(_audit, "data_dir", shared=[named])
    _add_band_arguments(
        add(_refresh, "exports", "output_dir", shared=[dated]), NON_EMPTY_BOUNDS
    )

    monthly = add(_monthly, "exports", "store_dir", shared=[dated, named])
    _add_band_arguments(monthly, NON_EMPTY_BOUNDS)
    monthly.add_argument(
        "--load-date",
        type=date.fromisoformat,
        default=date.today(),
        help="date of this load (today)",
    )
    monthly.add_argument(
        "--history-dir",
        help="raw tables from earlier loads that a new store starts from",
    )
    monthly.add_argument(
        "--updates-dir", help="folder that holds appointment_updates.parquet"
    )
    add(_owner, "data_dir", "output_dir", shared=[dated])
    request = add(
        _erase, "store_dir", "successor_dir", shared=[dated]
    ).add_mutually_exclusive_group(required=True)
    request.add_argument("--names", help="text file with one name per line")
    request.add_argument("--everything", action="store_true")

    watch = add(_watch, shared=[dated])
    watch.add_argument("stream", choices=_STREAMS)
    _add_folder_arguments(watch, "inbox", "output_dir")
    watch.add_argument(
        "--every",
        help='keep running at this interval, such as "5 minutes" (stop when caught up)',
    )
    watch.add_argument("--files-per-batch", type=int, default=10_000)

    query = add(_query, shared=[dated, named])
    query.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of those that the list command prints",
    )
    _add_folder_arguments(query, "data_dir")
    query.add_argument(
        "--load-date",
        type=date.fromisoformat,
        default=date.today(),
        help="date of a merge (today)",
    )
    query.add_argument(
        "--output-dir",
        help="where a query that writes tables keeps them (a fresh work folder)",
    )
    query.add_argument("--save", help="write the result as Parquet to this new path")
    query.add_argument(
        "--show", type=int, default=40, help="rows to show if the result is not saved"
    )
    add(_list)
    return parser


def _add_folder_arguments(command: argparse.ArgumentParser, *folders: str) -> None:
    for folder in folders:
        command.add_argument(folder, help=_FOLDER_HELP[folder])


def _add_band_arguments(command: argparse.ArgumentParser, defaults: CheckBands) -> None:
    for name, default in vars(defaults).items():
        hint = f"plausible range; leave out HIGH for no limit ({default.low}:{default.high or ''})"
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=_band,
            default=default,
            metavar="LOW:HIGH",
            help=hint,
        )


def _band(text: str) -> Band:
    low, _, high = text.partition(":")
    try:
        return Band(float(low), float(high) if high else None)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a range such as 1:200 or 1:"
        ) from None


def _get_check_bands(options: argparse.Namespace) -> CheckBands:
    return CheckBands(
        options.transaction_rows, options.total_revenue, options.outreach_rows
    )


def _build_marts(spark: SparkSession, options: argparse.Namespace) -> Marts:
    if options.marts_dir:
        return read_marts(spark, options.marts_dir, options.as_of)
    return compute_marts(
        read_table(spark, options.data_dir, "raw_transactions"), options.as_of
    )


def _build_named_outreach(
    spark: SparkSession, marts: Marts, options: argparse.Namespace
) -> DataFrame:
    identity_map = read_identity_map(spark, options.identity_dir or options.data_dir)
    return publish.with_outreach_names(marts.mart_outreach, identity_map)


def _print_report(report: DataFrame) -> None:
    """Print a report as tab-separated text, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(report.columns)
    writer.writerows(report.toLocalIterator())
    print()
