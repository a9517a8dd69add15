"""Command-line interface. See `python -m cabstand --help`."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cabstand.catalog import all_queries
from cabstand.operators.cleaning import clean_trips
from cabstand.operators.filters import MAX_DISTANCE, MAX_FARE, TripFilter
from cabstand.plans import (
    amendments,
    full_loads,
    history,
    incremental_loads,
    layout,
    retention,
    roll_forward,
)
from cabstand.plans.cube import read_cube, refresh_cube
from cabstand.reports.report import NO_DATA, report_from_cube, trip_report
from cabstand.session import build_session
from cabstand.sources.csv_files import export_trips_csv
from cabstand.sources.folders import save_parquet
from cabstand.sources.raw_files import read_raw_trips
from cabstand.sources.tables import open_table, read_table
from cabstand.sources.trips_table import scan_trips

_MAX_DISPLAY_ROWS = 40
_RAW_SOURCE_HELP = "a Parquet file, folder or glob of raw trips"
_FEED_HELP = "a Parquet file, folder or glob of amendments"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    options.run(
        SparkSession.getActiveSession() or build_session(options.master), options
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the table with cleaned trips from one or more sources."""
    counts = full_loads.load_mixed_layouts(spark, options.sources, options.table)
    print(f"{counts.rows_ready:,} rows ready, {counts.rows_loaded:,} rows in the table")


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the table from CSV files, rejecting any file with a malformed line."""
    result = full_loads.bulk_load_csv(spark, options.source, options.table)
    print(f"{result.counts.rows_loaded:,} rows in the table; rejected files:")
    _save_or_show(result.rejected_files, options.to)


def _append(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the delivery months that have not been loaded yet."""
    raw_df = read_raw_trips(spark, options.source)
    for month, counts in incremental_loads.append_new_months(
        raw_df, options.table, options.loaded_through
    ).items():
        print(f"{month:%Y-%m}: {counts.rows_loaded:,} rows appended")


def _replace_month(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace one pickup month with its re-issued trips."""
    print(
        incremental_loads.replace_trip_month(
            read_raw_trips(spark, options.source), options.table, options.month
        )
    )


def _insert_missing(spark: SparkSession, options: argparse.Namespace) -> None:
    """Insert the source trips that are not already in the table."""
    print(
        incremental_loads.insert_missing_trips(
            read_raw_trips(spark, options.source), options.table
        )
    )


def _amend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge an amendment feed of updates, inserts and deletes into the table."""
    print(
        amendments.merge_trip_amendments(
            spark.read.parquet(options.source), options.table
        )
    )


def _roll_forward(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge amendments, append new months and refresh the cube in one step, and reconcile every date."""
    feed_df = spark.read.parquet(options.amendments)
    raw_df = read_raw_trips(spark, options.source)
    reconciliation_df = roll_forward.roll_forward_trips(
        feed_df, raw_df, options.table, options.quarantine, options.loaded_through
    )
    _save_or_show(reconciliation_df.orderBy("trip_date"), options.to)


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the version history of every trip for point-in-time reports."""
    feed_df = spark.read.parquet(options.amendments)
    print(
        f"{history.trip_version_history(scan_trips(spark, options.table), feed_df, options.into).count():,} versions"
    )


def _refresh_cube(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the table's report cube."""
    print(f"{refresh_cube(open_table(spark, options.table)).count():,} cells")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the date partitions that appends have fragmented into small files."""
    stats = layout.compact_trips(spark, options.table)
    print(
        f"{stats.rows_rewritten:,} rows rewritten; {stats.files_before:,} files before, {stats.files_after:,} after"
    )


def _obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the paths that the table no longer uses, one per line, for a retention job to remove."""
    for path in retention.find_obsolete_paths(spark, options.table):
        print(path)


def _export_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean raw trips and export them as CSV files."""
    print(
        f"{export_trips_csv(clean_trips(read_raw_trips(spark, options.source)), options.folder):,} rows written"
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the seven panels of the trip report and show the table's date range."""
    trip_filter = TripFilter(
        options.start, options.end, options.max_distance, options.max_fare
    )
    if options.from_cube:
        report = report_from_cube(
            read_cube(open_table(spark, options.table)), trip_filter
        )
    elif options.as_of:
        report = trip_report(
            history.trips_as_of(read_table(spark, options.table), options.as_of),
            trip_filter,
        )
    else:
        report = trip_report(scan_trips(spark, options.table), trip_filter)
    print("trips from {} to {}; selected {} to {}".format(*report.dates.first()))
    if not report.has_data:
        print(NO_DATA)
    for name, panel in report.panels.items():
        print(name)
        _save_or_show(panel, options.to and f"{options.to}/{name}")


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query with the table registered as the view `trips`."""
    scan_trips(spark, options.table).createOrReplaceTempView("trips")
    _save_or_show(spark.sql(options.statement), options.to)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a dataset directory."""
    _save_or_show(all_queries()[options.query](spark, options.data_dir), options.to)


def _save_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        save_parquet(df, output_dir)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=100)


def _parse_month(text: str) -> dt.date:
    return dt.date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cabstand", description="Load, check and report on metered cab trips."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "--table",
        default="trips",
        help="a name in Spark's warehouse, or a path (default: trips)",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--to",
        help=f"write all rows to this folder as Parquet instead of showing {_MAX_DISPLAY_ROWS}",
    )

    watermark_args = argparse.ArgumentParser(add_help=False)
    watermark_args.add_argument(
        "--loaded-through",
        type=_parse_month,
        help="yyyy-MM; from now on, months up to it count as loaded",
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load", _load, table_args).add_argument(
        "sources", nargs="+", help=f"{_RAW_SOURCE_HELP}; give one per file layout"
    )
    add_command("load-csv", _load_csv, table_args, output_args).add_argument(
        "source", help="a CSV file, folder or glob"
    )
    add_command("append", _append, table_args, watermark_args).add_argument(
        "source", help=_RAW_SOURCE_HELP
    )
    replace_month_parser = add_command("replace-month", _replace_month, table_args)
    replace_month_parser.add_argument("month", type=_parse_month, help="yyyy-MM")
    replace_month_parser.add_argument("source", help=_RAW_SOURCE_HELP)
    add_command("insert-missing", _insert_missing, table_args).add_argument(
        "source", help=_RAW_SOURCE_HELP
    )
    add_command("amend", _amend, table_args).add_argument("source", help=_FEED_HELP)
    roll_forward_parser = add_command(
        "roll-forward", _roll_forward, table_args, watermark_args, output_args
    )
    roll_forward_parser.add_argument("amendments", help=_FEED_HELP)
    roll_forward_parser.add_argument("source", help=_RAW_SOURCE_HELP)
    roll_forward_parser.add_argument(
        "--quarantine", required=True, help="the table that takes the incomplete rows"
    )
    history_parser = add_command("history", _history, table_args)
    history_parser.add_argument(
        "amendments", help=f"{_FEED_HELP} that the table does not hold yet"
    )
    history_parser.add_argument("into", help="the table of versions to write")
    add_command("refresh-cube", _refresh_cube, table_args)
    add_command("compact", _compact, table_args)
    add_command("obsolete", _obsolete, table_args)
    export_parser = add_command("export-csv", _export_csv)
    export_parser.add_argument("source", help=_RAW_SOURCE_HELP)
    export_parser.add_argument(
        "folder", help="where to write; an earlier export there is replaced"
    )
    report_parser = add_command("report", _report, table_args, output_args)
    report_parser.add_argument(
        "--start", type=dt.date.fromisoformat, help="the first pickup date; needs --end"
    )
    report_parser.add_argument(
        "--end", type=dt.date.fromisoformat, help="the last pickup date; needs --start"
    )
    report_parser.add_argument(
        "--max-distance",
        type=float,
        default=MAX_DISTANCE,
        help="miles, for histogram and scatter",
    )
    report_parser.add_argument(
        "--max-fare", type=float, default=MAX_FARE, help="dollars, for the scatter"
    )
    source_group = report_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--from-cube",
        action="store_true",
        help="answer four panels from the table's cube alone",
    )
    source_group.add_argument(
        "--as-of",
        type=dt.datetime.fromisoformat,
        help="an instant; --table is then a history",
    )
    add_command("sql", _sql, table_args, output_args).add_argument("statement")
    run_parser = add_command("run", _run, output_args)
    run_parser.add_argument(
        "query",
        choices=all_queries(),
        metavar="query",
        help="a name from the list command",
    )
    run_parser.add_argument(
        "data_dir", help="a folder with one <name>.parquet per dataset"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
