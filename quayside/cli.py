"""The command line: one command per job, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from quayside import models, plans, reports
from quayside.functions.dates import DAY_FIRST_FORMAT
from quayside.operators.constraints import LoadRejected
from quayside.operators.quantiles import DEFAULT_TAIL_QUANTILES, compute_clamp_bounds
from quayside.operators.trailing import LOOKBACK_DAYS
from quayside.plans import (
    archiving,
    chained_loads,
    cleaning,
    daily_summary,
    delivery,
    full_load,
    incremental_load,
    landing,
    recovery,
    setup,
    upload_cleaning,
    uploads,
)
from quayside.reports.raw_feed import detect_time_format
from quayside.schemas import READINGS, STAGING_TABLES
from quayside.session import build_session
from quayside.sinks.jdbc import Database
from quayside.sinks.warehouse import Table, Warehouse
from quayside.sources.csv_folders import NULL_TOKENS, CsvDialect, read_by_name
from quayside.sources.readings import BOTH_SIDES, INDOOR
from quayside.streaming import loads, readings
from quayside.streaming.feed import Feed

log = logging.getLogger("quayside")

_TABLES = {spec.name: spec for spec in STAGING_TABLES}
_CREDENTIALS = {"user": "QUAYSIDE_JDBC_USER", "password": "QUAYSIDE_JDBC_PASSWORD"}
_INPUT_ERRORS = {
    "PATH_NOT_FOUND": "There is no input at {path}",
    "USER_RAISED_EXCEPTION": "{errorMessage}",
}
_STREAMS = {
    "clean": lambda feed, warehouse: readings.start_cleaning(
        feed, warehouse, compute_clamp_bounds(warehouse.table(READINGS).read(), "temp")
    ),
    "late-readings": readings.start_late_watch,
    "daily-statistics": readings.start_daily_statistics,
    "room-status": readings.start_room_status,
    "load-readings": loads.start_readings_load,
    "load-pets": loads.start_pets_load,
    "load-foods": loads.start_foods_load,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the input is missing or was rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except LoadRejected as rejection:
        log.error("%s", rejection)
        return 1
    except (AnalysisException, SparkRuntimeException) as error:
        if error.getCondition() not in _INPUT_ERRORS:
            raise
        log.error(
            "%s",
            _INPUT_ERRORS[error.getCondition()].format_map(
                error.getMessageParameters()
            ),
        )
        return 1
    return 0


def snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job, report and model that runs on a snapshot folder, by name."""
    found = {}
    for package in (plans, reports, models):
        for listed in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(listed.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                required = [
                    key
                    for key, value in signature.parameters.items()
                    if value.default is value.empty
                ]
                if (
                    required == ["spark", "snapshot"]
                    and signature.return_annotation == "DataFrame"
                ):
                    found[name] = function
    return dict(sorted(found.items()))


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the namespace and its four tables if absent."""
    setup.initialize_tables(
        _warehouse(spark, args),
        setup.stored_tables(spark, args.snapshot) if args.snapshot else None,
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the raw sensor CSV, and report its hottest and coldest days."""
    ranked = cleaning.run_cleaning(
        spark,
        args.raw_csv,
        args.clean_csv,
        args.report,
        _build_cleaning_rules(spark, args),
        _build_csv_dialect(args),
        with_bounds=args.bounds,
    )
    ranked.show(2 * args.report_days)


def _load_full(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the readings table with a clean CSV."""
    load = full_load.run_full_loads if args.exports else full_load.run_full_load
    load(
        args.clean_csv,
        _warehouse(spark, args),
        _build_csv_dialect(args, na_tokens=False),
        round_temp=args.round,
    )


def _load_incremental(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the newest days of a clean CSV to the readings table."""
    warehouse = _warehouse(spark, args)
    incremental_load.run_incremental_load(
        args.clean_csv,
        warehouse,
        args.days,
        _build_csv_dialect(args),
        args.layout or (),
    )


def _clean_and_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the raw sensor CSV and load it. After a stop between the two, the clean CSV is reused."""
    stages = (
        read_by_name(spark, args.raw_csv, _build_csv_dialect(args)),
        args.clean_csv,
        _warehouse(spark, args),
    )
    if args.full:
        chained_loads.clean_and_replace(*stages, _build_cleaning_rules(spark, args))
    else:
        chained_loads.clean_and_append(
            *stages, _build_cleaning_rules(spark, args), args.days
        )


def _load_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV files of a growing folder, each once and whole."""
    uploads.load_upload_folder(args.folder, _warehouse(spark, args))


def _clean_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a folder of CSV files with differing headers into one clean CSV."""
    upload_cleaning.clean_upload_folder(
        args.folder, args.clean_csv, _warehouse(spark, args)
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the readings that cleaning drops only for their date layout, a padded flag or a decimal comma."""
    raw = read_by_name(spark, args.raw_csv, _build_csv_dialect(args))
    recovery.recover_readings(
        raw,
        _warehouse(spark, args).table(READINGS),
        args.layout or recovery.FALLBACK_TIME_FORMATS,
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move old readings from the readings table to its archive."""
    archiving.archive_readings(_warehouse(spark, args), args.retention)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the JSON pet documents and XML nutrition documents that have not been loaded before."""
    landing.run_ingest(args.pets, args.nutrition, _warehouse(spark, args)).show()


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the room-by-day summary up to date with the readings table."""
    log.info(
        "Refreshed %d groups", daily_summary.refresh_summary(_warehouse(spark, args))
    )


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a table's copy in a relational database up to date."""
    credentials = {
        name: os.environ[variable]
        for name, variable in _CREDENTIALS.items()
        if variable in os.environ
    }
    delivery.sync_table(
        _table(spark, args),
        Database(args.url, args.namespace, args.connections, credentials),
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table as one load, and list the folders that it no longer needs."""
    table = _table(spark, args)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a table."""
    spark.table(_table(spark, args).name).show(truncate=40)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that land in a folder."""
    _STREAMS[args.job](
        _build_stream_config(args), _warehouse(spark, args)
    ).awaitTermination()


def _stream_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the hottest-and-coldest-days report current from the Parquet files that land in a folder."""
    readings.start_extremes_report(
        spark, _build_stream_config(args), args.report
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, a model or a trial load on a snapshot folder, which is left unchanged."""
    result = snapshot_queries()[args.name](spark, args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Clean feeds and load them into keyed tables."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = _build_parent_parsers()

    def command(run: Callable, *options: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        parents = [shared[option] for option in options]
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(_setup, "warehouse").add_argument(
        "--snapshot", help="take over this snapshot's stored tables"
    )
    clean = command(_clean, "cleaning", "csv", "tokens")
    clean.add_argument("report", help="folder for the JSON report")
    clean.add_argument(
        "--bounds", action="store_true", help="also report the clamping bounds"
    )
    full = command(_load_full, "warehouse", "csv", "tokens")
    full.add_argument(
        "--round",
        action="store_true",
        help="round fractional temperatures instead of rejecting them",
    )
    full.add_argument(
        "--exports",
        action="store_true",
        help="load the last valid of its export_id=N folders",
    )
    command(_load_incremental, "warehouse", "csv", "tokens", "window", "layouts")
    chained = command(
        _clean_and_load, "warehouse", "cleaning", "csv", "tokens", "window"
    )
    chained.add_argument(
        "--full", action="store_true", help="replace the table instead of appending"
    )
    command(_load_uploads, "warehouse").add_argument("folder")
    cleaned = command(_clean_uploads, "warehouse")
    cleaned.add_argument("folder", help="folder of uploaded CSV files")
    cleaned.add_argument("clean_csv", help="folder for the clean CSV")
    command(_recover, "warehouse", "tokens", "layouts").add_argument(
        "raw_csv", help="raw CSV file or folder"
    )
    archive = command(_archive, "warehouse")
    archive.add_argument(
        "--retention",
        type=int,
        default=archiving.RETENTION_DAYS,
        help="days that readings stay",
    )
    ingest = command(_ingest, "warehouse")
    ingest.add_argument("pets", help="JSON file, glob or folder")
    ingest.add_argument("nutrition", help="XML file, glob or folder")
    command(_summarize, "warehouse")
    deliver = command(_deliver, "warehouse", "table")
    deliver.add_argument(
        "url",
        help=f"JDBC URL; credentials come from {' and '.join(_CREDENTIALS.values())}",
    )
    deliver.add_argument("--connections", type=int, default=Database.connections)
    command(_compact, "warehouse", "table")
    command(_show, "warehouse", "table")
    command(_stream, "warehouse", "feed").add_argument("job", choices=_STREAMS)
    command(_stream_report, "feed").add_argument(
        "report", help="folder for the JSON report"
    )
    query = command(_query)
    queries = snapshot_queries()
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__.splitlines()[0]}" for name, run in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument("snapshot", help="folder of <table>.parquet files")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    return parser


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    names = (
        "warehouse",
        "table",
        "cleaning",
        "csv",
        "tokens",
        "layouts",
        "window",
        "feed",
    )
    groups = {name: argparse.ArgumentParser(add_help=False) for name in names}
    warehouse, table, rules, csv, tokens, layouts, window, feed = (
        group.add_argument for group in groups.values()
    )
    warehouse("--warehouse", required=True, help="folder that holds the staging tables")
    warehouse("--namespace", default="staging")
    warehouse(
        "--buckets",
        type=int,
        help="bucket keyed tables by key when they are first created",
    )
    table("table", choices=_TABLES)
    rules("raw_csv", help="raw CSV file or folder")
    rules("--side", choices=BOTH_SIDES, default=INDOOR)
    rules(
        "--layout",
        action="append",
        help=f"time layout, or 'auto'; may be repeated (default: {DAY_FIRST_FORMAT})",
    )
    rules(
        "--tails",
        type=float,
        nargs=2,
        default=DEFAULT_TAIL_QUANTILES,
        metavar=("LOW", "HIGH"),
        help="quantiles to clamp to",
    )
    rules("--report-days", type=int, default=cleaning.REPORT_DAYS)
    csv("clean_csv", help="clean CSV file or folder")
    tokens(
        "--na-tokens",
        action=argparse.BooleanOptionalAction,
        help="read NA, null and their like as missing in every column (the default, except in a full load)",
    )
    layouts(
        "--layout",
        action="append",
        help="a further date layout to accept; may be repeated",
    )
    window(
        "--days",
        type=int,
        default=LOOKBACK_DAYS,
        help="days to look back from the newest date",
    )
    feed(
        "--landing", required=True, help="folder in which the feed's Parquet files land"
    )
    feed("--checkpoint", required=True, help="folder for this job's progress")
    feed("--files-per-batch", type=int)
    feed(
        "--interval",
        help="keep running, with a batch every so often, such as '1 minute'",
    )
    feed(
        "--state-partitions",
        type=int,
        help="for a job that keeps stream state; by default one per core",
    )
    return groups


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace, args.buckets)


def _table(spark: SparkSession, args: argparse.Namespace) -> Table:
    return _warehouse(spark, args).table(_TABLES[args.table])


def _build_csv_dialect(
    args: argparse.Namespace, *, na_tokens: bool = True
) -> CsvDialect:
    wanted = na_tokens if args.na_tokens is None else args.na_tokens
    return CsvDialect(null_tokens=NULL_TOKENS if wanted else ())


def _build_cleaning_rules(
    spark: SparkSession, args: argparse.Namespace
) -> cleaning.Rules:
    layouts = args.layout or [DAY_FIRST_FORMAT]
    if layouts == ["auto"]:
        layouts = [
            detect_time_format(
                read_by_name(spark, args.raw_csv, _build_csv_dialect(args))
            )
        ]
        log.info("Reading times as %s", layouts[0])
    return cleaning.Rules(
        args.side, tuple(layouts), tuple(args.tails), args.report_days
    )


def _build_stream_config(args: argparse.Namespace) -> Feed:
    return Feed(
        args.landing,
        args.checkpoint,
        args.files_per_batch,
        args.interval,
        args.state_partitions,
    )
