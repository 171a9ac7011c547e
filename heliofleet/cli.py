"""Command-line interface: ``python -m heliofleet <job> ...``."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heliofleet import queries
from heliofleet.functions.clock import STEP_MINUTES
from heliofleet.plans import analysis, archive, csv_sources, layout
from heliofleet.plans.alarm_logs import load_alarm_logs
from heliofleet.plans.arrivals import check_arrivals
from heliofleet.plans.compaction import compact_files
from heliofleet.plans.portal import ingest_folder, log_reason_counts, run_monthly_report
from heliofleet.plans.yearly_sources import load_yearly_sources
from heliofleet.session import build_session
from heliofleet.sinks.tables import FORMATS, publish_tables, write_table
from heliofleet.sources.archive import list_archive
from heliofleet.sources.csv_files import Source
from heliofleet.sources.fleet import Fleet
from heliofleet.sources.folders import list_files, read_inventory
from heliofleet.sources.lines import UTF8
from heliofleet.sources.portal import (
    Dialect,
    Selection,
    list_portal_files,
    get_report_datasets,
)
from heliofleet.streaming import jobs
from heliofleet.streaming.base import BUCKETS, StreamJob

STREAM_JOB_FACTORIES: dict[str, Callable[[Fleet, str, int], StreamJob]] = {
    "portal-ingest": lambda fleet, folder, buckets: jobs.PortalIngestJob(
        fleet.spark, folder
    ),
    "readings-merge": lambda fleet, folder, buckets: jobs.ReadingsMerge(
        fleet.spark, folder, buckets
    ),
    "daily-pr": lambda fleet, folder, buckets: jobs.DailyPrJob(
        fleet.spark, folder, fleet.plants, buckets
    ),
    "frozen-sensors": lambda fleet, folder, buckets: jobs.FrozenSensors(
        fleet.spark, folder, buckets
    ),
    "downtime-events": lambda fleet, folder, buckets: jobs.DowntimeEventsJob(
        fleet.spark, folder, buckets
    ),
    "string-faults": lambda fleet, folder, buckets: jobs.StringFaultsJob(
        fleet.spark, folder, fleet.string_map, buckets
    ),
}


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and either show the first rows or write the full result."""
    result_df = queries.get_queries()[args.name](spark, args.fleet)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show(truncate=False)


def analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full plant analysis and write all output tables."""
    fleet = Fleet.from_folder(spark, args.fleet)
    analysis.run_plant_analysis(
        fleet, args.output, args.analyses, args.period, args.step
    )


def analyse_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full plant analysis on CSV sources, using settings and equipment from the fleet's reference tables."""
    fleet = Fleet.from_folder(spark, args.fleet)
    settings = (args.analyses, args.period, args.step)
    csv_sources.run_csv_analysis(
        _get_sources(args), fleet, args.output, *settings, _load_inventory(spark, args)
    )


def read_sources(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV sources into long-format tables, and report rejected lines and sources with no data."""
    result = csv_sources.read_sources(
        spark,
        _get_sources(args),
        args.period or (None, None),
        _load_inventory(spark, args),
    )
    error_tables = {
        "rejected_lines": result.rejected_lines(),
        "sources_without_data": result.barren_files(),
    }
    publish_tables(
        spark,
        {"cells": result.accounted_cells(), **result.long, **error_tables},
        args.output,
        args.format,
    )


def load_alarms(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV alarm logs into one table, and report rejected records and logs that failed to load."""
    result = load_alarm_logs(spark, dict(args.log), args.encoding)
    error_tables = {
        "rejected_records": result.rejected_records(),
        "failed_logs": result.failed_logs(),
    }
    publish_tables(
        spark, {"alarms": result.alarms(), **error_tables}, args.output, args.format
    )


def load_years(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load yearly archives for each plant's date range, and report the result or error for each source and file."""
    plants_df = Fleet.from_folder(spark, args.fleet).plants
    result = load_yearly_sources(
        dict(args.dataset), plants_df, _load_inventory(spark, args), args.encoding
    )
    publish_tables(
        spark,
        {**result._asdict(), "empty_years": result.empty_years()},
        args.output,
        args.format,
    )


def partition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a fleet, partitioned by plant bucket and day, so analyses can prune to each plant's date range."""
    layout.partition_by_day(
        Fleet.from_folder(spark, args.fleet),
        args.output,
        args.buckets or layout.PLANT_BUCKETS,
    )


def bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a fleet, bucketed and sorted by plant and timestamp, so it can be deduplicated without a shuffle."""
    layout.bucket_by_instant(
        Fleet.from_folder(spark, args.fleet),
        args.output,
        args.buckets or layout.INSTANT_BUCKETS,
    )


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index the time ranges of a fleet's new files, so analyses can skip files outside each plant's date range."""
    layout.get_time_ranges(spark, layout.build_time_index(spark, args.fleet)).sort(
        "plant_id", "origin"
    ).show()


def add(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new telemetry and alarms to a fleet, maintaining its partitioning, bucketing and index."""
    layout.append_telemetry(Fleet.from_folder(spark, args.deliveries), args.fleet)


def assess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a quick health check on every plant and write the results."""
    assessment_df = analysis.run_quick_assessment(
        Fleet.from_folder(spark, args.fleet), args.period, args.step
    )
    publish_tables(spark, {"quick_assessment": assessment_df}, args.output, args.format)


def investigate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a fault investigation and write its findings and maintenance recommendations."""
    result = analysis.run_fault_investigation(
        Fleet.from_folder(spark, args.fleet), args.period, args.focus, args.step
    )
    tables = {
        "findings": result.findings(),
        "recommendations": result.recommendations(),
    }
    publish_tables(spark, tables, args.output, args.format)


def take_inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a folder's file listing to a table that other jobs can reuse via --inventory."""
    publish_tables(spark, {"inventory": list_files(spark, args.folder)}, args.output)


def portal_arrivals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report days with exports missing from a landing folder. If given, --inventory lists the expected files."""
    expected_df = _list_landing_files(spark, args) if args.inventory else None
    arrivals_df = check_arrivals(
        list_portal_files(spark, args.landing, **_get_plant_kwargs(args)), expected_df
    )
    publish_tables(spark, {"arrivals": arrivals_df}, args.output, args.format)


def portal_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest portal exports from a landing folder into one long-format table."""
    result = ingest_folder(
        spark,
        _list_landing_files(spark, args),
        args.output,
        Dialect(encoding=args.encoding),
    )
    log_reason_counts(result.skipped_files, "files skipped")
    log_reason_counts(result.rejected_lines, "lines rejected")


def portal_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute cleaned signals and performance ratio from one month of portal exports."""
    selection = Selection(
        args.year,
        args.month,
        get_report_datasets(args.report_type),
        dict(args.keyword),
        *args.days,
    )
    plants_df = Fleet.from_folder(spark, args.fleet).plants
    options = {"file_format": args.format, "dialect": Dialect(encoding=args.encoding)}
    run_monthly_report(
        spark,
        _list_landing_files(spark, args),
        selection,
        plants_df,
        args.output,
        **options,
    )


def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge yearly archive folders into one history, and report gaps, data quality and warnings."""
    merged = archive.consolidate_files(
        _list_archive_files(spark, args), args.output, args.encoding
    )
    checks = {
        "gaps": merged.gaps(),
        "quality": merged.quality(),
        "cross_year_findings": merged.cross_year_findings(),
    }
    publish_tables(spark, checks, args.output)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact an archive's small files into fewer, larger files."""
    compact_files(_list_archive_files(spark, args), args.output)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a folder of Parquet uploads, writing its tables and checkpoint to the output folder."""
    job = STREAM_JOB_FACTORIES[args.job](
        Fleet.from_folder(spark, args.fleet), args.output, args.buckets or BUCKETS
    )
    job.start(args.inbox, args.every).awaitTermination()


def _list_landing_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return list_portal_files(
        spark,
        args.landing,
        inventory=_load_inventory(spark, args),
        **_get_plant_kwargs(args),
    )


def _get_plant_kwargs(args: argparse.Namespace) -> dict[str, int]:
    return {} if args.plant is None else {"plant": args.plant}


def _list_archive_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return list_archive(
        spark, args.pattern, *args.years, inventory=_load_inventory(spark, args)
    )


def _get_sources(args: argparse.Namespace) -> list[Source]:
    return [source._replace(encoding=args.encoding) for source in args.source]


def _load_inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return read_inventory(spark, args.inventory) if args.inventory else None


def _log(text: str) -> tuple[int, str]:
    if not (match := re.fullmatch(r"([0-9]+)=(.+)", text)):
        raise argparse.ArgumentTypeError(
            f"expected PLANT=PATH, such as 7=alarms.csv, not {text!r}"
        )
    return int(match[1]), match[2]


def _keyword(text: str) -> tuple[str, str]:
    dataset, separator, pattern = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"expected DATASET=PATTERN, such as meteo=temp, not {text!r}"
        )
    return dataset, pattern


def _source(text: str) -> Source:
    if not (match := re.fullmatch(r"([0-9]+):([^=]+)=(.+)", text)):
        raise argparse.ArgumentTypeError(
            f"expected PLANT:DATASET=PATH, such as 7:meter=meter.csv, not {text!r}"
        )
    return csv_sources.source_named(int(match[1]), match[2], match[3])


def _positive(text: str) -> int:
    if not text.isdecimal() or not int(text):
        raise argparse.ArgumentTypeError(
            f"expected a whole number above 0, not {text!r}"
        )
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "name": {
            "choices": sorted(queries.get_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "job": {"choices": STREAM_JOB_FACTORIES},
        "fleet": {"help": "folder with the fleet's tables, as <table>.parquet"},
        "deliveries": {
            "help": "folder with the new rows of some tables, as <table>.parquet"
        },
        "landing": {"help": "folder of portal exports"},
        "folder": {"help": "folder of any size, with its subfolders"},
        "inbox": {"help": "folder in which uploads arrive"},
        "pattern": {
            "help": "archive files, like /archive/site-{plant}/{year}/{dataset}/*.csv"
        },
        "output": {"help": "folder for the results"},
        "year": {"type": int},
        "month": {"type": int},
        "--output": {"help": "new destination ending in .csv, .json or .parquet"},
        "--format": {"choices": FORMATS, "default": "parquet"},
        "--period": {
            "nargs": 2,
            "type": date.fromisoformat,
            "metavar": "DAY",
            "help": "first and last day, for all plants",
        },
        "--step": {
            "type": _positive,
            "default": STEP_MINUTES,
            "metavar": "MINUTES",
            "help": "time between samples",
        },
        "--source": {
            "action": "append",
            "type": _source,
            "required": True,
            "help": "PLANT:DATASET=PATH, in which the path may hold *, ? and {year}; a table's name means a long file",
        },
        "--log": {
            "action": "append",
            "type": _log,
            "required": True,
            "help": "PLANT=PATH of an alarm log",
        },
        "--dataset": {
            "action": "append",
            "type": _keyword,
            "required": True,
            "help": "DATASET=PATTERN, such as meter=/archive/{plant}/{year}/meter/*.csv",
        },
        "--encoding": {"default": UTF8, "help": "of the text files, such as latin-1"},
        "--inventory": {
            "help": "Parquet table with the location of every file, to be used in place of listing"
        },
        "--buckets": {
            "type": _positive,
            "help": "groups of rows that are stored apart",
        },
        "--analyses": {
            "nargs": "*",
            "choices": analysis.ANALYSES,
            "default": list(analysis.ANALYSES),
        },
        "--focus": {
            "nargs": "*",
            "metavar": "INVERTER",
            "help": "names of the inverters to report on",
        },
        "--plant": {
            "type": int,
            "help": "the plant's id; by default the number that ends each subfolder's name",
        },
        "--report-type": {"type": int, "default": 3},
        "--keyword": {
            "action": "append",
            "type": _keyword,
            "default": [],
            "help": "DATASET=PATTERN of channels to keep",
        },
        "--days": {
            "nargs": 2,
            "type": int,
            "default": (1, 31),
            "metavar": "DAY",
            "help": "first and last day of the month",
        },
        "--years": {
            "nargs": 2,
            "type": int,
            "required": True,
            "metavar": "YEAR",
            "help": "first and last year",
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep watching, such as '5 minutes'; by default catch up and stop",
        },
    }
    commands = {
        query: "name fleet --output",
        analyse: "fleet output --period --step --analyses",
        analyse_csv: "fleet output --source --period --step --analyses --encoding --inventory",
        assess: "fleet output --period --step --format",
        investigate: "fleet output --period --step --focus --format",
        read_sources: "output --source --period --format --encoding --inventory",
        load_alarms: "output --log --encoding --format",
        load_years: "fleet output --dataset --encoding --inventory --format",
        partition: "fleet output --buckets",
        bucket: "fleet output --buckets",
        index: "fleet",
        add: "fleet deliveries",
        take_inventory: "folder output",
        portal_arrivals: "landing output --plant --inventory --format",
        portal_ingest: "landing output --plant --encoding --inventory",
        portal_report: """
            fleet landing year month output --plant --report-type --keyword --days --format --encoding --inventory""",
        consolidate: "pattern output --years --encoding --inventory",
        compact: "pattern output --years --inventory",
        stream: "job fleet inbox output --every --buckets",
    }
    parser = argparse.ArgumentParser(
        "heliofleet", description="Solar fleet analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command, arg_names in commands.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=command)
        for name in arg_names.split():
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(build_session(), args)
    except (
        FileNotFoundError,
        FileExistsError,
        ValueError,
        archive.NothingLoadedError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
