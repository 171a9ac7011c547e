"""Queries that export results to files or a database. Each query reads its output back to produce its result."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heliofleet.functions.clock import truncate_to_day
from heliofleet.operators import aggregation, faults, performance, quality, reports
from heliofleet.operators.cleaning import INVERTER_DATASETS, clean_by_dataset
from heliofleet.operators.signals import align_signals
from heliofleet.plans import exports
from heliofleet.schemas import INVERTER
from heliofleet.sinks import database, sheets
from heliofleet.sinks.tables import write_table
from heliofleet.sources.fleet import Fleet
from heliofleet.toolkit.days import materialize_by_day
from heliofleet.workspace import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    releasing_shuffles,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
)

EXPORTED_AT = datetime(2024, 3, 1)

# For each exported result, the column that is summed as a checksum to compare the output formats.
CHECKSUM_COLUMNS = {
    "plant_pr": "energy_kwh",
    "string_pr": "n_samples",
    "string_underperformance": "hits",
    "monthly_summary": "amount",
    "data_quality_report": "clean_pct",
}


def results_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the main results in every format, with reports and cleaned data, and return a manifest of the results."""
    fleet = Fleet.from_folder(spark, folder)
    output_dir = create_scratch_folder(spark, "export")
    with scratch_scope(spark), releasing_shuffles(spark):
        # Cleaning shuffles very few rows, so it is recomputed rather than materialized alongside the raw values.
        inverter_power = fleet.inverter_data.select(*INVERTER, "ts", *INVERTER_DATASETS)
        raw_tables = {
            "readings": fleet.readings,
            "inverter_data": inverter_power,
            "string_data": fleet.string_data,
        }
        write_tasks = {
            name: partial(materialize_by_day, df, name)
            for name, df in raw_tables.items()
        }
        readings, inverter_data, string_data = run_concurrently(
            spark, write_tasks
        ).values()
        cleaned = clean_by_dataset(readings, inverter_data, string_data)
        reused_results = {
            "plant_pr": performance.plant_pr(readings, fleet.plants),
            "data_quality_report": quality.data_quality_report(cleaned),
        }
        write_tasks = {
            name: partial(materialize, df, name, COMPACT_PARQUET_OPTIONS)
            for name, df in reused_results.items()
        }
        materialized_results = run_concurrently(spark, write_tasks)
        results = materialized_results | {
            "string_pr": performance.string_pr(
                string_data, fleet.string_map, align_signals(readings, "irradiance")
            ),
            "string_underperformance": faults.string_underperformance(
                string_data, fleet.string_map
            ),
            "monthly_summary": aggregation.monthly_summary(readings),
        }
        availability = quality.channel_availability(readings, ["day"])
        summaries = {
            "performance_report": reports.performance_report(
                materialized_results["plant_pr"], availability, EXPORTED_AT
            ),
            "data_quality_report": materialized_results["data_quality_report"],
        }
        extra_outputs = {"reports": summaries, "cleaned": cleaned.without_raw_values()}
        written_tables = exports.export_results(
            spark, results, output_dir, ("parquet", "csv", "json"), **extra_outputs
        )
    return exports.export_manifest(spark, written_tables, CHECKSUM_COLUMNS)


def cleaned_dataset_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each plant's cleaned datasets as wide-format CSV sheets and return a summary of each sheet."""
    fleet = Fleet.from_folder(spark, folder)
    output_dir = create_scratch_folder(spark, "sheets")
    with scratch_scope(spark), releasing_shuffles(spark):
        long_df = (
            clean_by_dataset(fleet.readings, fleet.inverter_data, fleet.string_data)
            .materialized()
            .stacked()
        )
        metadata = sheets.write_sheets(long_df, "cleaned", output_dir, datetime.now())
    return sheets.describe_sheets(metadata, output_dir)


def performance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the standard daily report of PR, energy and availability, with summary and metadata sections."""
    fleet = Fleet.from_folder(spark, folder)
    pr_df = performance.plant_pr(fleet.readings, fleet.plants, ["day"])
    report = reports.performance_report(
        pr_df, quality.channel_availability(fleet.readings, ["day"]), EXPORTED_AT
    )
    return write_table(
        report, f"{create_scratch_folder(spark, 'report')}/performance_report.csv"
    ).read(spark)


def annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly summary report, and return its yearly roll-up of each channel's monthly means."""
    return exports.export_summary_report(
        Fleet.from_folder(spark, folder).readings,
        create_scratch_folder(spark, "summary"),
    )


def flattened_results(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each plant's nested PR statistics and availability into metric/amount rows and export them as JSON."""
    fleet = Fleet.from_folder(spark, folder)
    statistics = performance.compute_pr_statistics(
        performance.plant_pr(fleet.readings, fleet.plants)
    )
    nested_df = reports.build_nested_results(
        statistics, quality.dataset_availability(fleet.readings)
    )
    flat_df = reports.flatten_results(nested_df, ["plant_id"])
    return write_table(
        flat_df, f"{create_scratch_folder(spark, 'flat')}/results.json"
    ).read(spark)


def database_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load daily plant PR into a database table: overwrite with 2023, append 2024, then check that mode ``fail`` raises."""
    fleet = Fleet.from_folder(spark, folder)
    pr_df = performance.plant_pr(fleet.readings, fleet.plants, ["day"])
    daily_pr = materialize(
        pr_df.select(
            "plant_id",
            truncate_to_day("period_start").alias("report_day"),
            "n_samples",
            "pr",
        ),
        "pr",
    )
    connection = database.embedded_database(
        spark, create_scratch_folder(spark, "database")
    )
    is_before_2024 = col("report_day") < date(2024, 1, 1)
    database.load_table(
        daily_pr.filter(is_before_2024), connection, "daily_pr", "replace"
    )
    database.load_table(
        daily_pr.filter(~is_before_2024), connection, "daily_pr", "append"
    )
    try:
        database.load_table(daily_pr, connection, "daily_pr", "fail")
    except database.TableExistsError:
        return database.read_table(spark, connection, "daily_pr", "plant_id")
    raise RuntimeError(
        "A load in the mode 'fail' was accepted although its table exists."
    )
