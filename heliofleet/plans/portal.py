"""Jobs that process a landing folder of portal exports. Each accepts the folder path or an existing file listing."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    lit,
    min_by,
    struct,
    when,
)

from heliofleet.functions.clock import watt_hours
from heliofleet.functions.names import matches_pattern
from heliofleet.functions.numeric import clip, finite_or_null, fill_null, divide_or_inf
from heliofleet.operators.cleaning import (
    IRRADIANCE_RANGE,
    POWER_RANGE,
    TEMPERATURE_RANGE,
    clean_series,
)
from heliofleet.operators.irradiance import fusion
from heliofleet.operators.performance import DEFAULT_CAPACITY_KW, MAX_PLAUSIBLE_PR
from heliofleet.operators.quality import channel_availability
from heliofleet.operators.signals import filter_datasets
from heliofleet.schemas import CHANNEL_KEYS, DATASET, PLANT_TS_KEYS, SENSOR_KEYS
from heliofleet.sinks.tables import publish_tables, write_table
from heliofleet.sources import portal
from heliofleet.toolkit.joins import lookup_join
from heliofleet.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

LandingSource = str | DataFrame

# Channel name patterns for in-plane pyranometers, horizontal pyranometers and non-ambient temperature sensors.
SIGNAL_KEYWORDS = {
    "gti": "gti",
    "ghi": "ghi",
    "module_temperature": "^(?!.*(air|amb)).*temp",
}
SIGNAL_RANGES = {
    "pyran": IRRADIANCE_RANGE,
    "meter": POWER_RANGE,
    "invPOut": POWER_RANGE,
    "meteo": TEMPERATURE_RANGE,
}


class PortalLoadResult(NamedTuple):
    """Typed cells from the loaded files, plus skipped files, rejected lines and datasets without files."""

    cells: DataFrame
    skipped_files: DataFrame
    rejected_lines: DataFrame
    datasets_without_files: tuple[str, ...] = ()


def _list_landing_files(spark: SparkSession, landing: LandingSource) -> DataFrame:
    listing = (
        portal.list_portal_files(spark, landing)
        if isinstance(landing, str)
        else landing
    )
    return listing.select("file_id", "plant_id", "file_path", "location")


def ingest_folder(
    spark: SparkSession,
    landing: LandingSource,
    output_folder: str,
    dialect: portal.Dialect = portal.Dialect(),
) -> PortalLoadResult:
    """Load all exports into one long-format table, partitioned by record type (cells, rejected lines and files)."""
    records = portal.read_exports(_list_landing_files(spark, landing), dialect)
    written = write_table(
        records,
        f"{output_folder}/portal_records.parquet",
        mode="overwrite",
        partition_by=["record"],
    )
    stored = written.read(spark)
    return PortalLoadResult(
        portal.cells(stored),
        portal.skipped_files(stored),
        portal.rejected_lines(stored),
    )


def load_period(
    spark: SparkSession,
    landing: LandingSource,
    selection: portal.Selection,
    dialect: portal.Dialect = portal.Dialect(),
) -> PortalLoadResult:
    """Load the selected datasets and days, pruning files by name and reading each matching file once.

    The cells also include ``dataset`` and ``file_path``. Timestamps found in multiple files are not deduplicated.
    """
    selected_files = portal.select_files(_list_landing_files(spark, landing), selection)
    found_datasets = selected_files.agg(collect_set("dataset")).first()[0]
    missing_datasets = tuple(
        dataset for dataset in selection.datasets if dataset not in found_datasets
    )
    if missing_datasets:
        log.warning(
            "No files in %d-%02d for: %s",
            selection.year,
            selection.month,
            ", ".join(missing_datasets),
        )
    records = materialize(
        portal.read_exports(selected_files, dialect, selection), "portal-records"
    )
    cells = portal.cells(records, "dataset", "file_path")
    return PortalLoadResult(
        cells,
        portal.skipped_files(records),
        portal.rejected_lines(records),
        missing_datasets,
    )


class MonthlyReport(NamedTuple):
    """Plant signals with PR, cleaned channels, daily meter data availability, and skipped files."""

    signals: DataFrame
    inverter_power: DataFrame
    module_temperature: DataFrame
    meter_availability: DataFrame
    skipped_files: DataFrame


def run_monthly_report(
    spark: SparkSession,
    landing: LandingSource,
    selection: portal.Selection,
    plants: DataFrame,
    output_folder: str,
    *,
    file_format: str = "parquet",
    signal_keywords: Mapping[str, str] = SIGNAL_KEYWORDS,
    robust_gti: bool = True,
    dialect: portal.Dialect = portal.Dialect(),
) -> MonthlyReport:
    """Compute cleaned plant signals and PR from a month of exports, and write them to ``output_folder``.

    Overlapping exports are deduplicated, keeping the first value by file path and position. If ``robust_gti`` is
    false, in-plane irradiance is the simple mean of the sensor readings floored at 0, which suits plants whose
    sensors intentionally have different orientations.
    """
    keywords = {**SIGNAL_KEYWORDS, **signal_keywords}
    with scratch_scope(spark):
        load_result = load_period(spark, landing, selection, dialect)
        cleaned = materialize(
            _clean_channels(load_result.cells, None if robust_gti else keywords["gti"]),
            "cleaned",
        )
        module_temps = filter_datasets(cleaned, "meteo").filter(
            matches_pattern("channel", keywords["module_temperature"])
        )
        meter_totals = (
            filter_datasets(cleaned, "meter")
            .groupBy(*DATASET, lit("total").alias("channel"), "ts")
            .agg(when(bool_or("delivered"), _sum_channels("meter")).alias("reading"))
        )
        tables = MonthlyReport(
            _build_plant_signals(cleaned, plants, keywords, robust_gti),
            filter_datasets(cleaned, "invPOut").select(*CHANNEL_KEYS, "ts", "cleaned"),
            module_temps.select(*CHANNEL_KEYS, "ts", "cleaned"),
            channel_availability(meter_totals, ["day"]).drop("dataset", "channel"),
            load_result.skipped_files,
        )
        report = MonthlyReport(
            **publish_tables(spark, tables._asdict(), output_folder, file_format)
        )
    log_reason_counts(report.skipped_files, "files skipped")
    return report


def log_reason_counts(df: DataFrame, label: str) -> None:
    """Log a warning with the count of skipped files or rejected lines per ``reason``, a low-cardinality column."""
    for reason, count in sorted(df.groupBy("reason").count().collect()):
        log.warning("%d %s: %s", count, label, reason)


def _clean_channels(cells: DataFrame, exempt_pattern: str | None) -> DataFrame:
    """Clean the first cell per channel and timestamp. Pyranometers matching ``exempt_pattern`` are only floored at 0."""
    first_reading = min_by(
        finite_or_null("reading"),
        struct("file_path", "line_no", "column_no", "file_id"),
    )
    readings = (
        filter_datasets(cells, *SIGNAL_RANGES)
        .groupBy(*SENSOR_KEYS, "ts")
        .agg(first_reading.alias("reading"))
    )
    is_exempt = _is_pyranometer(exempt_pattern) if exempt_pattern else lit(False)
    validated = clean_series(readings.filter(~is_exempt), SIGNAL_RANGES)
    floored = readings.filter(is_exempt).withColumn(
        "cleaned", POWER_RANGE.apply(col("reading"))
    )
    return validated.selectExpr(
        *SENSOR_KEYS, "ts", "cleaned", "range_check <> 'missing' AS delivered"
    ).union(floored.selectExpr(*SENSOR_KEYS, "ts", "cleaned", "reading IS NOT NULL"))


def _is_pyranometer(pattern: str) -> Column:
    return (col("dataset") == "pyran") & matches_pattern("channel", pattern)


def _sum_channels(dataset: str) -> Column:
    """Return an aggregate that sums a dataset's channels: 0 if all are null, or null if the dataset has no rows."""
    return F.sum(when(col("dataset") == dataset, fill_null("cleaned", 0.0)))


def _build_plant_signals(
    cleaned: DataFrame, plants: DataFrame, keywords: Mapping[str, str], robust_gti: bool
) -> DataFrame:
    flagged = cleaned.withColumns(
        {plane: _is_pyranometer(keywords[plane]) for plane in ("gti", "ghi")}
    )
    gti, ghi = (when(col(plane), col("cleaned")) for plane in ("gti", "ghi"))
    signals = (
        flagged.filter(
            col("gti") | col("ghi") | col("dataset").isin("meter", "invPOut")
        )
        .groupBy(*PLANT_TS_KEYS)
        .agg(
            (fusion(gti).fused if robust_gti else avg(gti)).alias("gti"),
            fusion(ghi).fused.alias("ghi"),
            _sum_channels("meter").alias("meter_w"),
            _sum_channels("invPOut").alias("inverter_w"),
        )
    )
    reference_power = col("gti") * fill_null(
        finite_or_null("dc_capacity_kw"), DEFAULT_CAPACITY_KW
    )
    return lookup_join(
        signals, plants.select("plant_id", "dc_capacity_kw"), ["plant_id"]
    ).select(
        *PLANT_TS_KEYS,
        watt_hours("gti").alias("gti_wh_m2"),
        watt_hours("ghi").alias("ghi_wh_m2"),
        "meter_w",
        "inverter_w",
        clip(divide_or_inf("inverter_w", reference_power), 0.0, MAX_PLAUSIBLE_PR).alias(
            "pr"
        ),
    )
