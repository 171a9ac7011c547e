"""Ingestion queries for portal exports and yearly archives.

The fleet folder stores both as tables with one row per file. For jobs that read from the file system, the files are
first unpacked to shared storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string

from heliofleet.operators import consolidation
from heliofleet.plans import csv_sources
from heliofleet.plans.archive import consolidate_files
from heliofleet.plans.arrivals import check_arrivals
from heliofleet.plans.compaction import compact_files, read_compacted
from heliofleet.plans.portal import ingest_folder, load_period, run_monthly_report
from heliofleet.plans.yearly_sources import YearlyLoadResult, load_yearly_sources
from heliofleet.schemas import DATASET
from heliofleet.sinks.files import unpack_files
from heliofleet.sources import portal
from heliofleet.sources.archive import Archive
from heliofleet.sources.fleet import Fleet
from heliofleet.sources.folders import audit_files
from heliofleet.sources.lines import split_into_line_blocks
from heliofleet.workspace import create_scratch_folder

DECEMBER_REPORT = portal.Selection(
    2023, 12, portal.get_report_datasets(3), keywords={"meteo": "temp"}
)
ARCHIVED_DATASETS = ("meter", "irradiance", "temperature")


def _unpack_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return unpack_files(
        Fleet.from_folder(spark, folder).raw("portal_files"),
        create_scratch_folder(spark, "landing"),
    )


def _unpack_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    files = Fleet.from_folder(spark, folder).raw("archive_files")
    return unpack_files(
        files, create_scratch_folder(spark, "archive"), ["plant_id", "folder_year"]
    )


def _load_plant_archives(spark: SparkSession, folder: str) -> YearlyLoadResult:
    fleet = Fleet.from_folder(spark, folder)
    root = create_scratch_folder(spark, "archive")
    year = format_string("%04d", expr("least(greatest(folder_year, 0), 9999)"))
    files = unpack_files(
        fleet.raw("archive_files").withColumn("year", year),
        root,
        ["plant_id", "year", "dataset"],
    )
    patterns = {
        dataset: f"{root}/{{plant}}/{{year}}/{dataset}/*.csv"
        for dataset in ARCHIVED_DATASETS
    }
    return load_yearly_sources(
        patterns, fleet.plants, files.select("file_id", "file_path", "location")
    )


def _load_archive(spark: SparkSession, folder: str) -> Archive:
    return Archive(
        split_into_line_blocks(
            Fleet.from_folder(spark, folder).raw("archive_files"), skip_empty=True
        )
    )


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the existence, size and basic structure of each file listed for the landing folder."""
    return audit_files(_unpack_landing_files(spark, folder))


def portal_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Report days with missing exports per plant by listing the landing folder, without opening any files."""
    landing_folder = create_scratch_folder(spark, "landing")
    expected_files = unpack_files(
        Fleet.from_folder(spark, folder).raw("portal_files"), landing_folder
    )
    return check_arrivals(
        portal.list_portal_files(spark, landing_folder), expected_files
    )


def portal_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest wide-format exports from all three portal versions into one long-format table of typed cells."""
    return ingest_folder(
        spark,
        _unpack_landing_files(spark, folder),
        create_scratch_folder(spark, "portal"),
    ).cells


def portal_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the portal export lines that cannot be loaded, with the rejection reason."""
    return portal.rejected_lines(
        portal.parse_exports(Fleet.from_folder(spark, folder).raw("portal_files"))
    )


def select_files_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Select the input files for the December 2023 type 3 report by dataset, without opening them."""
    files = (
        Fleet.from_folder(spark, folder)
        .raw("portal_files")
        .select("file_id", "plant_id", "file_path")
    )
    return portal.select_files(files, DECEMBER_REPORT)


def portal_period_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cells required by the December 2023 type 3 report from files with matching names."""
    return load_period(
        spark, _unpack_landing_files(spark, folder), DECEMBER_REPORT
    ).cells.drop("file_path")


def portal_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned irradiance, meter and inverter signals and the performance ratio for December 2023."""
    files = _unpack_landing_files(spark, folder)
    plants = Fleet.from_folder(spark, folder).plants
    return run_monthly_report(
        spark,
        files,
        DECEMBER_REPORT,
        plants,
        create_scratch_folder(spark, "monthly-report"),
    ).signals


def read_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Load archive files as generic CSV sources, including rows for rejected lines and files without data."""
    files = _unpack_archive_files(spark, folder)
    sources = files.selectExpr(
        "file_id AS source_id", *DATASET, "location AS path", "'readings' AS origin"
    )
    cells = (
        csv_sources.read_sources(spark, sources)
        .accounted_cells()
        .withColumnRenamed("source_id", "file_id")
    )
    return cells.select(
        *"file_id line_no column_no plant_id dataset outcome channel ts reading".split()
    )


def plant_source_loading(spark: SparkSession, folder: str) -> DataFrame:
    """Report load status and statistics for meter, irradiance and temperature archives in each plant's year range."""
    count_cols = "n_files n_missing n_empty n_no_data n_times n_values".split()
    return _load_plant_archives(spark, folder).sources.select(
        *DATASET, "outcome", *count_cols, "value_sum", "first_ts", "last_ts"
    )


def empty_archive_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the years in each plant's period for which an archived dataset has no files or no data."""
    return _load_plant_archives(spark, folder).empty_years().drop("path")


def multi_year_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the yearly archive folders into one history per plant and dataset, deduplicated by timestamp."""
    return consolidate_files(
        _unpack_archive_files(spark, folder), create_scratch_folder(spark, "history")
    ).history


def source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Report each archive file's row count, time range and completeness, and whether its folder year is correct."""
    return consolidation.source_manifest(_load_archive(spark, folder))


def consolidation_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing cells, removed duplicates, time coverage and source file quality per consolidated history."""
    return consolidation.compute_consolidation_quality(_load_archive(spark, folder))


def archive_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find time gaps in each consolidated history."""
    return consolidation.find_history_gaps(_load_archive(spark, folder))


def cross_year_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find channels that were added, removed or changed scale between archive years."""
    return consolidation.check_cross_year_consistency(_load_archive(spark, folder))


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact small archive files into larger ones and read back their lines."""
    return read_compacted(
        compact_files(
            _unpack_archive_files(spark, folder),
            create_scratch_folder(spark, "compacted"),
        )
    )
