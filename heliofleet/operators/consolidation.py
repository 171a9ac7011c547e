"""Consolidation of overlapping multi-year archive files into a single history, with data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    map_contains_key,
    map_from_entries,
    min_by,
    size,
    struct,
    try_element_at,
    when,
    year,
)

from heliofleet.functions.clock import STEP_MINUTES, steps_between
from heliofleet.functions.numeric import fill_null, percent
from heliofleet.operators.quality import data_gaps
from heliofleet.schemas import DATASET, SENSOR_KEYS
from heliofleet.sources.archive import Archive, map_channels_to_fields, explode_cells
from heliofleet.toolkit.joins import lookup_join, with_group_aggregates
from heliofleet.workspace import materialize


def deduplicate_lines(archive: Archive) -> DataFrame:
    """Keep the first line per plant, dataset and timestamp, ordered by year, file path and line number.

    Lines are kept whole. ``n_repeats`` is the number of duplicates dropped.
    """
    precedence = struct("folder_year", "file_path", "file_id", "line_no", "line_text")
    first_lines = archive.lines.groupBy(*DATASET, "ts").agg(
        F.min(precedence).alias("first"), (count("*") - 1).alias("n_repeats")
    )
    return first_lines.select(
        *DATASET, "ts", "first.file_id", "first.line_text", "n_repeats"
    )


def consolidate(archive: Archive) -> DataFrame:
    """Return the output of ``deduplicate_lines`` in long format, with a cell for every channel in any of the dataset's files.

    Channels are matched by name. Missing values are never filled in from the dropped duplicates.
    """
    return _get_deduplicated_cells(archive).select(
        *SENSOR_KEYS, "ts", "reading", "file_id"
    )


def _get_deduplicated_cells(archive: Archive) -> DataFrame:
    file_channels = archive.files.select(*DATASET, explode("channels").alias("channel"))
    dataset_channels = file_channels.groupBy(*DATASET).agg(
        collect_set("channel").alias("known")
    )
    files = lookup_join(
        archive.files, dataset_channels, DATASET, "inner", spread="file_id"
    )
    layouts = files.select("file_id", map_channels_to_fields("known").alias("layout"))
    return explode_cells(
        lookup_join(deduplicate_lines(archive), layouts, ["file_id"], "inner")
    )


def source_manifest(archive: Archive) -> DataFrame:
    """Summarize each file: loaded row count, time range, non-null percentage, and whether it starts in its folder's year."""
    file_stats = (
        explode_cells(archive.lines)
        .groupBy("file_id")
        .agg(
            count("*").alias("n_cells"),
            count("reading").alias("n_values"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            min_by("ts", "line_no").alias("opening_ts"),
        )
    )
    n_channels = size(array_distinct("channels")).cast("long")
    return archive.files.join(file_stats, "file_id", "left").select(
        "file_id",
        *DATASET,
        "folder_year",
        (fill_null("n_cells", 0) / greatest(n_channels, lit(1)))
        .cast("long")
        .alias("n_rows"),
        n_channels.alias("n_channels"),
        "first_ts",
        "last_ts",
        fill_null(percent("n_values", "n_cells"), 0.0).alias("quality_pct"),
        (year("opening_ts") == col("folder_year")).alias("year_ok"),
    )


def compute_consolidation_quality(
    archive: Archive, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """Compute each channel's non-null percentage in the consolidated history, along with dataset-level metrics."""
    channel_stats = (
        _get_deduplicated_cells(archive)
        .groupBy(*SENSOR_KEYS)
        .agg(
            count("*").alias("n_rows"),
            count("reading").alias("n_values"),
            F.sum("n_repeats").alias("n_duplicates"),
            (steps_between(F.min("ts"), F.max("ts"), step_minutes * 60) + 1).alias(
                "n_expected"
            ),
        )
    )
    source_stats = (
        source_manifest(archive)
        .groupBy(*DATASET)
        .agg(
            count("*").alias("n_files"),
            size(collect_set("folder_year")).cast("long").alias("n_years"),
            avg("quality_pct").alias("mean_file_pct"),
        )
    )
    with_dataset_totals = with_group_aggregates(
        channel_stats, DATASET, all_cells=F.sum("n_rows"), all_values=F.sum("n_values")
    )
    return with_dataset_totals.join(source_stats, list(DATASET)).select(
        *SENSOR_KEYS,
        percent("n_values", "n_rows").alias("channel_pct"),
        "n_rows",
        "n_duplicates",
        (col("all_cells") - col("all_values")).alias("missing_cells"),
        percent("all_values", "all_cells").alias("quality_pct"),
        percent("n_rows", "n_expected").alias("coverage_pct"),
        "n_files",
        "n_years",
        "mean_file_pct",
    )


def find_history_gaps(archive: Archive, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Find the time ranges for which none of a dataset's files has a line."""
    return data_gaps(
        materialize(archive.lines.select(*DATASET, "ts"), "times"), {}, step_minutes
    )


def check_cross_year_consistency(
    archive: Archive, max_change: float = 0.5
) -> DataFrame:
    """Find channels present in one year but not another (``missing``), or whose peak changes scale (``max_differs``).

    Peaks are compared only for channels present in every year, and are reported if they differ by more than
    ``max_change`` times the larger peak.
    """
    cells = explode_cells(archive.lines)
    yearly_peaks = cells.groupBy(
        *SENSOR_KEYS, col("folder_year").alias("this_year")
    ).agg(F.max("reading").alias("this_max"))
    yearly_peaks = with_group_aggregates(
        yearly_peaks, DATASET, years=collect_set("this_year")
    )
    yearly_peaks = with_group_aggregates(
        yearly_peaks, SENSOR_KEYS, peaks=collect_list(struct("this_year", "this_max"))
    )
    peak_by_year = map_from_entries("peaks")
    year_pairs = (
        yearly_peaks.filter(col("channel").isNotNull())
        .withColumn("other_year", explode(array_remove("years", col("this_year"))))
        .withColumn("other_max", try_element_at(peak_by_year, "other_year"))
    )
    peak_differs = F.abs(col("this_max") - col("other_max")) > max_change * greatest(
        "this_max", "other_max"
    )
    kind = when(~map_contains_key(peak_by_year, col("other_year")), "missing").when(
        (size("peaks") == size("years")) & peak_differs, "max_differs"
    )
    findings = year_pairs.select(
        *SENSOR_KEYS,
        "this_year",
        "other_year",
        kind.alias("kind"),
        "this_max",
        "other_max",
    )
    return findings.filter(col("kind").isNotNull())
