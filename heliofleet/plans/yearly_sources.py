"""Load each plant's yearly archive folders for its configured period and report the load status of every source."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    replace,
    struct,
    xxhash64,
)

from heliofleet.operators.consolidation import consolidate
from heliofleet.schemas import DATASET, SENSOR_KEYS
from heliofleet.sources.archive import FILE_COLUMNS, Archive
from heliofleet.sources.csv_files import with_plant_years
from heliofleet.sources.folders import warn_of_problems
from heliofleet.sources.lines import UTF8, read_line_blocks
from heliofleet.sources.patterns import match_files
from heliofleet.sources.walks import YEAR
from heliofleet.toolkit.joins import sort_merge_join, lookup_join
from heliofleet.workspace import materialize, materialize_all, qualify_path

log = logging.getLogger(__name__)

PLANT = "{plant}"
# Maps each count column of the source summary to the file problem codes it counts.
PROBLEMS_BY_COUNT_COLUMN = {
    "n_missing": ["missing"],
    "n_empty": ["empty"],
    "n_no_data": ["no_channels", "no_valid_lines"],
    "n_unreadable": ["unreadable", "not_text", "unsupported_encoding"],
}

_FILE_PROBLEM_EXPR = """
    CASE WHEN problem IS NOT NULL THEN problem WHEN header IS NULL THEN 'empty'
        WHEN NOT contains(header, ',') THEN 'no_channels' WHEN n_lines IS NULL THEN 'no_valid_lines' END"""
_OUTCOME_EXPR = """
    CASE WHEN n_files = 0 THEN 'no_files' WHEN n_times = 0 THEN 'failed'
        WHEN size(problems) > 0 THEN 'partial' ELSE 'loaded' END"""


class YearlyLoadResult(NamedTuple):
    """The consolidated ``readings``, the load status of all ``sources`` and ``files``, and any undecodable lines.

    A source's ``outcome`` is ``no_files``, ``failed`` if it produced no rows, ``partial`` if any of its files produced
    no rows, or ``loaded``. Each failed file has a ``problem`` code, and its source collects these in ``problems``.
    """

    readings: DataFrame
    sources: DataFrame
    files: DataFrame
    undecodable_lines: DataFrame

    def failed_files(self) -> DataFrame:
        """Return the files that produced no rows, with the failure reason."""
        return self.files.filter("problem IS NOT NULL")

    def failed_sources(self) -> DataFrame:
        """Return the sources that produced no rows, with their files' ``problems``."""
        return self.sources.filter("n_times = 0").selectExpr(
            *DATASET, "path", "outcome AS problem", "problems"
        )

    def empty_years(self) -> DataFrame:
        """Return the years in which a source has ``no_files`` or ``no_data``, for periods with both bounds set."""
        bounded_sources = self.sources.filter("first_year <= last_year")
        expected_years = bounded_sources.selectExpr(
            *DATASET, "path", "explode(sequence(first_year, last_year)) AS folder_year"
        )
        year_coverage = self.files.groupBy(*DATASET, "folder_year").agg(
            expr("bool_or(problem IS NULL) AS has_data")
        )
        missing_years = sort_merge_join(
            expected_years, year_coverage, [*DATASET, "folder_year"], "left"
        ).filter("has_data IS NOT TRUE")
        return missing_years.selectExpr(
            *expected_years.columns,
            "IF(has_data IS NULL, 'no_files', 'no_data') AS problem",
        )


def load_yearly_sources(
    patterns: Mapping[str, str],
    plants: DataFrame,
    inventory: DataFrame | None = None,
    encoding: str = UTF8,
) -> YearlyLoadResult:
    """Load every plant's datasets, each from a path pattern like ``/archive/{plant}/{year}/meter/*.csv``.

    ``{year}`` expands to the years from the plant's ``period_start`` to its ``period_end``; a null bound is open-ended.
    Files are selected by folder year, not by row timestamps, and files from other years are never opened. The files are
    merged by ``consolidate``. Failed files, failed sources and years without data log warnings but do not abort the load.

    If an ``inventory`` provides each expected file's ``location``, directory listing is skipped and missing files are
    reported. It may also provide ``file_id``, and ``file_path``, which determines precedence among overlapping files.
    """
    sources = materialize(
        with_plant_years(_build_source_patterns(patterns, plants), plants), "sources"
    )
    matched_files = lookup_join(
        match_files(sources, inventory),
        sources,
        ["source_id"],
        "inner",
        spread="location",
    )
    defaults = {
        "file_id": xxhash64("source_id", "location"),
        "file_path": col("location"),
    }
    listing = matched_files.withColumns(
        {
            name: default
            for name, default in defaults.items()
            if name not in matched_files.columns
        }
    )
    listing = listing.select(*FILE_COLUMNS, "location")
    blocks = materialize(
        read_line_blocks(listing, skip_empty=True, encoding=encoding), "archive"
    )
    archive = Archive(blocks)

    first_blocks = blocks.filter("first_line_no = 1").drop("n_lines")
    file_line_counts = sort_merge_join(
        first_blocks,
        archive.lines.groupBy("file_id").agg(count("*").alias("n_lines")),
        ["file_id"],
        "left",
    )
    files = file_line_counts.selectExpr(
        *FILE_COLUMNS,
        "coalesce(n_lines, 0) AS n_lines",
        f"{_FILE_PROBLEM_EXPR} AS problem",
    )
    readings, files = materialize_all(
        plants.sparkSession, {"readings": consolidate(archive), "files": files}
    ).values()
    source_summary = materialize(
        _summarize_sources(sources, files, readings), "source-accounts"
    )
    result = YearlyLoadResult(
        readings, source_summary, files, archive.undecodable_lines()
    )
    _log_load_warnings(result)
    return result


def _build_source_patterns(patterns: Mapping[str, str], plants: DataFrame) -> DataFrame:
    if not patterns or any(YEAR not in pattern for pattern in patterns.values()):
        raise ValueError(f"Give a pattern with {YEAR} for each dataset.")
    dataset_structs = [
        struct(
            lit(dataset).alias("dataset"),
            lit(qualify_path(plants.sparkSession, pattern)).alias("pattern"),
        )
        for dataset, pattern in patterns.items()
    ]
    path = replace("pattern", lit(PLANT), col("plant_id").cast("string")).alias("path")
    plant_datasets = plants.select("plant_id", inline(array(*dataset_structs)))
    return plant_datasets.select(xxhash64(*DATASET).alias("source_id"), *DATASET, path)


def _summarize_sources(
    sources: DataFrame, files: DataFrame, readings: DataFrame
) -> DataFrame:
    """Aggregate file and reading statistics per source and derive its load outcome.

    Every channel has a row for each of its source's timestamps, so any channel's row count is the timestamp count.
    """
    problem_counts = [
        count_if(col("problem").isin(problems)).alias(name)
        for name, problems in PROBLEMS_BY_COUNT_COLUMN.items()
    ]
    problems = array_sort(collect_set("problem")).alias("problems")
    file_stats = files.groupBy(*DATASET).agg(
        count("*").alias("n_files"), *problem_counts, problems
    )
    aggregations = {
        "n_times": (count("*"), F.max),
        "n_values": (count("reading"), F.sum),
        "value_sum": (F.sum("reading"), F.sum),
        "first_ts": (F.min("ts"), F.min),
        "last_ts": (F.max("ts"), F.max),
    }
    channel_stats = readings.groupBy(*SENSOR_KEYS).agg(
        *[agg_expr.alias(name) for name, (agg_expr, _) in aggregations.items()]
    )
    reading_stats = channel_stats.groupBy(*DATASET).agg(
        *[merge_fn(name).alias(name) for name, (_, merge_fn) in aggregations.items()]
    )
    joined = sort_merge_join(
        sort_merge_join(sources.drop("source_id"), file_stats, DATASET, "left"),
        reading_stats,
        DATASET,
        "left",
    )
    summary = joined.fillna(
        0, ["n_files", *PROBLEMS_BY_COUNT_COLUMN, "n_times", "n_values"]
    )
    return summary.withColumn("outcome", expr(_OUTCOME_EXPR))


def _log_load_warnings(result: YearlyLoadResult) -> None:
    warn_of_problems(log, result.failed_files(), "files gave nothing")
    warn_of_problems(log, result.failed_sources(), "sources gave nothing", "problems")
    warn_of_problems(
        log,
        result.empty_years(),
        "years of a plant's period have no data",
        "folder_year",
    )
    undecodable = result.undecodable_lines.withColumn("problem", lit("not_text"))
    warn_of_problems(log, undecodable, "lines were rejected", "line_no")
