"""Consolidate yearly archive folders into a single history table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofleet.operators import consolidation
from heliofleet.schemas import DATASET, SENSOR_KEYS
from heliofleet.sinks.tables import publish_tables
from heliofleet.sources.archive import FILE_COLUMNS, Archive, list_archive
from heliofleet.sources.lines import UTF8, read_line_blocks
from heliofleet.workspace import materialize

log = logging.getLogger(__name__)


class NothingLoadedError(RuntimeError):
    """Raised when no file in an archive contains a usable line."""


@dataclass(frozen=True)
class ConsolidationResult:
    """The consolidated ``history``, its source file manifest, and warning counts by category."""

    history: DataFrame
    manifest: DataFrame
    unreadable_files: DataFrame
    warnings: Mapping[str, int]
    archive: Archive

    def gaps(self) -> DataFrame:
        """Return the time ranges in which a dataset's history has no rows."""
        return consolidation.find_history_gaps(self.archive)

    def quality(self) -> DataFrame:
        """Return metrics on missing cells, removed duplicates, time coverage and source file quality."""
        return consolidation.compute_consolidation_quality(self.archive)

    def cross_year_findings(self) -> DataFrame:
        """Return the channels that are added, removed or change scale between years."""
        return consolidation.check_cross_year_consistency(self.archive)


def consolidate_years(
    spark: SparkSession,
    pattern: str,
    first_year: int,
    last_year: int,
    output_folder: str,
    encoding: str = UTF8,
    **kwargs,
) -> ConsolidationResult:
    """Run ``consolidate_files`` on a path pattern with a ``{year}`` placeholder, passing ``kwargs`` to ``list_archive``."""
    return consolidate_files(
        list_archive(spark, pattern, first_year, last_year, **kwargs),
        output_folder,
        encoding,
    )


def consolidate_files(
    listing: DataFrame, output_folder: str, encoding: str = UTF8
) -> ConsolidationResult:
    """Merge the listed files into one history per plant and dataset, and write it with its source manifest.

    Logs a warning for unreadable files and lines, files under the wrong year and removed duplicates. Raises
    ``NothingLoadedError`` if no line could be loaded, leaving any existing output untouched.
    """
    spark = listing.sparkSession
    blocks = materialize(
        read_line_blocks(listing, skip_empty=True, encoding=encoding), "archive"
    )
    archive = Archive(blocks)
    unreadable = blocks.filter("problem IS NOT NULL").select(*FILE_COLUMNS, "problem")
    manifest = materialize(consolidation.source_manifest(archive), "manifest")
    n_lines, n_wrong_year = manifest.selectExpr(
        "sum(n_rows)", "count_if(NOT year_ok)"
    ).first()
    if not n_lines:
        raise NothingLoadedError(
            f"Found {listing.count()} archive files, and no usable line in them."
        )
    outputs = {
        "history": consolidation.consolidate(archive),
        "source_manifest": manifest,
    }
    written = publish_tables(spark, outputs, output_folder)
    warnings = {
        "unreadable files": unreadable.count(),
        "files under the wrong year": n_wrong_year,
        "duplicate lines removed": _count_removed_lines(manifest, written["history"]),
        "lines that cannot be decoded": archive.undecodable_lines().count(),
    }
    for category, count in warnings.items():
        if count:
            log.warning("Archive consolidation: %d %s", count, category)
    return ConsolidationResult(
        written["history"], written["source_manifest"], unreadable, warnings, archive
    )


def _count_removed_lines(manifest: DataFrame, history: DataFrame) -> int:
    """Count loaded lines that are not in the history. Each channel of a dataset has one row per retained line."""
    loaded_counts = manifest.groupBy(*DATASET).agg(F.sum("n_rows").alias("loaded"))
    retained_counts = (
        history.groupBy(*SENSOR_KEYS)
        .count()
        .groupBy(*DATASET)
        .agg(F.max("count").alias("kept"))
    )
    return (
        loaded_counts.join(retained_counts, list(DATASET))
        .selectExpr("coalesce(sum(loaded - kept), 0)")
        .first()[0]
    )
