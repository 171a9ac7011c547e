"""Compact an archive's small files into a few large ones, without parsing or losing any lines."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, xxhash64

from heliofleet.functions.names import encode_path_segment
from heliofleet.sinks.files import write_files
from heliofleet.sinks.tables import publish_tables
from heliofleet.sources.folders import locate
from heliofleet.sources.lines import explode_numbered_lines, read_line_blocks
from heliofleet.toolkit.joins import lookup_join
from heliofleet.toolkit.series import CUMULATIVE_FRAME, over
from heliofleet.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

# Number of lines of a compacted file that a single task sorts.
LINES_PER_SECTION = 100_000

_FOLDER_KEYS = ("plant_id", "dataset", "folder_year")


def compact_files(listing: DataFrame, output_folder: str) -> DataFrame:
    """Concatenate files into one per plant, dataset, year and header, and return a listing of the compacted files.

    Lines are copied byte for byte in file path order; only empty lines are dropped. Each group becomes one file with
    one header regardless of size, so a rerun fully overwrites it. The listing is also written to the output folder,
    with each group's ``first_path``. Files without a readable header log a warning and are listed in ``skipped_files``.
    """
    with scratch_scope(listing.sparkSession):
        raw_blocks = materialize(read_line_blocks(listing, skip_empty=True), "blocks")
        blocks = raw_blocks.filter("n_lines > 0")
        source_files = blocks.filter("first_line_no = 1")
        groups = source_files.groupBy(*_FOLDER_KEYS, "header").agg(
            F.min("file_path").alias("first_path")
        )
        groups = groups.withColumn("file_path", _compacted_file_path())
        cumulative_window = over(
            [*_FOLDER_KEYS, "header"], "file_path, file_id", CUMULATIVE_FRAME
        )
        offsets = source_files.selectExpr(
            "file_id", f"sum(n_lines) {cumulative_window} - n_lines AS offset"
        )
        data_blocks = lookup_join(
            blocks, offsets, ["file_id"], spread="first_line_no"
        ).select(
            _compacted_file_path().alias("file_path"),
            expr("offset + first_line_no AS place"),
            expr("IF(first_line_no = 1, slice(lines, 2, size(lines)), lines) AS lines"),
        )
        output_blocks = data_blocks.filter("size(lines) > 0").union(
            groups.selectExpr("file_path", "0", "array(header)")
        )
        text_blocks = locate(output_blocks, output_folder).selectExpr(
            "location", "place", r"concat_ws('\n', lines, '') AS text"
        )
        write_files(text_blocks, ["place"], expr(f"place DIV {LINES_PER_SECTION}"))
        tables = {
            "joined_files": groups.drop("header").withColumn(
                "file_id", xxhash64("file_path")
            ),
            "skipped_files": raw_blocks.filter("problem IS NOT NULL").select(
                "file_id", "file_path", "problem"
            ),
        }
        written = publish_tables(listing.sparkSession, tables, output_folder)
    if n_skipped := written["skipped_files"].count():
        log.warning(
            "Compaction: %d files could not be read, and none of their lines was copied",
            n_skipped,
        )
    return locate(written["joined_files"], output_folder)


def read_compacted(listing: DataFrame) -> DataFrame:
    """Read the data lines of the files written by ``compact_files``, numbered from 1."""
    lines = explode_numbered_lines(
        read_line_blocks(listing, skip_empty=True, keep_returns=True)
    ).filter("line_no > 1")
    return lines.selectExpr(
        "first_path", "line_no - 1 AS line_no", *_FOLDER_KEYS, "line_text"
    )


def _compacted_file_path() -> Column:
    """Build the output path from the grouping keys only, so that a rerun overwrites the same file."""
    encoded_dataset = encode_path_segment("dataset")
    return format_string(
        "%d/%d/%s-%016x.csv",
        "plant_id",
        "folder_year",
        encoded_dataset,
        xxhash64("header"),
    )
