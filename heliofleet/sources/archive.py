"""Reader for yearly archive folders of CSV files: a header, then a timestamp and one value per channel on each line."""

import re
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    get,
    inline_outer,
    lit,
    nullif,
    regexp_extract,
    split,
    struct,
    substring_index,
    transform,
)

from heliofleet.functions.text import parse_plain_number, year_first_time
from heliofleet.sources.folders import files_in_inventory, list_files
from heliofleet.sources.lines import explode_numbered_lines
from heliofleet.sources.walks import WILDCARDS
from heliofleet.workspace import materialize

FILE_COLUMNS = ("file_id", "plant_id", "dataset", "folder_year", "file_path")

_CHANNELS_EXPR = "slice(split(header, ','), 2, length(header)) AS channels"

_WILDCARD_REGEXES = {
    "{plant}": "(?<![0-9])([0-9]+)",
    "{dataset}": "([^/]+)",
    **WILDCARDS,
}
_WILDCARD_PATTERN = re.compile(f"({'|'.join(map(re.escape, _WILDCARD_REGEXES))})")


def list_archive(
    spark: SparkSession,
    pattern: str,
    first_year: int,
    last_year: int,
    *,
    plant_id: int | None = None,
    dataset: str | None = None,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """A listing of the files of some years, from a pattern like ``/archive/site-{plant}/{year}/{dataset}/*.csv``.

    ``plant_id`` and ``dataset`` stand in for placeholders that the pattern lacks. Without ``{year}``, all files
    count toward the first year. The folders of other years are not even listed, and with an ``inventory`` none is.
    """
    base_dir = _WILDCARD_PATTERN.split(pattern)[0].rpartition("/")[0]
    relative_pattern = pattern[len(base_dir) :].lstrip("/")
    regex_parts = [
        _WILDCARD_REGEXES.get(token) or re.escape(token)
        for token in _WILDCARD_PATTERN.split(relative_pattern)
    ]
    path_regex = rf"\A{''.join(regex_parts)}\z"
    placeholders = [
        token
        for token in _WILDCARD_PATTERN.findall(relative_pattern)
        if token.startswith("{")
    ]

    def extract_placeholder(placeholder: str, default: int | str | None) -> Column:
        if placeholder in placeholders:
            return regexp_extract(
                "file_path", path_regex, placeholders.index(placeholder) + 1
            )
        if default is None:
            raise ValueError(
                f"The pattern has no {placeholder}, and no value was given for it."
            )
        return lit(default)

    path_columns = {
        "plant_id": extract_placeholder("{plant}", plant_id).try_cast("long"),
        "dataset": extract_placeholder("{dataset}", dataset),
        "folder_year": extract_placeholder("{year}", first_year).try_cast("int"),
    }
    if inventory is None:
        listing = list_files(
            spark,
            base_dir or ".",
            re.sub("{plant}|{dataset}", "*", relative_pattern),
            (first_year, last_year),
        )
    else:
        listing = files_in_inventory(inventory, base_dir or ".")
    matched_files = listing.filter(col("file_path").rlike(path_regex)).withColumns(
        path_columns
    )
    return matched_files.filter(
        col("folder_year").between(first_year, last_year)
    ).select(*FILE_COLUMNS, "location")


class Archive:
    """Parser for archive files, supplied as line blocks with empty lines removed.

    An interrupted logger leaves a truncated line, so the last line of every file is dropped by default.
    """

    def __init__(self, blocks: DataFrame, drop_last_line: bool = True):
        self._blocks = blocks.selectExpr("*", _CHANNELS_EXPR)
        self._drop_last_line = drop_last_line

    @cached_property
    def files(self) -> DataFrame:
        """One row per file that has a header, with the ``channels`` listed in that header."""
        header_blocks = self._blocks.filter("first_line_no = 1 AND n_lines > 0")
        return materialize(header_blocks.select(*FILE_COLUMNS, "channels"), "headers")

    @cached_property
    def lines(self) -> DataFrame:
        """Lines with a valid timestamp: ``line_no``, ``ts``, ``line_text`` and the file's channel ``layout``."""
        return (
            explode_numbered_lines(
                self._blocks.withColumn("layout", map_channels_to_fields("channels"))
            )
            .filter(
                f"line_no BETWEEN 2 AND n_lines - {int(self._drop_last_line)} AND is_valid_utf8(line_text)"
            )
            .withColumn("ts", year_first_time(substring_index("line_text", ",", 1)))
            .filter("ts IS NOT NULL")
            .select(*FILE_COLUMNS, "layout", "line_no", "ts", "line_text")
        )

    def undecodable_lines(self) -> DataFrame:
        """Return ``line_no`` and ``line_text`` for lines that are not valid UTF-8, with invalid bytes replaced."""
        invalid_lines = explode_numbered_lines(self._blocks).filter(
            "NOT is_valid_utf8(line_text)"
        )
        return invalid_lines.selectExpr(
            *FILE_COLUMNS, "line_no", "make_valid_utf8(line_text) AS line_text"
        )


def map_channels_to_fields(channels_col: str) -> Column:
    """Map each distinct name in ``channels_col`` to its ``channel`` and ``field`` index (null if not in the file)."""

    def locate_channel(name: Column) -> Column:
        position = nullif(array_position("channels", name), lit(0)).cast("int")
        return struct(name.alias("channel"), position.alias("field"))

    return transform(array_distinct(channels_col), locate_channel)


def explode_cells(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per ``layout`` entry, with the ``channel`` and its ``reading``.

    A line from a file without channels produces a single row with a null channel.
    """
    cells = lines.withColumn("fields", split("line_text", ",")).select(
        "*", inline_outer("layout")
    )
    return cells.withColumn(
        "reading", parse_plain_number(get("fields", col("field")))
    ).drop("fields", "field", "layout")
