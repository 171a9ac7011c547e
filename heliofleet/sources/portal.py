"""Reader for wide-format CSV exports from a monitoring portal: a header, a units line, then one line per timestamp."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    expr,
    lit,
    regexp_extract,
    when,
)

from heliofleet.functions.names import file_name
from heliofleet.functions.text import (
    extract_date_from_name,
    day_first_time,
    parse_plain_number,
    year_first_time,
)
from heliofleet.operators.channels import matches_channel_filters
from heliofleet.sources.folders import files_in_inventory, list_files
from heliofleet.sources.lines import (
    UTF8,
    split_into_line_blocks,
    explode_numbered_lines,
    read_line_blocks,
)

# Input datasets for each report type.
REPORT_DATASETS = {
    0: [],
    1: [
        "meteo",
        "pyran",
        "tracker",
        "invPOut",
        "invPIn",
        "meter",
        "cbCurr",
        "cbVolt",
        "cbTotCurr",
        "dustIQ",
        "referenceCell",
    ],
    2: ["meteo", "pyran", "meter"],
    3: [
        "meteo",
        "pyran",
        "invPOut",
        "invPIn",
        "meter",
        "cbCurr",
        "cbVolt",
        "cbTotCurr",
    ],
    4: [
        "meteo",
        "pyran",
        "tracker",
        "invPOut",
        "invPIn",
        "meter",
        "cbCurr",
        "cbVolt",
        "cbTotCurr",
        "eventCode",
        "heatSinkTemp",
        "dustIQ",
        "referenceCell",
    ],
    5: ["pyran", "meter"],
    6: ["pyran", "meter", "meteo", "cbVolt", "cbTotCurr", "invPOut", "invPIn"],
    7: ["meteo", "pyran", "meter", "invPOut", "invPIn"],
    8: [
        "meteo",
        "pyran",
        "meter",
        "gridVoltage",
        "gridCurrent",
        "gridPower",
        "invPOut",
        "invACVoltage",
        "invACCurrent",
    ],
    9: ["meter"],
    10: ["meteo", "pyran", "meter", "invPOut"],
    11: ["meteo", "pyran", "meter", "invPOut"],
    12: ["meteo", "pyran", "meter", "invPOut", "invInCurr", "invInVolt"],
    13: ["meteo", "pyran", "meter"],
}
PORTAL_DATASETS = tuple(sorted(set().union(*REPORT_DATASETS.values())))

# Channel name substrings to exclude. The portal writes these channels to a dataset's files although they are unrelated.
EXCLUDED_CHANNELS = {
    "pyran": ("AC", "CEWE", "Meter", "Station", "WR", "nION", "oION"),
    "cbCurr": ("total", "IV", "DC", "re", "Capacity"),
    "cbVolt": ("Meter", "WR"),
}

RECORD_COLUMNS = """
    line_no bigint, column_no int, channel string, ts timestamp_ntz, reading double, line_text string, reason string,
    record string"""
CELL_COLUMNS = (
    "file_id",
    "line_no",
    "column_no",
    "plant_id",
    "channel",
    "ts",
    "reading",
)

_CHANNELS_SQL = """
    filter(
        transform(names, (name, index) -> struct('cell' AS record, index + 1 AS column_no, name AS channel)),
        entry -> NOT array_contains(time_columns, entry.column_no))"""
_FILE_REASON_SQL = """
    CASE WHEN plant_id IS NULL THEN 'unknown_plant'
        WHEN header IS NULL THEN coalesce(problem, 'missing')
        WHEN n_lines = 1 AND header = '' THEN 'empty'
        WHEN time_columns IS NULL THEN 'no_time_column' END"""
_TIMESTAMP_SQL = "get(fields, time_columns[0] - 1) || IF(size(time_columns) = 2, ' ' || get(fields, time_columns[1] - 1), '')"
_LINE_REASON_SQL = """
    CASE WHEN line_no = 1 THEN file_reason
        WHEN NOT is_valid_utf8(line_text) THEN 'not_text'
        WHEN size(fields) > size(names) THEN 'too_many_fields'
        WHEN ts IS NULL THEN 'bad_time' END"""
_LINE_RECORDS_SQL = """
    IF(line_no > 1 AND reason IS NULL, channels, array(struct(
        IF(line_no = 1, 'file', 'rejected_line') AS record, int(NULL) AS column_no, string(NULL) AS channel)))"""


@dataclass(frozen=True)
class Dialect:
    """CSV format options. The defaults match the portal, whose three versions use different time column names.

    The first ``time_columns`` entry found in the header is used: either one timestamp column or a date/time pair.
    """

    separator: str = ";"
    decimal: str = ","
    unit_lines: int = 1
    day_first: bool = True
    time_columns: Sequence[Sequence[str]] = (
        ("DateTime",),
        ("Date Time",),
        ("Date", "Time"),
    )
    encoding: str = UTF8

    def split(self, line_col: str) -> Column:
        """Split a line into fields. Exports never use quoting."""
        return F.split(line_col, re.escape(self.separator))


@dataclass(frozen=True)
class Selection:
    """File and channel filters: a month or a day range within it, datasets, and a channel pattern per dataset."""

    year: int
    month: int
    datasets: Sequence[str]
    keywords: Mapping[str, str] = field(default_factory=dict)
    first_day: int = 1
    last_day: int = 31
    foreign_channels: Mapping[str, Sequence[str]] = field(
        default_factory=EXCLUDED_CHANNELS.copy
    )

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"There is no month {self.month}.")
        if not 1 <= self.first_day <= self.last_day <= 31:
            raise ValueError(
                f"Days {self.first_day} to {self.last_day} are not a part of a month."
            )

    def wants(self, channel: Column) -> Column:
        """Return whether a channel passes the exclusion list and keyword filter, if any, for the row's ``dataset``."""
        dataset_filters = [
            when(
                col("dataset") == dataset,
                matches_channel_filters(
                    channel,
                    [self.keywords.get(dataset, "")],
                    self.foreign_channels.get(dataset, ()),
                ),
            )
            for dataset in {**self.keywords, **self.foreign_channels}
        ]
        return coalesce(*dataset_filters, lit(True))


def get_report_datasets(report_type: int) -> list[str]:
    """Return the datasets required by a report type, or an empty list for an unknown type."""
    return list(REPORT_DATASETS.get(report_type, []))


def list_portal_files(
    spark: SparkSession,
    folder: str,
    plant: int | str = r"^[^/]*?([0-9]+)/",
    inventory: DataFrame | None = None,
) -> DataFrame:
    """List the files in a landing folder with their ``plant_id``, using the storage ``inventory`` if given.

    ``plant`` is either the ID for a single-plant folder, or a regex whose first group extracts the ID from each file
    path. The default extracts the numeric suffix of the first subfolder's name. Files without a plant ID are skipped
    and reported during parsing.
    """
    plant_id = (
        lit(plant) if isinstance(plant, int) else regexp_extract("file_path", plant, 1)
    )
    listing = (
        list_files(spark, folder)
        if inventory is None
        else files_in_inventory(inventory, folder)
    )
    return listing.withColumn("plant_id", plant_id.try_cast("long"))


def is_export() -> Column:
    """Return whether ``file_path`` is a completed CSV export rather than, for example, a temporary file."""
    return col("file_path").endswith(".csv")


def read_exports(
    listing: DataFrame, dialect: Dialect = Dialect(), selection: Selection | None = None
) -> DataFrame:
    """Read and parse the listed files as in ``parse_exports``. Non-export files are reported without being opened."""
    exports = listing.withColumn("location", when(is_export(), col("location")))
    blocks = read_line_blocks(exports, strip_mark=True, encoding=dialect.encoding)
    return _records(blocks, listing.drop("location").columns, dialect, selection)


def parse_exports(
    texts: DataFrame, dialect: Dialect = Dialect(), selection: Selection | None = None
) -> DataFrame:
    """Parse each row's ``content`` using its own header, accounting for every file and line in a single pass.

    ``record`` holds the record type: ``cell`` (``column_no, channel, ts, reading``), ``rejected_line``
    (``line_text, reason``), or ``file`` (one row per file, with a ``reason`` if it was skipped). The other columns
    of ``texts`` are passed through. With a ``selection``, cells are emitted only for the channels selected for the
    file's ``dataset``.
    """
    exports = texts.withColumns(
        {"content": when(is_export(), col("content")), "problem": expr("string(NULL)")}
    )
    return _records(
        split_into_line_blocks(exports, strip_mark=True),
        texts.drop("content").columns,
        dialect,
        selection,
    )


def _records(
    blocks: DataFrame,
    passthrough_cols: Sequence[str],
    dialect: Dialect,
    selection: Selection | None,
) -> DataFrame:
    blocks = _with_header_layout(blocks, dialect, selection)
    parse_time = day_first_time if dialect.day_first else year_first_time
    return (
        explode_numbered_lines(blocks)
        .filter(
            f"line_no = 1 OR (line_no > {1 + dialect.unit_lines} AND file_reason IS NULL AND line_text <> '')"
        )
        .withColumn("fields", dialect.split("line_text"))
        .withColumn("stamp", expr(_TIMESTAMP_SQL))
        .withColumn("ts", parse_time("stamp"))
        .withColumn("reason", expr(_LINE_REASON_SQL))
        .selectExpr("*", f"inline({_LINE_RECORDS_SQL})")
        .withColumn(
            "reading",
            parse_plain_number(expr("get(fields, column_no - 1)"), dialect.decimal),
        )
        .withColumn(
            "line_text",
            expr("IF(record = 'rejected_line', make_valid_utf8(line_text), NULL)"),
        )
        .select(
            *passthrough_cols,
            "line_no",
            "column_no",
            "channel",
            "ts",
            "reading",
            "line_text",
            "reason",
            "record",
        )
    )


def _with_header_layout(
    blocks: DataFrame, dialect: Dialect, selection: Selection | None
) -> DataFrame:
    """Parse the header once per block, adding the time column positions, ``channels`` to load and any skip reason."""
    candidate_positions = [
        array(*[array_position("names", name) for name in names])
        for names in dialect.time_columns
    ]
    time_columns = coalesce(
        *[
            when(array_min(positions) > 0, positions)
            for positions in candidate_positions
        ]
    )
    file_reason = when(is_export(), expr(_FILE_REASON_SQL)).otherwise("not_an_export")
    blocks_with_layout = (
        blocks.withColumn("names", dialect.split("header"))
        .withColumn("time_columns", time_columns.cast("array<int>"))
        .withColumns({"channels": expr(_CHANNELS_SQL), "file_reason": file_reason})
    )
    if selection is None:
        return blocks_with_layout
    return blocks_with_layout.withColumn(
        "channels",
        F.filter("channels", lambda column: selection.wants(column["channel"])),
    )


def cells(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the typed cell records from ``parse_exports`` output, in long format."""
    return records.filter(col("record") == "cell").select(*extra_cols, *CELL_COLUMNS)


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return the data lines that failed to parse, with the rejection ``reason``."""
    return records.filter(col("record") == "rejected_line").select(
        "file_id", "line_no", "reason", "line_text"
    )


def skipped_files(records: DataFrame) -> DataFrame:
    """Return the files that could not be parsed at all, with the ``reason``."""
    skipped_df = records.filter(
        "record = 'file' AND line_no = 1 AND reason IS NOT NULL"
    )
    return skipped_df.select("file_id", "plant_id", "file_path", "reason").distinct()


def summarize_file_outcomes(records: DataFrame) -> DataFrame:
    """Return each file's ``outcome`` (``loaded``, ``rejected`` or ``ignored``), ``reason`` and cell statistics."""
    is_cell = col("record") == "cell"
    n_cells = count_if(is_cell)
    skip_reason = F.max(when(col("record") == "file", col("reason")))
    cell_stats = records.groupBy("file_id").agg(
        n_cells.alias("n_cells"),
        count("reading").alias("n_values"),
        F.sum("reading").alias("value_sum"),
        F.min(when(is_cell, col("ts"))).alias("first_ts"),
        F.max(when(is_cell, col("ts"))).alias("last_ts"),
    )
    grouped_files = records.filter(col("record") == "file").groupBy(
        "file_id", "plant_id", "file_path"
    )
    has_no_cells = col("n_cells") == 0
    return (
        grouped_files.agg(skip_reason.alias("reason"))
        .join(cell_stats, "file_id")
        .select(
            "file_id",
            "plant_id",
            when(~is_export(), "ignored")
            .when(has_no_cells, "rejected")
            .otherwise("loaded")
            .alias("outcome"),
            *cell_stats.columns[1:],
            when(has_no_cells, coalesce("reason", lit("no_valid_cells"))).alias(
                "reason"
            ),
        )
    )


def find_dated_exports(listing: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Return exports with a date (``export_day``) in their file name, one row per ``dataset`` the name contains.

    Only the file name is matched, not its folder. Change logs are excluded.
    """
    name = file_name()
    requested_datasets = array_distinct(lit(list(datasets)).cast("array<string>"))
    exports = listing.filter(is_export() & ~name.contains("change")).withColumn(
        "export_day", extract_date_from_name(name)
    )
    matched_datasets = F.filter(
        requested_datasets, lambda dataset: name.contains(dataset)
    )
    return exports.dropna(subset="export_day").withColumn(
        "dataset", explode(matched_datasets)
    )


def select_files(listing: DataFrame, selection: Selection) -> DataFrame:
    """Return the exports from ``find_dated_exports`` that match the selected days and datasets."""
    in_month = (F.year("export_day") == selection.year) & (
        F.month("export_day") == selection.month
    )
    in_day_range = dayofmonth("export_day").between(
        selection.first_day, selection.last_day
    )
    return (
        find_dated_exports(listing, selection.datasets)
        .filter(in_month & in_day_range)
        .drop("export_day")
    )
