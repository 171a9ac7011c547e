"""Read text files as blocks of numbered lines, so files of any size can be read and parsed in parallel.

Each block has its file's columns, an array of consecutive ``lines`` and their ``first_line_no``. It also carries the
file-level metadata that parsers need: ``header`` (the first line), ``n_lines``, ``first_filled`` (the first non-empty
line), and ``first_filled_no`` and ``last_filled_no`` (the numbers of the first and last non-empty lines). A file
without content produces a single block with null lines.

Files are split into lines at the byte level, so an invalid byte corrupts only one line. That line keeps its position
and its raw bytes, and can be detected with ``is_valid_utf8``.
"""

import codecs
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    is_valid_utf8,
    lit,
    min_by,
    monotonically_increasing_id,
    split,
    substr,
    when,
)

from heliofleet.sources.folders import inspect_files, search_file
from heliofleet.toolkit.joins import lookup_join
from heliofleet.workspace import repartition_for_parallelism, materialize

LINES_PER_BLOCK = 2048
RANGE_BYTES = 16 << 20
# Target input size per parsing task. Exploded into cell rows, the text takes about 30 times as much memory.
PARSED_BYTES_PER_TASK = 8 << 20
UTF8 = "utf-8"

_OF_FILE = ("header", "n_lines", "first_filled", "first_filled_no", "last_filled_no")
_LINES = pa.schema({"lines": pa.list_(pa.binary())})
_HEADER = pa.schema(
    {
        "size": pa.int64(),
        "header": pa.string(),
        "header_no": pa.int64(),
        "body": pa.int64(),
    }
)
_ASCII = bytes(range(128))


def split_into_line_blocks(
    texts: DataFrame, *, skip_empty: bool = False, strip_mark: bool = False
) -> DataFrame:
    """Split each row's ``content`` into line blocks. ``strip_mark`` removes a leading byte-order mark (BOM)."""
    should_strip_bom = lit(strip_mark) & col("content").startswith("\ufeff")
    lines = split(
        when(should_strip_bom, substr("content", lit(2))).otherwise(col("content")),
        r"\r?\n",
    )
    return _repartition_into_blocks(
        _with_split_stats(texts.withColumn("lines", lines).drop("content"), skip_empty)
    )


def read_line_blocks(
    listing: DataFrame,
    *,
    skip_empty: bool = False,
    keep_returns: bool = False,
    strip_mark: bool = False,
    encoding: str | Column = UTF8,
) -> DataFrame:
    """Read the listed files as line blocks. With ``keep_returns``, trailing carriage returns stay in the line text.

    Files are read in byte-range splits, and each line belongs to the split it starts in. Line offsets are then
    computed from a small per-split summary. A file has a ``problem`` instead of content if it is ``missing`` or
    ``unreadable``, has an ``unsupported_encoding``, or its first non-empty line cannot be decoded (``not_text``).
    """

    def get_file_size(file: pa.NativeFile, encoding: str) -> dict:
        return {"size": file.size() if _is_ascii_compatible(encoding) else 0}

    files_with_encoding = listing.withColumn("_encoding", lit(encoding))
    files_with_size = inspect_files(
        files_with_encoding, get_file_size, pa.schema({"size": pa.int64()}), "_encoding"
    )
    # A file may be listed twice, so group its splits by a surrogate key that is unique to each listing row.
    files_with_id = (
        files_with_size.drop("problem")
        .fillna(0, "size")
        .withColumn("entry", monotonically_increasing_id())
    )
    size_observation = Observation()
    files_with_size = materialize(
        files_with_id.observe(
            size_observation, expr("coalesce(sum(size), 0) AS bytes")
        ),
        "sizes",
    )
    read_range = partial(
        _read_range_lines, keep_returns=keep_returns, strip_mark=strip_mark
    )

    def read_splits(files: DataFrame) -> DataFrame:
        start_offsets = files.selectExpr(
            "*", f"explode(sequence(0, size, {RANGE_BYTES})) AS start"
        )
        byte_ranges = start_offsets.withColumn("stop", col("start") + RANGE_BYTES)
        binary_splits = inspect_files(
            byte_ranges, read_range, _LINES, "start", "stop", "_encoding"
        )
        text_splits = binary_splits.withColumn(
            "lines", col("lines").cast("array<string>")
        )
        return _with_split_stats(
            text_splits.drop("location", "size", "stop", "_encoding"), skip_empty
        )

    splits = read_splits(files_with_size.filter(col("size") < RANGE_BYTES))
    large_files = files_with_size.filter(col("size") >= RANGE_BYTES)
    if not large_files.isEmpty():
        splits = splits.unionByName(
            _with_file_stats(materialize(read_splits(large_files), "ranges"))
        )
    n_tasks = size_observation.get["bytes"] // PARSED_BYTES_PER_TASK
    return _repartition_into_blocks(
        _clear_undecodable_files(splits).drop("entry", "start"), n_tasks
    )


def with_headers(listing: DataFrame) -> DataFrame:
    """Add each file's ``size``, ``header`` (first non-empty line), header line number and ``body`` byte offset.

    The rest of the file is not read. ``listing`` must have an ``encoding`` column. A file without a header gets the
    same ``problem`` that ``read_line_blocks`` would report, or ``empty`` if there is none.
    """

    def read_header(file: pa.NativeFile, encoding: str) -> dict:
        if not _is_ascii_compatible(encoding):
            return {"problem": "unsupported_encoding"}
        body_offset, header_no, header = 0, 0, b""
        while not header and body_offset < file.size():
            _, line, _ = read_complete_lines(file, body_offset, body_offset + 1)
            header = (
                line.removeprefix(b"" if body_offset else codecs.BOM_UTF8)
                .removesuffix(b"\r\n")
                .removesuffix(b"\n")
            )
            body_offset = body_offset + len(line)
            header_no = header_no + 1
        try:
            header_info = {
                "size": file.size(),
                "header": header.decode(encoding),
                "header_no": header_no,
                "body": body_offset,
            }
        except UnicodeDecodeError:
            return {"problem": "not_text"}
        return (
            header_info | {"n_bytes": len(header)} if header else {"problem": "empty"}
        )

    return inspect_files(listing, read_header, _HEADER, "encoding")


def explode_numbered_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per line, with ``line_text`` and its 1-based ``line_no`` in the file."""
    lines = blocks.selectExpr("*", "posexplode_outer(lines) AS (_offset, line_text)")
    numbered_lines = lines.selectExpr(
        "*", "first_line_no + coalesce(_offset, 0) AS line_no"
    )
    return numbered_lines.drop("lines", "_offset", "first_line_no")


def read_complete_lines(
    file: pa.NativeFile, start: int, stop: int
) -> tuple[int, bytes, bool]:
    """Return the offset and bytes of the lines that begin in ``[start, stop)``, and whether another line follows."""
    leading_newline = (
        search_file(file, b"\n", start - 1, stop - 1) if start else (-1, b"")
    )
    if leading_newline is None:
        return stop, b"", True
    trailing_newline = search_file(file, b"\n", stop - 1)
    length = (
        trailing_newline[0] if trailing_newline else file.size() - 1
    ) - leading_newline[0]
    return (
        leading_newline[0] + 1,
        file.read_at(length, leading_newline[0] + 1),
        trailing_newline is not None,
    )


def transcode_to_utf8(data: bytes, encoding: str) -> bytes:
    """Transcode to UTF-8, mapping undecodable bytes to invalid UTF-8 sequences so they remain detectable."""
    if codecs.lookup(encoding).name == UTF8:
        return data
    return data.decode(encoding, "surrogateescape").encode(UTF8, "surrogatepass")


def _is_ascii_compatible(encoding: str) -> bool:
    """Return whether newlines, commas and quotes can be matched as ASCII bytes (false for UTF-16, for example)."""
    try:
        return _ASCII.decode(encoding) == _ASCII.decode("ascii")
    except (LookupError, UnicodeDecodeError):
        return False


def _read_range_lines(
    file: pa.NativeFile,
    start: int,
    stop: int,
    encoding: str,
    keep_returns: bool,
    strip_mark: bool,
):
    if not _is_ascii_compatible(encoding):
        return {"problem": "unsupported_encoding"}
    _, data, has_next_line = read_complete_lines(file, start, stop)
    data = transcode_to_utf8(
        data.removeprefix(codecs.BOM_UTF8) if strip_mark and not start else data,
        encoding,
    )
    lines = (data if keep_returns else data.replace(b"\r\n", b"\n")).split(b"\n")
    return {"lines": lines[:-1] if has_next_line else lines, "n_bytes": len(data)}


def _clear_undecodable_files(splits: DataFrame) -> DataFrame:
    """Reduce each file with an undecodable header to one split with null lines, since none of it can be parsed."""
    is_undecodable = ~coalesce(is_valid_utf8("first_filled"), lit(True))
    cleared_values = dict.fromkeys(("lines", *_OF_FILE)) | {
        "n_lines": 0,
        "problem": "not_text",
    }
    retained_splits = splits.filter(~is_undecodable | (col("start") == 0))
    return retained_splits.withColumns(
        {
            name: when(is_undecodable, value).otherwise(col(name))
            for name, value in cleared_values.items()
        }
    )


def _with_split_stats(splits: DataFrame, skip_empty: bool) -> DataFrame:
    """Add the header and line statistics for each split, treating its ``lines`` as a complete file."""
    if skip_empty:
        splits = splits.withColumn("lines", array_remove("lines", ""))
    splits_with_stats = splits.selectExpr(
        "*", "array_remove(lines, '') AS _filled"
    ).selectExpr(
        "*",
        "get(lines, 0) AS header",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "get(_filled, 0) AS first_filled",
        "array_position(lines, get(_filled, 0)) AS first_filled_no",
        "array_size(lines) + 1 - array_position(reverse(lines), try_element_at(_filled, -1)) AS last_filled_no",
        "0L AS lines_before",
    )
    return splits_with_stats.drop("_filled")


def _with_file_stats(splits: DataFrame) -> DataFrame:
    """Replace per-split statistics with file-level ones. A problem in any split discards the whole file's content."""
    file_window = Window.partitionBy("entry")
    split_stats = splits.select("entry", "start", "problem", *_OF_FILE).withColumn(
        "lines_before",
        F.sum("n_lines").over(file_window.orderBy("start")) - col("n_lines"),
    )
    aggregations = {
        "header": min_by("header", when(col("n_lines") > 0, col("start"))),
        "n_lines": F.sum("n_lines"),
        "first_filled": min_by(
            "first_filled", col("lines_before") + col("first_filled_no")
        ),
        "first_filled_no": F.min(col("lines_before") + col("first_filled_no")),
        "last_filled_no": F.max(col("lines_before") + col("last_filled_no")),
    }
    problem = F.max("problem").over(file_window)
    file_stat_columns = {
        name: when(problem.isNull(), agg.over(file_window))
        for name, agg in aggregations.items()
    }
    summary = split_stats.withColumns(file_stat_columns | {"problem": problem}).fillna(
        0, "n_lines"
    )
    joined_df = lookup_join(
        splits.drop("problem", "lines_before", *_OF_FILE),
        summary,
        ["entry", "start"],
        spread=None,
    )
    joined_df = joined_df.withColumn(
        "lines", when(col("problem").isNull(), col("lines"))
    )
    return joined_df.filter("array_size(lines) > 0 OR (n_lines = 0 AND start = 0)")


def _repartition_into_blocks(splits: DataFrame, min_tasks: int = 0) -> DataFrame:
    block_starts_expr = f"explode(sequence(1, greatest(array_size(lines), 1), {LINES_PER_BLOCK})) AS _first"
    blocks = splits.selectExpr("*", block_starts_expr).withColumns(
        {
            "lines": F.slice("lines", "_first", LINES_PER_BLOCK),
            "first_line_no": expr("lines_before + _first"),
        }
    )
    return repartition_for_parallelism(
        blocks.drop("_first", "lines_before"),
        "file_id",
        "first_line_no",
        min_tasks=min_tasks,
    )
