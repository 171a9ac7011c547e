"""Window operations on time series of any length.

A window over a whole series would put all its history into one task. Here each series is partitioned into daily
slices that are processed independently, and only a few rows per slice are combined to handle the slice boundaries.
The results equal those of a window over the whole series. All functions expect one row per series and ``ts``.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, try_divide

from heliofleet.functions.clock import distance
from heliofleet.toolkit.days import SLICE, join_by_day, sliced, tasks_for
from heliofleet.toolkit.joins import sort_merge_join
from heliofleet.workspace import materialize

WEEK_INDEX_SQL = "coalesce(unix_date(date(ts)) DIV 7, 0)"

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def over(keys: Sequence[str], order_by: str = "ts", frame: str = "") -> str:
    """Build a SQL window clause. Clauses that differ only in their frame share one sort."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"


def with_offset_values(
    df: DataFrame, series_keys: Sequence[str], value_col: str, **offsets: int
) -> DataFrame:
    """Add a lag or lead of ``value_col`` for each offset, such as ``previous=-1``; null beyond the ends of the series.

    Rows further from a slice boundary than the largest offset are resolved within their slice. The remaining rows
    only need rows within twice that offset of a boundary, so the series-wide window runs on those rows alone.
    """

    def lead_exprs(keys: Sequence[str]) -> list[str]:
        return [
            f"lead({value_col}, {offset}) {over(keys)} AS {name}"
            for name, offset in offsets.items()
        ]

    max_offset = max(map(abs, offsets.values()))
    slice_keys = [*series_keys, SLICE]
    ranked = (
        sliced(df)
        .selectExpr(
            "*",
            f"row_number() {over(slice_keys)} AS _number",
            f"count(*) {over(slice_keys, frame=UNBOUNDED_FRAME)} AS _size",
        )
        .selectExpr("*", "least(_number, _size + 1 - _number) AS _depth")
    )
    interior_rows = ranked.selectExpr("*", *lead_exprs(slice_keys)).filter(
        f"_depth > {max_offset}"
    )
    boundary_rows = (
        ranked.filter(f"_depth <= {2 * max_offset}")
        .selectExpr("*", *lead_exprs(series_keys))
        .filter(f"_depth <= {max_offset}")
    )
    return interior_rows.union(boundary_rows).select(*df.columns, *offsets)


def with_row_number(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add ``position``, the one-based row number within each series, ordered by time."""
    slice_keys = [*series_keys, SLICE]
    counts = sliced(df).groupBy(*slice_keys).count()
    offsets = counts.selectExpr(
        *slice_keys,
        f"sum(count) {over(series_keys, SLICE, CUMULATIVE_FRAME)} - count AS _before",
    )
    with_offsets = sort_merge_join(sliced(df), offsets, slice_keys)
    return with_offsets.selectExpr(
        *df.columns, f"_before + row_number() {over(slice_keys)} AS position"
    )


def with_sample_flag(
    df: DataFrame, series_keys: Sequence[str], name: str, fraction: float, seed: int
) -> DataFrame:
    """Add a flag that is true for a random ``fraction`` of each series' rows, rounded up.

    The sample is stratified by week: each week contributes its fraction of rows, rounded down, ranked by a seeded hash
    of the row keys. The next row of each week is a reserve, and just enough reserves are added to make the total
    exact. The sample is deterministic across runs and task retries, and covers all seasons evenly.

    Only the keys are sorted, and the highest sampled hash per series and day is joined back as a threshold. The input
    is therefore read twice, and should preferably be materialized.
    """
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10_000).as_integer_ratio()
    )

    def sample_size_sql(count: str, round_up: bool) -> str:
        return f"(({count}) * {numerator} + {denominator - 1 if round_up else 0}) DIV {denominator}"

    week_keys = [*series_keys, "_week"]
    row_hash = f"xxhash64({int(seed)}, {', '.join(series_keys)}, ts)"
    keys_df = df.selectExpr(*series_keys, "ts", f"{WEEK_INDEX_SQL} AS _week")
    n_tasks = tasks_for(df)
    ranked = (
        keys_df.repartition(n_tasks, *week_keys) if n_tasks else keys_df
    ).selectExpr(
        "*",
        f"row_number() {over(week_keys, row_hash)} AS _draw",
        f"count(*) {over(week_keys, row_hash, UNBOUNDED_FRAME)} AS _size",
    )
    ranked = ranked.selectExpr(
        "*", f"{sample_size_sql('_size', round_up=False)} + 1 AS _reserve"
    )
    base_sample = ranked.filter("_draw < _reserve").select(*series_keys, "ts")
    reserves = ranked.filter("_draw = _reserve").selectExpr(
        "*", f"sum(_size) {over(series_keys, '_week', CUMULATIVE_FRAME)} AS _upto"
    )
    weekly_quota = f"{sample_size_sql('_upto', round_up=True)} - {sample_size_sql('_upto - _size', round_up=True)}"
    sampled = base_sample.union(
        reserves.filter(f"_draw <= {weekly_quota}").select(*series_keys, "ts")
    )
    thresholds = materialize(
        sliced(sampled)
        .groupBy(*series_keys, SLICE)
        .agg(expr(f"max({row_hash}) AS _highest")),
        "draws",
    )
    with_thresholds = join_by_day(df, thresholds, series_keys, "left", series_keys[0])
    return with_thresholds.selectExpr(
        *df.columns, f"({row_hash} <= _highest) IS TRUE AS {name}"
    )


def with_interpolated(
    df: DataFrame,
    series_keys: Sequence[str],
    value_col: str,
    name: str,
    axis: str = "ts",
) -> DataFrame:
    """Add a copy of ``value_col`` with its nulls linearly interpolated along ``axis``.

    Leading and trailing nulls take the nearest non-null value. ``axis`` is ``ts`` or any numeric column that increases
    with it. The nearest non-null values before and after each slice come from a summary with one row per slice.
    """
    slice_keys = [*series_keys, SLICE]
    axis_if_not_null = f"IF({value_col} IS NULL, NULL, {axis})"

    def point_sql(position: str, value: str) -> str:
        return f"IF({position} IS NULL, NULL, named_struct('at', {position}, 'level', {value}))"

    slice_endpoints = (
        sliced(df)
        .groupBy(*slice_keys)
        .agg(
            expr(
                point_sql(
                    f"min({axis_if_not_null})",
                    f"min_by({value_col}, {axis_if_not_null})",
                )
            ).alias("_first"),
            expr(
                point_sql(
                    f"max({axis_if_not_null})",
                    f"max_by({value_col}, {axis_if_not_null})",
                )
            ).alias("_last"),
        )
    )
    adjacent_points = slice_endpoints.selectExpr(
        *slice_keys,
        f"lag(_last) IGNORE NULLS {over(series_keys, SLICE)} AS _before",
        f"lead(_first) IGNORE NULLS {over(series_keys, SLICE)} AS _after",
    )
    with_neighbours = (
        join_by_day(sliced(df), adjacent_points, series_keys, owner=series_keys[0])
        .selectExpr("*", f"{point_sql(axis_if_not_null, value_col)} AS _own")
        .selectExpr(
            *df.columns,
            f"coalesce(lag(_own) IGNORE NULLS {over(slice_keys)}, _before) AS _left",
            f"coalesce(lead(_own) IGNORE NULLS {over(slice_keys)}, _after) AS _right",
        )
    )
    left = col("_left.level")
    right = col("_right.level")
    weight = try_divide(distance("_left.at", axis), distance("_left.at", "_right.at"))
    filled = coalesce(col(value_col), left + (right - left) * weight, left, right)
    return with_neighbours.withColumn(name, filled).drop("_left", "_right")
