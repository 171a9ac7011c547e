"""Check a landing folder for received and missing daily exports, using file names only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit

from heliofleet.schemas import DATASET
from heliofleet.sources.portal import PORTAL_DATASETS, find_dated_exports
from heliofleet.toolkit.joins import sort_merge_join, with_group_aggregates
from heliofleet.toolkit.series import over


def check_arrivals(
    found: DataFrame,
    expected: DataFrame | None = None,
    datasets: Sequence[str] = PORTAL_DATASETS,
) -> DataFrame:
    """Report export completeness per plant and dataset. No files are opened, so this is a cheap pre-load check.

    ``found`` lists the files in the folder and ``expected`` the files that should be there; for a file in both, the
    plant and path in ``expected`` take precedence. Each dataset is expected daily from ``first_day`` to ``last_day``,
    the date range of all of its plant's exports. The result has ``n_files`` (present), ``n_absent_files`` (expected
    but missing), ``n_days_without`` (days with no file), ``longest_gap_days`` (the longest run of such days) and
    ``latest_day`` (the last day with a file). Exports with no date or dataset in their name are ignored.
    """
    daily_counts = (
        find_dated_exports(_join_expected_files(found, expected), datasets)
        .groupBy(*DATASET, "export_day")
        .agg(
            count_if("present").alias("n_files"),
            count_if(~col("present")).alias("n_absent_files"),
        )
    )
    with_range = with_group_aggregates(
        daily_counts,
        ["plant_id"],
        first_day=F.min("export_day"),
        last_day=F.max("export_day"),
    )
    coverage = with_range.selectExpr(
        "*", "IF(n_files > 0, export_day, NULL) AS covered_day"
    )
    prev_covered_day = f"coalesce(lag(covered_day) IGNORE NULLS {over(DATASET, 'export_day')}, first_day - 1)"
    totals = (
        coverage.selectExpr(
            "*", f"datediff(covered_day, {prev_covered_day}) - 1 AS gap"
        )
        .groupBy(*DATASET, "first_day", "last_day")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.sum("n_absent_files").alias("n_absent_files"),
            expr(
                "datediff(last_day, first_day) + 1 - count(covered_day) AS n_days_without"
            ),
            F.max("gap").alias("longest_gap_days"),
            F.max("covered_day").alias("latest_day"),
        )
    )
    trailing_gap = expr("datediff(last_day, coalesce(latest_day, first_day - 1))")
    return totals.withColumn(
        "longest_gap_days", greatest("longest_gap_days", trailing_gap).cast("long")
    )


def _join_expected_files(found: DataFrame, expected: DataFrame | None) -> DataFrame:
    found = found.select(
        "location", "plant_id", "file_path", lit(True).alias("present")
    )
    if expected is None:
        return found
    expected_files = expected.selectExpr(
        "location", "plant_id AS own_plant", "file_path AS own_path"
    )
    return sort_merge_join(found, expected_files, ["location"], "full").selectExpr(
        "coalesce(own_plant, plant_id) AS plant_id",
        "coalesce(own_path, file_path) AS file_path",
        "present IS TRUE AS present",
    )
