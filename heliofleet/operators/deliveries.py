"""Deduplication of raw logger data, including resent samples, to one row per series and timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from heliofleet.toolkit.days import SLICE, repartition_by_day

_MAX_ID = 2**63 - 1


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    expr_template = "IF(abs({0}) < double('inf'), {0}, NULL) AS {0}"
    return df.selectExpr(
        [
            expr_template.format(name) if dtype == "double" else name
            for name, dtype in df.dtypes
        ]
    )


def deduplicate_samples(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Keep the row with the lowest ``row_id`` per series and ``ts``, even if its values are null.

    Rows with a null timestamp or series key are dropped; rows with a null ``row_id`` rank last. The result is
    partitioned by plant and day, so downstream steps do not need another shuffle.
    """
    keys = [*series_keys, "ts"]
    return deduplicate_by_row_id(
        repartition_by_day(filter_valid_rows(df, keys), series_keys[0]), [*keys, SLICE]
    ).drop(SLICE)


def filter_valid_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace NaN and infinity with null, then drop rows in which any key is null."""
    return nullify_non_finite(df).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )


def deduplicate_by_row_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row with the lowest ``row_id`` in each group.

    Uses an aggregate rather than a window, so duplicates are not buffered in memory and unused columns are pruned.
    """
    order_expr = f"coalesce(row_id, {_MAX_ID})"
    agg_exprs = [
        expr(f"min_by({name}, {order_expr}) AS {name}")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def count_resends(
    df: DataFrame, series_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count, per series, the samples kept by ``deduplicate_samples`` (``n_samples``) and the duplicates (``n_dropped``).

    ``n_resent`` counts samples with more than one ``row_id``, and ``n_conflicting`` those with more than one distinct
    value, including null. Frequent conflicts mean that a logger sends late corrections, so the first row received is
    not the most accurate.
    """
    null_safe_value = f"coalesce({value_col}, double('inf'))"
    sample_stats = (
        nullify_non_finite(df)
        .dropna(subset=[*series_keys, "ts"])
        .groupBy(*series_keys, "ts")
        .agg(
            expr("count(*) - 1 AS n_dropped"),
            expr("min(row_id) < max(row_id) AS resent"),
            expr(f"min({null_safe_value}) < max({null_safe_value}) AS conflicting"),
        )
    )
    return sample_stats.groupBy(*series_keys).agg(
        count("*").alias("n_samples"),
        F.sum("n_dropped").alias("n_dropped"),
        count_if("resent").alias("n_resent"),
        count_if("conflicting").alias("n_conflicting"),
    )
