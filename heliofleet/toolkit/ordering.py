"""Ordered operations on groups of any size, range-partitioned so that no task has to process a whole large group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from heliofleet.toolkit.joins import lookup_join
from heliofleet.workspace import materialize

SLICE_COLUMN = "_slice"


def partition_by_quantiles(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition the rows into slices of about equal size, regardless of how their values are distributed.

    ``SLICE_COLUMN`` holds the partition ID, which increases with the sort order. Boundaries are sampled, so they
    differ between runs. Rows with equal ``order_by`` values share a slice.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def with_group_positions(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``. ``group_col`` must not be null.

    Nulls sort first, and tied rows get consecutive positions. The input is evaluated only once.
    """
    materialized = materialize(
        df.withColumn("_tie", monotonically_increasing_id()), "unordered"
    )
    ordered = partition_by_quantiles(
        materialized, group_col, *order_by, "_tie"
    ).sortWithinPartitions(group_col, *order_by, "_tie")
    numbered = materialize(
        ordered.withColumn("_row", monotonically_increasing_id()).drop("_tie"),
        "ordered",
    )
    slice_stats = numbered.groupBy(group_col, SLICE_COLUMN).agg(
        F.min("_row").alias("first"), count("*").alias("n")
    )
    window = Window.partitionBy(group_col)
    offset = F.sum("n").over(window.orderBy(SLICE_COLUMN)) - col("n") - col("first")
    offsets = slice_stats.select(
        group_col,
        SLICE_COLUMN,
        offset.alias("_shift"),
        F.sum("n").over(window).alias("group_size"),
    )
    with_offsets = lookup_join(
        numbered, offsets, [group_col, SLICE_COLUMN], "inner", spread=None
    )
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift")).alias("position"), "group_size"
    )
