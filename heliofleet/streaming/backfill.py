"""Backfill a streaming job from stored historical data."""

import math
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile

from heliofleet.functions.clock import EPOCH, timestamp_literal
from heliofleet.streaming.base import StreamJob
from heliofleet.workspace import COMPACT_PARQUET_OPTIONS

MIN_ROWS_PER_FILE = 50_000


def backfill(
    job: StreamJob,
    history_df: DataFrame,
    input_path: str,
    arrival_col: str = "received_at",
    batches: int = 3,
) -> None:
    """Replay ``history_df`` through the job's input directory in ``arrival_col`` order, in similarly sized batches.

    The job stops after each batch and resumes from its checkpoint for the next. Afterwards it can continue with live
    uploads to the same directory. An interrupted backfill is safe to rerun.
    """
    history_df = job.relevant(history_df)
    hourly_counts = history_df.groupBy(
        expr(f"unix_date(date({arrival_col})) * 24 + hour({arrival_col}) AS hour")
    ).count()
    quantiles = [i / batches for i in range(batches)]
    n_rows, start_hours = hourly_counts.agg(
        F.sum("count"), percentile("hour", quantiles, col("count"))
    ).first()
    boundaries = [
        timestamp_literal(EPOCH + timedelta(hours=math.ceil(hour)))
        for hour in (start_hours or [])[1:]
    ]
    # Aim for one file per core so that each batch is processed in parallel, even if the history is a single file.
    rows_per_file = max(
        (n_rows or 0) // (batches * job.spark.sparkContext.defaultParallelism),
        MIN_ROWS_PER_FILE,
    )
    for batch_filter in _build_range_filters(col(arrival_col), boundaries):
        history_df.filter(batch_filter).write.options(
            maxRecordsPerFile=rows_per_file, **COMPACT_PARQUET_OPTIONS
        ).parquet(input_path, "append")
        job.start(input_path).awaitTermination()


def _build_range_filters(arrival_ts: Column, boundaries: list[Column]) -> list[Column]:
    """Return one filter per range defined by ``boundaries``. Rows with a null arrival time go in the first range."""
    if not boundaries:
        return [lit(True)]
    inner_filters = [
        (arrival_ts >= start) & (arrival_ts < end)
        for start, end in pairwise(boundaries)
    ]
    return [
        arrival_ts.isNull() | (arrival_ts < boundaries[0]),
        *inner_filters,
        arrival_ts >= boundaries[-1],
    ]
