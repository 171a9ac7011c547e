"""Detect anomalous strings by density-based clustering of current profiles within each plant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from heliofleet.operators.faults import MIN_FAULT_IRRADIANCE_W_M2, peer_median
from heliofleet.operators.signals import filter_daylight
from heliofleet.schemas import PLANT_TS_KEYS, STRING_KEYS
from heliofleet.toolkit.days import SLICE, join_by_day, sliced
from heliofleet.toolkit.density import TILE_SIZE, cluster_by_density
from heliofleet.toolkit.joins import with_group_aggregates


def cluster_string_anomalies(
    string_data: DataFrame,
    irradiance: DataFrame,
    metrics: Sequence[str] = ("euclidean", "rms"),
    *,
    radius: float = 0.5,
    min_neighbours: int = 5,
    min_timestamps: int = 10,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster each plant's strings by standardised current and flag unclustered strings as an ``anomaly``.

    Profiles use only timestamps with sufficient irradiance at which all of the plant's strings report. The
    ``euclidean`` distance grows with profile length and quickly makes every string an outlier; ``rms`` is the same
    distance normalised for the number of timestamps.
    """
    radii = {"euclidean": radius / sqrt("length"), "rms": lit(float(radius))}
    clusters = cluster_by_density(
        _build_profile_segments(string_data, irradiance),
        {metric: radii[metric] for metric in metrics},
        min_neighbours,
        min_length=min_timestamps,
        tile_size=tile_size,
    )
    return clusters.select(
        col("group").alias("plant_id"),
        col("point").alias("string_id"),
        "metric",
        "is_core",
        col("cluster").alias("cluster_id"),
        col("cluster").isNull().alias("anomaly"),
    )


def summarize_clusters(clusters: DataFrame) -> DataFrame:
    """Count strings, clusters and anomalies per plant and metric."""
    return clusters.groupBy("plant_id", "metric").agg(
        count("*").alias("n_strings"),
        count_if(col("cluster_id") == col("string_id")).alias("n_clusters"),
        count_if("anomaly").alias("n_anomalies"),
    )


def _find_usable_days(string_data: DataFrame) -> DataFrame:
    """Return the plant-days with enough current readings for at least one complete timestamp.

    ``n_strings`` is the plant's distinct string count across all days. This reads the same columns as the profiles,
    in the same job, so both reuse one shuffle.
    """
    day_keys = ["plant_id", SLICE]
    counts = (
        sliced(string_data)
        .groupBy(*STRING_KEYS, SLICE)
        .agg(count("dc_current_a").alias("n_currents"))
        .groupingSets([day_keys, ["plant_id"]], *day_keys)
        .agg(
            count_distinct("string_id").alias("n_seen"),
            F.sum("n_currents").alias("n_currents"),
        )
    )
    days = with_group_aggregates(counts, ["plant_id"], n_strings=F.max("n_seen"))
    return days.filter(f"{SLICE} IS NOT NULL AND n_currents >= n_strings").select(
        *day_keys, "n_strings"
    )


def _build_profile_segments(string_data: DataFrame, irradiance: DataFrame) -> DataFrame:
    """Collect each string's current z-scores into one array per day.

    Scores are centred on the plant median rather than the mean. This shifts all strings equally and so preserves
    distances, but it places the healthy majority near the origin, where pairwise comparisons can be skipped.
    """
    current = col("dc_current_a")
    usable_irradiance = join_by_day(
        irradiance, _find_usable_days(string_data), ["plant_id"]
    )
    daylight = filter_daylight(
        sliced(string_data).filter(current.isNotNull()),
        usable_irradiance,
        MIN_FAULT_IRRADIANCE_W_M2,
        inclusive=True,
    )
    peer_window = Window.partitionBy(*PLANT_TS_KEYS, SLICE)
    has_variance = F.max(current).over(peer_window) > F.min(current).over(peer_window)
    stddev = stddev_pop(current).over(peer_window)
    z_score = when(
        has_variance, try_divide(current - peer_median("dc_current_a"), stddev)
    ).otherwise(0.0)
    scored = daylight.withColumns(
        {"score": z_score, "complete": count("*").over(peer_window) == col("n_strings")}
    )
    return (
        scored.filter("complete")
        .groupBy("plant_id", "string_id", SLICE)
        .agg(sort_array(collect_list(struct("ts", "score")))["score"].alias("values"))
        .selectExpr(
            "plant_id AS group",
            "string_id AS point",
            f"bigint(unix_date({SLICE})) AS segment",
            "values",
        )
    )
