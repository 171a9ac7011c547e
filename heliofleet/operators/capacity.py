"""Working equipment and capacity, inferred from telemetry rather than from the owner's records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from heliofleet.functions.clock import truncate_to_month
from heliofleet.functions.names import combiner_box, device, mppt_input
from heliofleet.functions.numeric import fill_null, percent
from heliofleet.operators.signals import pivot_plant_signals
from heliofleet.schemas import INVERTER, STRING_KEYS
from heliofleet.toolkit.joins import lookup_join

# Fallback for plants with no string nameplate capacity: twenty 400 W modules.
DEFAULT_STRING_KW = 8.0

HIERARCHY_LEVELS = ("string", "mppt", "box", "device")


def derive_hierarchy(string_map: DataFrame) -> DataFrame:
    """Add the ``mppt``, ``box`` and ``device`` columns, parsed from each string's name."""
    return string_map.withColumns(
        {"mppt": mppt_input(), "box": combiner_box(), "device": device()}
    )


def infer_working_channels(
    string_data: DataFrame, module_current_a: float = 9.0, max_current_a: float = 30.0
) -> DataFrame:
    """Infer from peak currents which monitored inputs are active, and whether they carry one string or two.

    A plant is assumed to have paired strings if its mean peak is far below its maximum peak, or well above what one
    module can deliver. Inputs that stayed under 1 A in nearly all of the plant's months are dropped.
    """
    valid_current = when(col("dc_current_a") < max_current_a, col("dc_current_a"))
    monthly_peaks = string_data.groupBy(
        *STRING_KEYS, truncate_to_month().alias("month")
    ).agg(F.max(valid_current).alias("peak_a"))
    peak = col("peak_a")
    max_peak = col("highest")
    mean_peak = col("mean")
    input_stats = monthly_peaks.groupBy(*STRING_KEYS).agg(
        F.max(peak).alias("peak_a"), count_if(peak < 1).alias("idle_months")
    )
    input_stats = input_stats.filter(peak > 1)
    plant_stats = (
        monthly_peaks.groupBy("plant_id", "month")
        .agg(F.max(peak).alias("peak_a"))
        .groupBy("plant_id")
        .agg(count("*").alias("n_months"), F.max(peak).alias("highest"))
        .join(input_stats.groupBy("plant_id").agg(avg(peak).alias("mean")), "plant_id")
    )
    is_paired = (mean_peak < 0.6 * max_peak) | (
        mean_peak > round(1.2 * module_current_a, 9)
    )
    n_strings = when(is_paired & (peak > 0.6 * max_peak), 2).when(
        peak > when(is_paired, 0.2).otherwise(0.4) * max_peak, 1
    )
    return (
        lookup_join(input_stats, plant_stats, ["plant_id"], "inner", spread="string_id")
        .filter(n_strings.isNotNull() & (col("idle_months") / col("n_months") <= 0.9))
        .select(*STRING_KEYS, "peak_a", n_strings.alias("n_strings"))
    )


def working_strings(
    string_data: DataFrame,
    min_current_a: float = 0.5,
    max_current_a: float = 30.0,
    min_values: int = 100,
) -> DataFrame:
    """Set ``works`` for strings with at least ``min_values`` current readings, more than half of them in range.

    Nighttime readings count against a string. Apply ``filter_daylight`` first for monitors that report around the clock.
    """
    counts = string_data.groupBy(*STRING_KEYS).agg(
        count("dc_current_a").alias("n_values"),
        count_if(col("dc_current_a").between(min_current_a, max_current_a)).alias(
            "n_in_range"
        ),
    )
    return counts.withColumn(
        "works",
        (col("n_values") >= min_values) & (2 * col("n_in_range") > col("n_values")),
    )


def compute_capacity_by_level(
    strings: DataFrame,
    string_map: DataFrame,
    plants: DataFrame,
    levels: Sequence[str] = HIERARCHY_LEVELS,
) -> DataFrame:
    """Aggregate the mapped ``working_strings`` into string counts and capacity per unit at each hierarchy level."""
    hierarchy = (
        derive_hierarchy(string_map)
        .withColumnRenamed("string_name", "string")
        .select("string_id", *levels)
    )
    unit_structs = [
        struct(lit(level).alias("unit_level"), col(level).alias("unit_name"))
        for level in levels
    ]
    unit_counts = (
        strings.join(hierarchy, "string_id")
        .select("plant_id", "works", inline(array(*unit_structs)))
        .groupBy("plant_id", "unit_level", "unit_name")
        .agg(
            count("*").alias("total_strings"),
            count_if("works").alias("working_strings"),
        )
    )
    with_capacity = lookup_join(
        unit_counts,
        plants.select("plant_id", "string_dc_capacity_kw"),
        ["plant_id"],
        spread="unit_name",
    )
    working_kw = col("working_strings") * fill_null(
        "string_dc_capacity_kw", DEFAULT_STRING_KW
    )
    return with_capacity.select(*unit_counts.columns, working_kw.alias("working_kw"))


def compute_equipment_statistics(
    unit_capacity: DataFrame, plants: DataFrame
) -> DataFrame:
    """Summarize string counts, combiner box statistics and capacity per plant from ``compute_capacity_by_level``."""
    totals = (
        unit_capacity.filter(col("unit_level") == "box")
        .groupBy("plant_id")
        .agg(
            F.sum("total_strings").alias("total_strings"),
            F.sum("working_strings").alias("working_strings"),
            percent(F.sum("working_strings"), F.sum("total_strings")).alias(
                "working_pct"
            ),
            count("*").alias("n_boxes"),
            avg("working_strings").alias("mean_box_working"),
            F.min("working_strings").alias("min_box_working"),
            F.max("working_strings").alias("max_box_working"),
        )
    )
    string_kw = fill_null("string_dc_capacity_kw", DEFAULT_STRING_KW)
    return totals.join(plants, "plant_id", "left").select(
        *totals.columns,
        (col("total_strings") * string_kw).alias("total_kw"),
        (col("working_strings") * string_kw).alias("working_kw"),
    )


def with_capacity_factor(statistics: DataFrame, readings: DataFrame) -> DataFrame:
    """Add mean metered power as a percentage of the working capacity's expected output at the mean irradiance."""
    signals = pivot_plant_signals(readings, "meter", "irradiance")
    means = signals.groupBy("plant_id").agg(
        avg("meter").alias("meter"), avg("irradiance").alias("irradiance")
    )
    capacity_factor = percent("meter", col("irradiance") * col("working_kw"))
    return statistics.join(means, "plant_id", "left").select(
        *statistics.columns, capacity_factor.alias("capacity_factor_pct")
    )


def compute_inverter_utilization(
    inverter_data: DataFrame, inverters: DataFrame, rating_kw: float | None = None
) -> DataFrame:
    """Compute each inverter's mean output as a percentage of its rating.

    The rating is the registered AC limit, falling back to ``rating_kw`` and then to the observed peak output, in
    which case ``rated`` is false.
    """
    power_stats = inverter_data.groupBy(*INVERTER).agg(
        avg("ac_power_kw").alias("mean_power_kw"), F.max("ac_power_kw").alias("peak_kw")
    )
    configured_rating = fill_null("power_limit_kw", rating_kw)
    rating = coalesce(configured_rating, "peak_kw")
    return power_stats.join(
        inverters.select("inverter_id", "power_limit_kw"), "inverter_id", "left"
    ).select(
        *INVERTER,
        "mean_power_kw",
        rating.alias("rating_kw"),
        configured_rating.isNotNull().alias("rated"),
        percent("mean_power_kw", rating).alias("utilization_pct"),
    )
