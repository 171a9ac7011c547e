"""Fault detection for strings, inverters and trackers, mostly by comparing each unit with its peers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from heliofleet.functions.clock import STEP_MINUTES, truncate_to_day, truncate_to_month
from heliofleet.functions.names import combiner_box, device
from heliofleet.functions.numeric import finite_or_null, is_true, percent, divide_or_inf
from heliofleet.operators.performance import STC_IRRADIANCE, reference_kw
from heliofleet.operators.signals import DAYLIGHT_W_M2, filter_daylight, with_irradiance
from heliofleet.schemas import PLANT_TS_KEYS, INVERTER, STRING_KEYS, TRACKER_KEYS
from heliofleet.toolkit.days import SLICE, lookup_by_day, materialize_by_day, sliced
from heliofleet.toolkit.joins import lookup_join, with_group_aggregates
from heliofleet.toolkit.runs import flagged_periods
from heliofleet.toolkit.series import with_offset_values

MIN_FAULT_IRRADIANCE_W_M2 = 100.0
# A string is faulty if it deviates from its peers for longer than this in one day.
FAULT_MINUTES = 210

# Added to the median current to avoid division by zero when a combiner box produces no current.
MEDIAN_EPSILON_A = 0.000001

INVERTER_FAULT_KINDS = (
    "low_power",
    "high_power",
    "low_voltage",
    "high_voltage",
    "zero_output",
    "current_imbalance",
)


def peer_median(column: str, *unit: str) -> Column:
    """Return the median of ``column`` per plant, timestamp and optional ``unit`` columns. Requires ``sliced`` input."""
    return F.median(column).over(Window.partitionBy(*PLANT_TS_KEYS, SLICE, *unit))


def flag_string_low_current(
    string_data: DataFrame,
    string_map: DataFrame,
    irradiance: DataFrame,
    threshold_ratio: float = 0.1,
    min_irradiance: float = DAYLIGHT_W_M2,
) -> DataFrame:
    """Flag daylight samples where a string's current is below ``threshold_ratio`` times its device's maximum."""
    devices = string_map.select("string_id", device().alias("device"))
    df = filter_daylight(
        lookup_join(string_data, devices, ["string_id"], "inner"),
        irradiance,
        min_irradiance,
    )
    max_current = F.max("dc_current_a").over(
        Window.partitionBy(*PLANT_TS_KEYS, "device")
    )
    is_low = is_true(col("dc_current_a") < col("device_max_a") * threshold_ratio)
    return df.withColumn("device_max_a", max_current).select(
        *STRING_KEYS, "ts", "device_max_a", is_low.alias("is_low")
    )


def flag_inverter_low_power(
    inverter_data: DataFrame,
    inverters: DataFrame,
    irradiance: DataFrame,
    threshold_ratio: float = 0.1,
    min_irradiance: float = DAYLIGHT_W_M2,
) -> DataFrame:
    """Flag daylight samples where an inverter's power is below ``threshold_ratio`` times its expected power.

    Expected power is derived from the inverter's capacity or, if that is unknown, from the maximum power among the
    plant's inverters. The ``basis`` column records which was used: ``capacity`` or ``peers``.
    """
    df = lookup_join(
        inverter_data, inverters.select("inverter_id", "capacity_kw"), ["inverter_id"]
    )
    has_capacity = col("capacity_kw") > 0
    max_power = F.max("ac_power_kw").over(Window.partitionBy(*PLANT_TS_KEYS))
    expected_kw = when(
        has_capacity, col("irradiance") / STC_IRRADIANCE * col("capacity_kw")
    ).otherwise(max_power)
    return (
        filter_daylight(df, irradiance, min_irradiance)
        .withColumn("expected_kw", expected_kw)
        .select(
            *INVERTER,
            "ts",
            when(has_capacity, "capacity").otherwise("peers").alias("basis"),
            "expected_kw",
            is_true(col("ac_power_kw") < col("expected_kw") * threshold_ratio).alias(
                "is_low"
            ),
        )
    )


def string_underperformance(
    string_data: DataFrame,
    string_map: DataFrame,
    max_deviation: float = 0.15,
    max_hits: int = FAULT_MINUTES // STEP_MINUTES,
) -> DataFrame:
    """Count, per string and day, the samples that deviate from the combiner box's median working-string current.

    A day with more than ``max_hits`` such samples (3.5 hours by default) is marked ``faulty``. Out-of-service strings
    always have zero hits, as does the only working string in a box, since its current equals the median.
    """
    string_lookup = string_map.select(
        "string_id", combiner_box().alias("box"), "working"
    )
    current = when(col("working") > 0, col("dc_current_a"))
    df = lookup_by_day(
        sliced(string_data),
        string_lookup,
        ["string_id"],
        "inner",
        measures=["dc_current_a"],
    )
    df = df.select(*STRING_KEYS, "ts", SLICE, "box", current.alias("current"))
    deviation = divide_or_inf(
        F.abs(col("current") - col("median")), col("median") + MEDIAN_EPSILON_A
    )
    return (
        df.withColumn("median", peer_median("current", "box"))
        .groupBy(*STRING_KEYS, truncate_to_day().alias("report_day"))
        .agg(count_if(deviation > max_deviation).alias("hits"))
        .withColumn("faulty", col("hits") > max_hits)
    )


def count_string_faults(string_days: DataFrame) -> DataFrame:
    """Count faulty strings per plant and day from ``string_underperformance``, with monthly and overall totals."""
    df = with_group_aggregates(
        string_days,
        STRING_KEYS,
        first_fault=F.min(when(col("faulty"), col("report_day"))),
    )
    daily_counts = df.groupBy("plant_id", "report_day").agg(
        count_if("faulty").alias("daily_faults"),
        count_if(col("report_day") == col("first_fault")).alias("newly_faulty"),
    )
    with_totals = with_group_aggregates(
        daily_counts,
        ["plant_id"],
        total_fault_days=F.sum("daily_faults"),
        strings_affected=F.sum("newly_faulty"),
    )
    monthly_faults = F.sum("daily_faults").over(
        Window.partitionBy("plant_id", truncate_to_month("report_day"))
    )
    return with_totals.withColumn("monthly_faults", monthly_faults).select(
        "plant_id",
        "report_day",
        "daily_faults",
        "monthly_faults",
        "total_fault_days",
        "strings_affected",
    )


def string_deviation_faults(
    string_data: DataFrame,
    irradiance: DataFrame,
    max_current_deviation: float = 0.2,
    max_voltage_deviation: float = 0.1,
    min_irradiance: float = MIN_FAULT_IRRADIANCE_W_M2,
) -> DataFrame:
    """Return periods in which a string's current or voltage deviates from the plant median.

    Only samples at or above ``min_irradiance`` are evaluated, so a multi-day fault is reported as a single period.
    Each period also includes the string's maximum deviation and the percentage of its samples that were flagged.
    """
    columns = {"current": "dc_current_a", "voltage": "dc_voltage_v"}
    limits = {"current": max_current_deviation, "voltage": max_voltage_deviation}
    df = filter_daylight(
        sliced(string_data), irradiance, min_irradiance, inclusive=True
    )
    df = df.withColumns(
        {
            f"median_{measure}": peer_median(column)
            for measure, column in columns.items()
        }
    )
    for measure, column in columns.items():
        median = col(f"median_{measure}")
        df = df.withColumn(measure, divide_or_inf(F.abs(col(column) - median), median))
    deviations = materialize_by_day(
        df.select(*STRING_KEYS, "ts", *columns), "string-deviations"
    )
    flags = {measure: col(measure) > limit for measure, limit in limits.items()}
    metrics = [
        struct(
            lit(measure).alias("measure"),
            F.max(finite_or_null(measure)).alias("max_deviation"),
            percent(count_if(flag), F.count("*")).alias("fault_pct"),
        )
        for measure, flag in flags.items()
    ]
    summary = (
        deviations.groupBy(*STRING_KEYS)
        .agg(array(*metrics).alias("figures"))
        .select(*STRING_KEYS, inline("figures"))
    )
    periods = (
        flagged_periods(deviations, STRING_KEYS, flags)
        .withColumnRenamed("kind", "measure")
        .drop("n_points")
    )
    return lookup_join(periods, summary, [*STRING_KEYS, "measure"], spread="start_ts")


@dataclass(frozen=True)
class InverterLimits:
    """Normal operating range for power (as a fraction of expected power) and DC voltage."""

    low_power: float = 0.8
    high_power: float = 1.2
    low_voltage: float = 400.0
    high_voltage: float = 1000.0


def inverter_fault_periods(
    inverter_data: DataFrame,
    inverters: DataFrame,
    irradiance: DataFrame,
    limits: InverterLimits = InverterLimits(),
    expected_column: str | None = None,
) -> DataFrame:
    """Return periods of low or high power, low or high voltage, and zero output.

    Nighttime samples are included, and periods of different kinds may overlap. Power is compared with
    ``expected_column`` (e.g. a prediction) if given, otherwise with the inverter's lossless reference power.
    """
    capacities = inverters.select("inverter_id", "capacity_kw")
    measures = [
        name
        for name in inverter_data.columns
        if name in ("ac_power_kw", "dc_voltage_v", expected_column)
    ]
    df = with_irradiance(
        lookup_by_day(inverter_data, capacities, ["inverter_id"], measures=measures),
        irradiance,
    )
    df = df.withColumn(
        "ratio", divide_or_inf("ac_power_kw", expected_column or reference_kw())
    )
    flags = {
        "low_power": col("ratio") < limits.low_power,
        "high_power": col("ratio") > limits.high_power,
        "low_voltage": col("dc_voltage_v") < limits.low_voltage,
        "high_voltage": col("dc_voltage_v") > limits.high_voltage,
        "zero_output": col("ac_power_kw") == 0,
    }
    return flagged_periods(df, INVERTER, flags).drop("n_points")


def current_imbalance(inverter_data: DataFrame, max_cv: float = 0.15) -> DataFrame:
    """Return periods in which the coefficient of variation of DC current across a plant's inverters exceeds ``max_cv``."""
    # Round so that the result for a value exactly at the threshold does not depend on summation order.
    cv = F.round(divide_or_inf(stddev_samp("dc_current_a"), avg("dc_current_a")), 9)
    flagged = (
        sliced(inverter_data)
        .groupBy(*PLANT_TS_KEYS, SLICE)
        .agg((cv > max_cv).alias("uneven"))
    )
    return flagged_periods(flagged, ["plant_id"], {"uneven": col("uneven")}).drop(
        "kind"
    )


def summarize_faults(
    inverter_data: DataFrame,
    inverters: DataFrame,
    irradiance: DataFrame,
    danger_threshold: int = 5,
) -> DataFrame:
    """Count each plant's inverter fault periods by kind and in total (``all``), and assign an alert level."""
    faults = (
        inverter_fault_periods(inverter_data, inverters, irradiance)
        .select("plant_id", "kind")
        .union(
            current_imbalance(inverter_data).select(
                "plant_id", lit("current_imbalance")
            )
        )
        .union(inverter_data.select("plant_id", lit(None).cast("string")).distinct())
    )
    counts = {kind: count_if(col("kind") == kind) for kind in INVERTER_FAULT_KINDS} | {
        "all": F.count("kind")
    }
    plant_counts = faults.groupBy("plant_id").agg(
        *[count.alias(kind) for kind, count in counts.items()]
    )
    level = (
        when(col("n_periods") == 0, "success")
        .when(col("n_periods") < danger_threshold, "warning")
        .otherwise("danger")
    )
    return plant_counts.unpivot(
        "plant_id", list(counts), "kind", "n_periods"
    ).withColumn("alert_level", level)


def detect_stuck_trackers(
    tracker_data: DataFrame, min_movement_deg: float = 0.1, min_minutes: int = 30
) -> DataFrame:
    """Return periods of at least ``min_minutes`` in which a tracker moves less than ``min_movement_deg`` per sample."""
    df = with_offset_values(tracker_data, TRACKER_KEYS, "angle_deg", previous=-1)
    periods = flagged_periods(
        df,
        TRACKER_KEYS,
        {"still": expr("abs(angle_deg - previous)") < min_movement_deg},
    )
    return periods.filter(col("duration_s") >= min_minutes * 60).drop("kind")


def detect_tracker_deviations(
    tracker_data: DataFrame, max_error_deg: float = 5.0, min_power_ratio: float = 0.9
) -> DataFrame:
    """Return periods in which a tracker deviates from its setpoint (``angle``) or underperforms the plant median (``power``)."""
    flags = {
        "angle": F.abs(col("angle_deg") - col("expected_deg")) > max_error_deg,
        "power": divide_or_inf("power_kw", "median") < min_power_ratio,
    }
    df = sliced(tracker_data).withColumn("median", peer_median("power_kw"))
    return flagged_periods(df, TRACKER_KEYS, flags).drop("n_points")
