"""Channel filtering by name, unit conversion, and classification of meter registers by role."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from heliofleet.functions.names import matches_pattern, contains_any
from heliofleet.functions.numeric import is_true
from heliofleet.schemas import CHANNEL_KEYS, SENSOR_KEYS
from heliofleet.toolkit.joins import lookup_join
from heliofleet.toolkit.series import with_offset_values

# Divisors by dataset: five-minute W/m^2 to Wh/m^2, W to kW, and Wh to kWh.
UNIT_DIVISORS = {"irradiance": 12.0, "power": 1000.0, "energy": 1000.0}

# Keywords in a meter register's name that identify each role.
METER_ROLES = {"power": ("pac",), "energy": ("energy",), "yield": ("yield",)}


def matches_channel_filters(
    channel: Column, include: Iterable[str] = (), exclude: Iterable[str] = ()
) -> Column:
    """Check that a name matches every include pattern (case-insensitive) and no exclude pattern (case-sensitive)."""
    conditions = [
        *(matches_pattern(channel, pattern) for pattern in include),
        *(~channel.rlike(pattern) for pattern in exclude),
    ]
    return reduce(and_, conditions, lit(True))


def filter_channels(
    readings: DataFrame, include: Iterable[str] = (), exclude: Iterable[str] = ()
) -> DataFrame:
    """Keep the readings whose channel passes ``matches_channel_filters``. Patterns are regular expressions."""
    return readings.filter(matches_channel_filters(col("channel"), include, exclude))


def convert_units(
    readings: DataFrame, divisors: Mapping[str, float] = UNIT_DIVISORS
) -> DataFrame:
    """Divide each reading by its dataset's divisor to produce ``converted``. Other datasets keep their values."""
    divisor = coalesce(
        *[
            when(col("dataset") == dataset, value)
            for dataset, value in divisors.items()
        ],
        lit(1.0)
    )
    return readings.select(
        *SENSOR_KEYS, "ts", (col("reading") / divisor).alias("converted")
    )


def normalize_register_and_satellite(readings: DataFrame) -> DataFrame:
    """Return meter register power, in W, as ``meter`` and satellite horizontal irradiance as ``irradiance``."""
    is_power = (col("dataset") == "meter_register") & contains_any(
        "channel", METER_ROLES["power"]
    )
    is_irradiance = (col("dataset") == "satellite") & contains_any("channel", ["ghi"])
    reading = when(is_power, col("reading") * 1000).otherwise(col("reading"))
    dataset = when(is_power, "meter").otherwise("irradiance")
    return readings.filter(is_power | is_irradiance).withColumns(
        {"reading": reading, "dataset": dataset}
    )


def convert_counters_to_increments(
    counters: DataFrame, min_monotonic_ratio: float = 0.8
) -> DataFrame:
    """Convert each plant's yield counters to increments if they are cumulative.

    Counters are treated as cumulative unless any of the plant's channels has a fraction of non-negative deltas below
    ``min_monotonic_ratio``. The increment is 0 for a reset, a first row or a delta involving a null reading.
    ``differenced`` indicates whether ``amount`` is an increment or the original reading.
    """
    deltas = with_offset_values(
        counters, CHANNEL_KEYS, "reading", previous=-1
    ).selectExpr("*", "reading - previous AS step")
    is_non_decreasing = col("step") >= 0
    cumulative_flags = (
        deltas.groupBy(*CHANNEL_KEYS)
        .agg(try_divide(count_if(is_non_decreasing), count("step")).alias("share"))
        .groupBy("plant_id")
        .agg((~is_true(F.min("share") < min_monotonic_ratio)).alias("differenced"))
    )
    amount = (
        when(~col("differenced"), col("reading"))
        .when(is_non_decreasing, col("step"))
        .otherwise(0.0)
    )
    flagged_df = lookup_join(deltas, cumulative_flags, ["plant_id"])
    return flagged_df.select(*CHANNEL_KEYS, "ts", amount.alias("amount"), "differenced")


def split_meter_registers(
    registers: DataFrame, roles: Mapping[str, Sequence[str]] = METER_ROLES
) -> dict[str, DataFrame]:
    """Split registers into one dataset per role by name keywords, converting ``yield`` counters to increments."""
    datasets = {}
    for role, keywords in roles.items():
        role_df = registers.filter(contains_any("channel", keywords)).select(
            *CHANNEL_KEYS, "ts", "reading"
        )
        if role == "yield":
            role_df = convert_counters_to_increments(role_df)
        else:
            role_df = role_df.withColumns(
                {"amount": col("reading"), "differenced": lit(False)}
            )
        role_name = lit(role).alias("meter_role")
        datasets[role] = role_df.select(
            "plant_id", role_name, "channel", "ts", "amount", "differenced"
        )
    return datasets
