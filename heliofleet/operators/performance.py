"""Performance ratio (PR): actual output divided by the output expected from irradiance and nameplate capacity.

Plant PR over a period is a ratio of sums. Inverter and string PR over a period is a mean of per-sample ratios. The
two answer different questions and are not comparable.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    least,
    lit,
    percentile,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
)

from heliofleet.functions.clock import (
    STEP_MINUTES,
    truncate_to_day,
    explode_periods,
    kilowatt_hours,
    period_label,
)
from heliofleet.functions.numeric import (
    clip,
    array_to_columns,
    fill_null,
    percent,
    divide_or_inf,
    ratio_or_zero,
    total,
)
from heliofleet.operators.irradiance import (
    UNIT_COLUMNS,
    exposed_irradiance,
    plane_exposure,
    plane_irradiance,
)
from heliofleet.operators.signals import (
    DAYLIGHT_W_M2,
    align_signals,
    filter_daylight,
    with_irradiance,
)
from heliofleet.schemas import PLANT_TS_KEYS, INVERTER, STRING_KEYS
from heliofleet.toolkit.days import (
    SLICE,
    join_on_timestamp,
    lookup_by_day,
    materialize_by_day,
    sliced,
)
from heliofleet.toolkit.joins import lookup_join, with_group_aggregates
from heliofleet.toolkit.quantiles import exact_quantiles

# Standard test conditions (STC), at which nameplate capacity is rated.
STC_IRRADIANCE = 1000.0
STC_TEMPERATURE = 25.0

# Defaults for plants that do not configure these settings.
DEFAULT_CAPACITY_KW = 1000.0
DEFAULT_TEMP_COEFFICIENT = -0.004

MAX_PLAUSIBLE_PR = 2.0


def reference_kw() -> Column:
    """Return the lossless reference power for the ``capacity_kw`` and ``irradiance`` columns."""
    return col("irradiance") * col("capacity_kw") / STC_IRRADIANCE


def plant_pr(
    readings: DataFrame,
    plants: DataFrame,
    resolutions: Sequence[str] = ("sample", "day", "month"),
    *,
    temperature_corrected: bool = False,
    step_minutes: int = STEP_MINUTES,
) -> DataFrame:
    """Compute metered energy divided by reference energy per plant and period, using timestamps that have both.

    With ``temperature_corrected``, each sample's reference is scaled by the plant's temperature coefficient, so
    that thermal losses do not lower the PR. Samples then also require a module temperature.
    """
    datasets = ["meter", "irradiance"]
    reference = col("irradiance") * fill_null("dc_capacity_kw", DEFAULT_CAPACITY_KW)
    if temperature_corrected:
        datasets.append("temperature")
        coefficient = fill_null("temp_coefficient", DEFAULT_TEMP_COEFFICIENT)
        reference *= 1 + coefficient * (col("temperature") - STC_TEMPERATURE)
    settings = plants.select("plant_id", "dc_capacity_kw", "temp_coefficient")
    samples = lookup_join(
        align_signals(readings, *datasets), settings, ["plant_id"]
    ).select(
        *PLANT_TS_KEYS,
        lit(1).cast("long").alias("n_samples"),
        "meter",
        reference.alias("reference"),
    )
    sums = {name: F.sum(name) for name in ("n_samples", "meter", "reference")}
    energy_kwh = kilowatt_hours("meter", step_minutes)
    reference_kwh = kilowatt_hours("reference", step_minutes)
    metrics = {
        "energy_kwh": energy_kwh,
        "reference_kwh": reference_kwh,
        "pr": ratio_or_zero(energy_kwh, reference_kwh),
    }
    return (
        _aggregate_by_resolution(samples, resolutions, sums)
        .withColumns(metrics)
        .drop("meter", "reference")
    )


def compute_pr_statistics(pr_df: DataFrame) -> DataFrame:
    """Summarize the positive ``plant_pr`` values per plant and resolution, with exact quantiles."""
    keys = ["plant_id", "resolution"]
    positive_pr = pr_df.filter(col("pr") > 0)
    basic_stats = positive_pr.groupBy(*keys).agg(
        count("*").alias("n_values"),
        avg("pr").alias("mean_pr"),
        stddev_samp("pr").alias("std_pr"),
        F.min("pr").alias("min_pr"),
        F.max("pr").alias("max_pr"),
    )
    percentiles = {"p25": 0.25, "p75": 0.75, "p90": 0.9, "p95": 0.95}
    quantiles = exact_quantiles(
        positive_pr,
        keys,
        "pr",
        {"median_pr": 0.5, **percentiles},
        spread="period_start",
    )
    summary = basic_stats.join(quantiles, keys)
    return summary.select(
        *keys,
        "n_values",
        "mean_pr",
        "median_pr",
        "std_pr",
        "min_pr",
        "max_pr",
        *percentiles,
    )


def mean_positive_pr(resolution: str) -> Column:
    """Return an aggregate expression for the mean of the positive ``plant_pr`` values at ``resolution``."""
    return avg(when((col("resolution") == resolution) & (col("pr") > 0), col("pr")))


def compute_pr_distribution(pr_df: DataFrame, bins: int = 50) -> DataFrame:
    """Compute each plant's histogram of daily ``plant_pr``, with its mean and quartiles. Empty bins are omitted."""
    quartiles = {"p25": 0.25, "median_pr": 0.5, "p75": 0.75}
    daily_pr = with_group_aggregates(
        pr_df.filter(col("resolution") == "day"),
        ["plant_id"],
        low=F.min("pr"),
        high=F.max("pr"),
        mean_pr=avg("pr"),
        quartiles=percentile("pr", list(quartiles.values())),
    )
    min_pr = col("low")
    pr_range = col("high") - col("low")
    pr = col("pr")

    def bin_edge(index: Column) -> Column:
        return min_pr + index * pr_range / bins

    # Floating-point division can put a boundary value in an adjacent bin, so correct the index using the reported edges.
    bin_idx = floor(try_divide(pr - min_pr, pr_range) * bins)
    bin_idx = (
        when(pr < bin_edge(bin_idx), bin_idx - 1)
        .when(pr >= bin_edge(bin_idx + 1), bin_idx + 1)
        .otherwise(bin_idx)
    )
    bin_no = least(fill_null(bin_idx, 0) + 1, lit(bins)).cast("int")
    bin_counts = daily_pr.groupBy(
        "plant_id", bin_no.alias("bin_no"), "low", "high", "mean_pr", "quartiles"
    ).count()
    return bin_counts.select(
        "plant_id",
        "bin_no",
        bin_edge(col("bin_no") - 1).alias("bin_low"),
        bin_edge(col("bin_no")).alias("bin_high"),
        col("count").alias("n_days"),
        "mean_pr",
        *array_to_columns(col("quartiles"), quartiles),
    )


def inverter_pr(
    inverter_data: DataFrame, inverters: DataFrame, irradiance: DataFrame
) -> DataFrame:
    """Compute per-sample PR for inverters with a known capacity. PR is 0 unless the reference power is positive."""
    capacities = inverters.select("inverter_id", "capacity_kw").dropna()
    df = lookup_join(
        with_irradiance(inverter_data, irradiance), capacities, ["inverter_id"], "inner"
    )
    pr = ratio_or_zero("ac_power_kw", reference_kw())
    return df.select(
        *INVERTER, "ts", reference_kw().alias("reference_kw"), pr.alias("pr")
    )


def compute_daylight_inverter_pr(
    inverter_data: DataFrame,
    inverters: DataFrame,
    signals: DataFrame,
    min_irradiance: float = DAYLIGHT_W_M2,
    *,
    inclusive: bool = False,
) -> DataFrame:
    """Return daylight inverter rows with non-null power and positive capacity, adding the plant's signals and ``pr``."""
    capacities = inverters.select("inverter_id", "capacity_kw").filter(
        col("capacity_kw") > 0
    )
    df = filter_daylight(
        inverter_data.filter(col("ac_power_kw").isNotNull()),
        signals,
        min_irradiance,
        inclusive=inclusive,
    )
    return lookup_join(df, capacities, ["inverter_id"], "inner").withColumn(
        "pr", try_divide("ac_power_kw", reference_kw())
    )


def multi_azimuth_pr(
    inverter_data: DataFrame,
    inverters: DataFrame,
    readings: DataFrame,
    pyranometers: DataFrame,
    string_map: DataFrame,
    resolution: str = "month",
    *,
    daylight_only: bool = False,
) -> DataFrame:
    """Compute each inverter's mean PR from its strings' plane-of-array irradiance. Inverters must have mapped strings."""
    exposure = plane_exposure(string_map, pyranometers, ["inverter_id"])
    inverter_lookup = exposure.join(
        inverters.select("inverter_id", "capacity_kw"), "inverter_id", "left"
    )
    df = lookup_by_day(
        inverter_data, inverter_lookup, INVERTER, "inner", measures=["ac_power_kw"]
    )
    df = join_on_timestamp(df, plane_irradiance(readings, pyranometers), "left")
    df = df.withColumn("irradiance", exposed_irradiance())
    return _mean_pr(df, INVERTER, col("ac_power_kw"), resolution, daylight_only)


def equipment_pr(
    inverter_data: DataFrame,
    string_data: DataFrame,
    inverters: DataFrame,
    string_map: DataFrame,
    readings: DataFrame,
    pyranometers: DataFrame,
    resolutions: Sequence[str] = ("day", "month"),
) -> DataFrame:
    """Compute mean PR as in ``multi_azimuth_pr`` for each ``transformer`` and ``string`` in the plant's string map.

    A transformer's power and capacity are summed over its inverters, even if only some report at a given timestamp.
    """
    transformer_map = inverters.select(
        "inverter_id", "transformer", "capacity_kw"
    ).dropna(subset="transformer")
    inverter_samples = lookup_by_day(
        sliced(inverter_data),
        transformer_map,
        ["inverter_id"],
        "inner",
        measures=["ac_power_kw"],
    )
    inverter_capacities = (
        inverter_data.select(*INVERTER).distinct().join(transformer_map, "inverter_id")
    )
    inputs_by_level = {
        "transformer": (
            inverter_samples.groupBy(*PLANT_TS_KEYS, SLICE, "transformer").agg(
                F.sum("ac_power_kw").alias("power_kw")
            ),
            inverter_capacities.groupBy("plant_id", "transformer").agg(
                F.sum("capacity_kw").alias("capacity_kw")
            ),
        ),
        "string": (
            string_data.withColumn("power_kw", _string_power_kw()),
            string_map.select(*STRING_KEYS, "capacity_kw"),
        ),
    }
    poa_irradiance = materialize_by_day(
        plane_irradiance(readings, pyranometers), "planes"
    )

    def aggregate_daily(
        level: str, samples: DataFrame, capacities: DataFrame
    ) -> DataFrame:
        keys = ["plant_id", UNIT_COLUMNS[level]]
        unit_lookup = plane_exposure(string_map, pyranometers, keys[1:]).join(
            capacities, keys
        )
        df = join_on_timestamp(
            lookup_by_day(samples, unit_lookup, keys, "inner", measures=["power_kw"]),
            poa_irradiance,
            "left",
        )
        pr = ratio_or_zero("power_kw", reference_kw())
        df = df.withColumn("irradiance", exposed_irradiance()).withColumn("pr", pr)
        unit_cols = [
            lit(level).alias("unit_level"),
            col(keys[1]).cast("string").alias("unit_name"),
        ]
        return df.groupBy("plant_id", *unit_cols, truncate_to_day().alias("day")).agg(
            count("pr").alias("n_samples"), F.sum("pr").alias("pr")
        )

    daily_sums = reduce(
        DataFrame.union,
        [aggregate_daily(level, *inputs) for level, inputs in inputs_by_level.items()],
    )
    return (
        daily_sums.select("*", explode_periods(resolutions, "day"))
        .groupBy(
            "plant_id",
            "unit_level",
            "unit_name",
            "resolution",
            truncate_to_day("period_start").alias("period_start"),
        )
        .agg(
            F.sum("n_samples").alias("n_samples"),
            try_divide(F.sum("pr"), F.sum("n_samples")).alias("pr"),
        )
    )


def string_pr(
    string_data: DataFrame,
    string_map: DataFrame,
    irradiance: DataFrame,
    resolution: str = "month",
    *,
    daylight_only: bool = False,
    power_column: str | None = None,
) -> DataFrame:
    """Compute mean PR per string with a known capacity. Power is ``power_column`` (kW) if given, else current * voltage."""
    capacities = string_map.select("string_id", "capacity_kw").dropna()
    measures = [power_column] if power_column else ["dc_current_a", "dc_voltage_v"]
    df = with_irradiance(
        lookup_by_day(
            string_data, capacities, ["string_id"], "inner", measures=measures
        ),
        irradiance,
    )
    power = col(power_column) if power_column else _string_power_kw()
    return _mean_pr(df, STRING_KEYS, power, resolution, daylight_only)


def compute_string_normalized_pr(
    inverter_data: DataFrame,
    inverters: DataFrame,
    irradiance: DataFrame,
    resolution: str = "month",
) -> DataFrame:
    """Compute mean daylight power, normalized by irradiance (W/m^2) and string count, per inverter and per plant.

    This compares units of different sizes without relying on nameplate capacity, so it is not a dimensionless PR.
    """
    inverter_samples = filter_daylight(inverter_data, irradiance)
    plant_samples = inverter_samples.groupBy(*PLANT_TS_KEYS, "irradiance").agg(
        total("ac_power_kw").alias("ac_power_kw")
    )

    def aggregate_level(level: str, df: DataFrame, key: str) -> DataFrame:
        string_counts = (
            inverters.groupBy(key)
            .agg(F.sum("string_count").alias("strings"))
            .filter(col("strings") > 0)
        )
        ratio = try_divide("ac_power_kw", col("irradiance") * col("strings"))
        return (
            lookup_join(df, string_counts, [key], "inner")
            .groupBy(
                "plant_id",
                lit(level).alias("unit_level"),
                col(key).alias("unit_id"),
                _period(resolution),
            )
            .agg(count(ratio).alias("n_samples"), avg(ratio).alias("ratio"))
        )

    return aggregate_level("inverter", inverter_samples, "inverter_id").unionByName(
        aggregate_level("plant", plant_samples, "plant_id")
    )


def compute_performance_metrics(
    inverter_data: DataFrame,
    inverters: DataFrame,
    irradiance: DataFrame,
    resolutions: Sequence[str] = ("sample", "month"),
) -> DataFrame:
    """Compute each plant's total inverter power, PR (clipped to a plausible range), specific yield and capacity factor.

    Over a period, power and specific yield are summed, while PR and capacity factor are averaged.
    """
    capacities = inverters.groupBy("plant_id").agg(
        F.sum("capacity_kw").alias("installed")
    )
    plant_power = inverter_data.groupBy(*PLANT_TS_KEYS).agg(
        total("ac_power_kw").alias("total_power")
    )
    df = lookup_join(
        with_irradiance(plant_power, irradiance),
        capacities.filter(col("installed") > 0),
        ["plant_id"],
        "inner",
    )
    raw_pr = divide_or_inf(
        "total_power", col("installed") * col("irradiance") / STC_IRRADIANCE
    )
    specific_yield = try_divide("total_power", "installed")
    samples = df.withColumns(
        {
            "pr": clip(raw_pr, 0.0, MAX_PLAUSIBLE_PR),
            "specific_yield": specific_yield,
            "capacity_factor": clip(specific_yield, 0.0, 1.0),
        }
    )
    aggregates = {
        "total_power": F.sum("total_power"),
        "pr": avg("pr"),
        "specific_yield": F.sum("specific_yield"),
        "capacity_factor": avg("capacity_factor"),
    }
    return _aggregate_by_resolution(samples, resolutions, aggregates)


def compare_to_targets(samples: DataFrame, plants: DataFrame) -> DataFrame:
    """Compare each plant's mean ``compute_daylight_inverter_pr`` with its benchmark and target, weighting inverters equally."""
    inverter_means = samples.groupBy(*INVERTER).agg(avg("pr").alias("pr"))
    plant_means = inverter_means.groupBy("plant_id").agg(
        count("*").alias("n_inverters"), avg("pr").alias("current_pr")
    )
    benchmark_diff = col("current_pr") - col("benchmark_pr")
    return plant_means.join(plants, "plant_id", "left").select(
        *plant_means.columns,
        benchmark_diff.alias("benchmark_diff"),
        percent(benchmark_diff, "benchmark_pr").alias("benchmark_diff_pct"),
        (col("expected_pr") - col("current_pr")).alias("target_gap"),
        percent("current_pr", "expected_pr").alias("achievement_pct"),
    )


def compute_fleet_pr_percentiles(samples: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Compute approximate daily fleet-wide percentiles of ``compute_daylight_inverter_pr`` using a bounded-size sketch.

    Count and mean are exact. The relative rank error of each percentile is at most ``1 / accuracy``.
    """
    percentiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95}
    return samples.groupBy(truncate_to_day().alias("report_day")).agg(
        count("*").alias("n_values"),
        avg("pr").alias("mean_pr"),
        *array_to_columns(
            percentile_approx("pr", list(percentiles.values()), accuracy), percentiles
        ),
    )


def _string_power_kw() -> Column:
    power = col("dc_current_a") * col("dc_voltage_v") / 1000
    return when(power < 0, 0.0).otherwise(power)


def _aggregate_by_resolution(
    samples: DataFrame, resolutions: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    """Aggregate per-plant samples to each resolution. The ``sample`` resolution is passed through unaggregated."""
    dfs = []
    if "sample" in resolutions:
        dfs.append(samples.select("plant_id", explode_periods(["sample"]), *aggregates))
    if rollup_resolutions := [
        resolution for resolution in resolutions if resolution != "sample"
    ]:
        grouped = samples.select("*", explode_periods(rollup_resolutions)).groupBy(
            "plant_id", "resolution", "period_start"
        )
        dfs.append(
            grouped.agg(
                *[aggregate.alias(name) for name, aggregate in aggregates.items()]
            )
        )
    return reduce(DataFrame.unionByName, dfs)


def _period(resolution: str) -> Column:
    """Return the grouping column for a single-resolution table: ``ts``, ``report_day`` or ``month_start``."""
    if resolution == "sample":
        return col("ts")
    if resolution not in ("day", "month"):
        raise ValueError("PR is reported by 'sample', 'day' or 'month'.")
    return truncate_to_day(period_label(resolution)).alias(
        "report_day" if resolution == "day" else "month_start"
    )


def _mean_pr(
    df: DataFrame,
    series_keys: Sequence[str],
    power: Column,
    resolution: str,
    daylight_only: bool,
) -> DataFrame:
    """Compute the unweighted mean of per-sample PR. Nighttime samples count as zero unless ``daylight_only`` is set."""
    if daylight_only:
        df = df.filter(col("irradiance") > DAYLIGHT_W_M2)
    pr_df = df.withColumn("pr", ratio_or_zero(power, reference_kw()))
    return pr_df.groupBy(*series_keys, _period(resolution)).agg(
        count("pr").alias("n_samples"), avg("pr").alias("pr")
    )
