"""Fit characteristic curves: power vs. irradiance, efficiency vs. temperature, and soiling vs. time."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    inline,
    inline_outer,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from heliofleet.functions.clock import SECONDS_PER_DAY, distance
from heliofleet.functions.numeric import count_distinct_up_to_three, has_variation
from heliofleet.operators.performance import STC_TEMPERATURE
from heliofleet.operators.signals import align_signals, filter_daylight, filter_datasets
from heliofleet.schemas import CHANNEL_KEYS, INVERTER, STRING_KEYS
from heliofleet.toolkit.days import lookup_by_day
from heliofleet.toolkit.exponential import fit_exponential
from heliofleet.toolkit.joins import lookup_join
from heliofleet.toolkit.least_squares import invert_symmetric
from heliofleet.workspace import materialize

MIN_POWER_POINTS = 10


@dataclass(frozen=True)
class CurveFit:
    """Least-squares curve fits. ``parameters`` has one row per series, including ``n_points``, ``rmse`` and ``r2``."""

    parameters: DataFrame
    points: DataFrame
    series: Sequence[str]
    curve: Column
    gradient: Mapping[str, Column]

    def fitted(self) -> DataFrame:
        """Return each point (``ts, x, y``) with the ``fitted`` value from its series' curve."""
        return self._joined().select(
            *self.series, "ts", "x", "y", self.curve.alias("fitted")
        )

    def covariance(self) -> DataFrame:
        """Return the ``covariance`` of each ``parameter, other`` pair: residual variance × (JᵀJ)⁻¹.

        The covariance is null when the parameters are not identifiable, e.g. for a nearly linear exponential.
        """
        names = list(self.gradient)
        partials = list(self.gradient.values())
        residual = col("y") - self.curve
        sums = (
            self._joined()
            .groupBy(*self.series)
            .agg(
                array(
                    *[F.sum(left * right) for left in partials for right in partials]
                ).alias("normal"),
                try_divide(F.sum(residual * residual), count("*") - len(names)).alias(
                    "variance"
                ),
            )
        )
        entries = [
            struct(
                lit(parameter).alias("parameter"),
                lit(other).alias("other"),
                (col("inverse")[index] * col("variance")).alias("covariance"),
            )
            for index, (parameter, other) in enumerate(product(names, names))
        ]
        inverted = sums.withColumn("inverse", invert_symmetric(col("normal")))
        return inverted.select(*self.series, inline(array(*entries)))

    def _joined(self) -> DataFrame:
        return lookup_join(
            self.points,
            self.parameters.select(*self.series, *self.gradient),
            self.series,
            "inner",
        )


def fit_power_curve_linear(inverter_data: DataFrame, irradiance: DataFrame) -> CurveFit:
    """Fit power = c0 + c1 × irradiance for every inverter."""
    points = _get_power_points(inverter_data, irradiance)
    parameters = (
        _fit_polynomials(points)
        .filter(col("curve_type") == "linear")
        .drop("curve_type", "c2")
    )
    x = col("x")
    return CurveFit(
        parameters,
        points,
        INVERTER,
        col("c0") + col("c1") * x,
        {"c0": lit(1.0), "c1": x},
    )


def fit_power_curve_quadratic(
    inverter_data: DataFrame, irradiance: DataFrame
) -> CurveFit:
    """Fit power = c0 + c1 × irradiance + c2 × irradiance² for every inverter."""
    points = _get_power_points(inverter_data, irradiance)
    parameters = (
        _fit_polynomials(points)
        .filter(col("curve_type") == "quadratic")
        .drop("curve_type")
    )
    x = col("x")
    curve = col("c0") + col("c1") * x + col("c2") * x * x
    return CurveFit(
        parameters, points, INVERTER, curve, {"c0": lit(1.0), "c1": x, "c2": x * x}
    )


def fit_power_curve_polynomials(
    inverter_data: DataFrame, irradiance: DataFrame
) -> DataFrame:
    """Fit both the linear and quadratic power curves in a single pass and return their parameters."""
    return _fit_polynomials(_get_power_points(inverter_data, irradiance))


def fit_power_curve_exponential(
    inverter_data: DataFrame, irradiance: DataFrame, max_rate: float = 0.01
) -> CurveFit:
    """Fit power = a × exp(b × irradiance) + c for every inverter, with abs(b) at most ``max_rate``."""
    points = materialize(_get_power_points(inverter_data, irradiance), "points")
    parameters = fit_exponential(points, INVERTER, max_rate).filter(
        col("n_points") >= MIN_POWER_POINTS
    )
    parameters = parameters.withColumnsRenamed(
        {"amplitude": "a", "rate": "b", "offset": "c"}
    ).drop("x_span")
    growth = exp(col("b") * col("x"))
    curve = col("a") * growth + col("c")
    gradient = {"a": growth, "b": col("a") * col("x") * growth, "c": lit(1.0)}
    return CurveFit(
        _add_fit_metrics(points, parameters, INVERTER, curve),
        points,
        INVERTER,
        curve,
        gradient,
    )


def temperature_coefficient(
    string_data: DataFrame, string_map: DataFrame, readings: DataFrame
) -> CurveFit:
    """Fit efficiency = eta_ref × (1 + gamma × (T − 25 °C)) for every string. ``gamma`` is a fraction per °C."""
    capacities = string_map.select("string_id", "capacity_kw").filter(
        col("capacity_kw") > 0
    )
    joined = lookup_by_day(
        string_data,
        capacities,
        ["string_id"],
        "inner",
        measures=["dc_current_a", "dc_voltage_v"],
    )
    efficiency = try_divide(
        col("dc_current_a") * col("dc_voltage_v"),
        col("irradiance") * col("capacity_kw"),
    )
    points = (
        filter_daylight(joined, align_signals(readings, "irradiance", "temperature"))
        .select(
            *STRING_KEYS,
            "ts",
            (col("temperature") - STC_TEMPERATURE).alias("x"),
            efficiency.alias("y"),
        )
        .filter(col("y") > 0)
    )
    parameters = _lines(points, STRING_KEYS).select(
        *STRING_KEYS,
        "n_points",
        col("c0").alias("eta_ref"),
        try_divide("c1", "c0").alias("gamma"),
        "rmse",
        "r2",
    )
    eta_ref = col("eta_ref")
    temp_factor = 1 + col("gamma") * col("x")
    gradient = {"eta_ref": temp_factor, "gamma": eta_ref * col("x")}
    return CurveFit(parameters, points, STRING_KEYS, eta_ref * temp_factor, gradient)


def fit_soiling_linear(readings: DataFrame) -> CurveFit:
    """Fit soiling ratio = s0 − k × days for every dust sensor; ``k`` is positive when soiling accumulates."""
    points = _get_soiling_points(readings)
    parameters = _lines(points, CHANNEL_KEYS).select(
        *CHANNEL_KEYS,
        "n_points",
        col("x_span").alias("span_days"),
        col("c0").alias("s0"),
        (-col("c1")).alias("k"),
        "rmse",
        "r2",
    )
    days = col("x")
    return CurveFit(
        parameters,
        points,
        CHANNEL_KEYS,
        col("s0") - col("k") * days,
        {"s0": lit(1.0), "k": -days},
    )


def fit_soiling_exponential(readings: DataFrame, max_rate: float = 10.0) -> CurveFit:
    """Fit soiling ratio = s_min + (s0 − s_min) × exp(−k × days), with ``k`` positive and at most ``max_rate``."""
    points = materialize(_get_soiling_points(readings), "points")
    parameters = fit_exponential(
        points, CHANNEL_KEYS, max_rate, decay_from="first_x"
    ).filter(col("n_points") >= 4)
    parameters = parameters.select(
        *CHANNEL_KEYS,
        "n_points",
        col("x_span").alias("span_days"),
        (col("offset") + col("amplitude")).alias("s0"),
        (-col("rate")).alias("k"),
        col("offset").alias("s_min"),
    )
    decay = exp(-col("k") * col("x"))
    amplitude = col("s0") - col("s_min")
    curve = col("s_min") + amplitude * decay
    gradient = {"s0": decay, "k": -amplitude * col("x") * decay, "s_min": 1 - decay}
    return CurveFit(
        _add_fit_metrics(points, parameters, CHANNEL_KEYS, curve),
        points,
        CHANNEL_KEYS,
        curve,
        gradient,
    )


def _get_power_points(inverter_data: DataFrame, irradiance: DataFrame) -> DataFrame:
    producing = filter_daylight(
        inverter_data.filter(col("ac_power_kw") > 0), irradiance, 0.0
    )
    return producing.select(
        *INVERTER, "ts", col("irradiance").alias("x"), col("ac_power_kw").alias("y")
    )


def _get_soiling_points(readings: DataFrame) -> DataFrame:
    """Return soiling ratios in (0, 1] as ``y`` and days since the sensor's first reading, valid or not, as ``x``."""
    soiling = filter_datasets(readings, "soiling")
    is_valid = (col("reading") > 0) & (col("reading") <= 1)
    origins = soiling.groupBy(*CHANNEL_KEYS).agg(
        F.min("ts").alias("origin"),
        F.min(when(is_valid, col("ts"))).alias("first_point"),
    )
    days = {
        name: distance("origin", ts) / SECONDS_PER_DAY
        for name, ts in (("x", "ts"), ("first_x", "first_point"))
    }
    points = lookup_join(soiling.filter(is_valid), origins, CHANNEL_KEYS).withColumns(
        days
    )
    return points.select(*CHANNEL_KEYS, "ts", "x", col("reading").alias("y"), "first_x")


def _lines(points: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Fit a least-squares line to each series with at least three points and two distinct x values."""
    fits = points.groupBy(*series_keys).agg(
        count("*").alias("n_points"),
        (F.max("x") - F.min("x")).alias("x_span"),
        *_linear_fit_columns(),
    )
    return fits.filter((col("n_points") >= 3) & (col("x_span") > 0))


def _fit_polynomials(points: DataFrame) -> DataFrame:
    curves = [
        struct(lit(name).alias("curve_type"), lit(min_distinct_x).alias("needs"), *fit)
        for name, min_distinct_x, fit in (
            ("linear", 2, _linear_fit_columns()),
            ("quadratic", 3, _quadratic_fit_columns()),
        )
    ]
    fits = points.groupBy(*INVERTER).agg(
        count("*").alias("n_points"),
        count_distinct_up_to_three("x").alias("levels"),
        array(*curves).alias("curves"),
    )
    return (
        fits.select(*INVERTER, "n_points", "levels", inline_outer("curves"))
        .filter((col("n_points") >= MIN_POWER_POINTS) & (col("levels") >= col("needs")))
        .select(*INVERTER, "curve_type", "n_points", "c0", "c1", "c2", "rmse", "r2")
    )


def _linear_fit_columns() -> list[Column]:
    cov_xy = covar_pop("x", "y")
    slope = try_divide(cov_xy, var_pop("x"))
    return _fit_result_columns(
        avg("y") - slope * avg("x"), slope, lit(None).cast("double"), slope * cov_xy
    )


def _quadratic_fit_columns() -> list[Column]:
    """Build quadratic fit aggregates by extending the linear fit with the component of x² orthogonal to x."""
    x2 = col("x") * col("x")
    var_x = var_pop("x")
    cov_xy = covar_pop("x", "y")
    cov_x_x2 = covar_pop("x", x2)
    slope = try_divide(cov_xy, var_x)
    x2_slope = try_divide(cov_x_x2, var_x)
    partial_cov = covar_pop(x2, "y") - x2_slope * cov_xy
    c2 = try_divide(partial_cov, var_pop(x2) - x2_slope * cov_x_x2)
    c1 = slope - c2 * x2_slope
    return _fit_result_columns(
        avg("y") - c1 * avg("x") - c2 * avg(x2),
        c1,
        c2,
        slope * cov_xy + c2 * partial_cov,
    )


def _fit_result_columns(
    c0: Column, c1: Column, c2: Column, explained_variance: Column
) -> list[Column]:
    mse = greatest(var_pop("y") - explained_variance, lit(0.0))
    return [c0.alias("c0"), c1.alias("c1"), c2.alias("c2"), *_fit_metric_columns(mse)]


def _fit_metric_columns(mse: Column) -> list[Column]:
    return [
        sqrt(mse).alias("rmse"),
        when(has_variation("y"), 1 - try_divide(mse, var_pop("y"))).alias("r2"),
    ]


def _add_fit_metrics(
    points: DataFrame, parameters: DataFrame, series_keys: Sequence[str], curve: Column
) -> DataFrame:
    """Add ``rmse`` and ``r2``, evaluated on the points using the exact reported parameters.

    The parameters are materialized first because recomputing the fit could change their least significant digits.
    """
    residual = col("y") - curve
    joined = lookup_join(
        points, materialize(parameters, "curves"), series_keys, "inner"
    )
    return joined.groupBy(*parameters.columns).agg(
        *_fit_metric_columns(avg(residual * residual))
    )
