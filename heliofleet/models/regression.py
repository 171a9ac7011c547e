"""Linear regression models that predict expected device output from weather data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    log10,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from heliofleet.functions.numeric import (
    finite_or_null,
    array_to_columns,
    percent,
    divide_or_inf,
    has_variation,
)
from heliofleet.operators.performance import (
    STC_TEMPERATURE,
    compute_daylight_inverter_pr,
)
from heliofleet.operators.signals import (
    WEATHER_DATASETS,
    align_signals,
    filter_daylight,
)
from heliofleet.schemas import INVERTER, STRING_KEYS
from heliofleet.toolkit.days import join_on_timestamp, lookup_by_day, materialize_by_day
from heliofleet.toolkit.joins import lookup_join
from heliofleet.toolkit.least_squares import fit_least_squares, predict_linear
from heliofleet.toolkit.series import with_sample_flag
from heliofleet.workspace import materialize

MIN_SAMPLES = 30

POWER_TERMS = (
    "irradiance",
    "log_irradiance",
    "irradiance_x_heating",
    "irradiance_x_wind",
    "irradiance_squared",
)
VOLTAGE_TERMS = ("heating", "log_irradiance", "irradiance")
CURRENT_TERMS = ("irradiance", "irradiance_x_heating")
PR_TERMS = (
    "heating",
    "wind_speed",
    "irradiance",
    "irradiance_x_heating",
    "ambient_temperature",
)


def with_derived_terms(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Derive any missing ``terms`` from the weather columns. ``heating`` is module temperature minus 25 °C."""
    irradiance = col("irradiance")
    temp_delta = col("temperature") - STC_TEMPERATURE
    derived = {
        "heating": temp_delta,
        "log_irradiance": log10(irradiance),
        "irradiance_squared": irradiance * irradiance,
        "irradiance_x_heating": irradiance * temp_delta,
        "irradiance_x_wind": irradiance * col("wind_speed"),
    }
    return df.withColumns(
        {term: derived[term] for term in terms if term not in df.columns}
    )


class TrainingSamples(NamedTuple):
    """Training data. ``rows`` has the series keys, ``ts``, the ``measured`` target and the inputs for ``terms``."""

    rows: DataFrame
    series: Sequence[str]
    terms: Sequence[str]


def build_power_samples(
    inverter_data: DataFrame, readings: DataFrame, min_irradiance: float = 200.0
) -> TrainingSamples:
    """Build inverter AC power samples at or above ``min_irradiance``, with irradiance, module temperature and wind."""
    weather = align_signals(readings, "irradiance", "temperature", "wind_speed")
    daylight = filter_daylight(inverter_data, weather, min_irradiance, inclusive=True)
    return _build_samples(daylight, INVERTER, "ac_power_kw", POWER_TERMS)


def build_voltage_samples(
    inverter_data: DataFrame, readings: DataFrame
) -> TrainingSamples:
    """Build inverter DC voltage samples at any positive irradiance, with irradiance and module temperature."""
    daylight = filter_daylight(
        inverter_data, align_signals(readings, "irradiance", "temperature"), 0.0
    )
    return _build_samples(daylight, INVERTER, "dc_voltage_v", VOLTAGE_TERMS)


def build_current_samples(
    string_data: DataFrame, readings: DataFrame
) -> TrainingSamples:
    """Build string current samples, including nighttime, with irradiance and module temperature."""
    joined = join_on_timestamp(
        string_data, align_signals(readings, "irradiance", "temperature")
    )
    return _build_samples(joined, STRING_KEYS, "dc_current_a", CURRENT_TERMS)


def build_pr_samples(
    inverter_data: DataFrame,
    inverters: DataFrame,
    readings: DataFrame,
    min_irradiance: float = 400.0,
) -> TrainingSamples:
    """Build inverter performance ratio samples at or above ``min_irradiance``, with all weather signals."""
    weather = align_signals(readings, *WEATHER_DATASETS)
    inverter_pr = compute_daylight_inverter_pr(
        inverter_data, inverters, weather, min_irradiance, inclusive=True
    )
    return _build_samples(inverter_pr, INVERTER, "pr", PR_TERMS)


def _build_samples(
    df: DataFrame, series_keys: Sequence[str], target: str, terms: Sequence[str]
) -> TrainingSamples:
    weather_cols = [name for name in WEATHER_DATASETS if name in df.columns]
    samples = df.filter(col(target).isNotNull()).select(
        *series_keys, "ts", col(target).alias("measured"), *weather_cols
    )
    return TrainingSamples(samples, series_keys, terms)


class RegressionResult(NamedTuple):
    """Fitted ``models`` (one row per series) and their ``predictions`` (one row per sample)."""

    models: DataFrame
    predictions: DataFrame


def train_and_score(
    samples: TrainingSamples,
    *,
    test_fraction: float = 0.33,
    seed: int = 42,
    min_samples: int = MIN_SAMPLES,
    standardize: bool = False,
) -> RegressionResult:
    """Fit each series on a training split, evaluate it on the held-out split, and predict all samples.

    With ``standardize``, coefficients are reported per standard deviation of their term. Predictions are unaffected.
    """
    df, series_keys, terms = samples
    leading_key = series_keys[0]
    materialized = materialize_by_day(df, "samples", leading_key)
    features = with_derived_terms(
        with_sample_flag(materialized, series_keys, "held_out", test_fraction, seed),
        terms,
    )
    prediction = predict_linear(terms)
    error = col("measured") - prediction
    mse = avg(error * error)
    fits = materialize(
        fit_least_squares(
            features.filter("NOT held_out"), series_keys, "measured", terms
        ),
        "fits",
    )
    scores = (
        lookup_by_day(
            features.filter("held_out"), fits, series_keys, "inner", leading_key
        )
        .groupBy(*series_keys)
        .agg(
            F.count("*").alias("n_test"),
            mse.alias("test_mse"),
            sqrt(mse).alias("test_rmse"),
            when(
                has_variation("measured"), 1 - try_divide(mse, var_pop("measured"))
            ).alias("test_r2"),
        )
    )
    has_min_samples = col("n_train") + col("n_test") >= min_samples
    models = materialize(
        fits.join(scores, list(series_keys)).filter(has_min_samples), "models"
    )
    predictions = lookup_by_day(
        features, models, series_keys, "inner", leading_key
    ).select(
        *series_keys,
        "ts",
        "measured",
        "held_out",
        prediction.alias("predicted"),
        "test_rmse",
        "test_r2",
    )
    return RegressionResult(
        _expand_coefficients(models, terms, standardize), predictions
    )


def build_high_irradiance_samples(
    inverter_data: DataFrame,
    inverters: DataFrame,
    readings: DataFrame,
    min_irradiance: float = 400.0,
) -> DataFrame:
    """Return each inverter's PR and power joined with weather data, where irradiance exceeds ``min_irradiance``."""
    inverter_pr = compute_daylight_inverter_pr(
        inverter_data,
        inverters,
        align_signals(readings, *WEATHER_DATASETS),
        min_irradiance,
    )
    return inverter_pr.select(
        *INVERTER, "ts", "pr", "ac_power_kw", "dc_power_kw", *WEATHER_DATASETS
    )


def filter_healthy_samples(
    samples: DataFrame,
    month: int,
    min_pr: float = 0.7,
    max_pr: float = 0.93,
    max_power_kw: float | None = 670.0,
) -> DataFrame:
    """Keep samples from one calendar month that show healthy operation: PR within range and power below clipping."""
    is_healthy = (F.month("ts") == month) & (col("pr") > min_pr) & (col("pr") < max_pr)
    if max_power_kw is not None:
        is_healthy &= (col("ac_power_kw") < max_power_kw) & (
            col("dc_power_kw") < max_power_kw
        )
    return samples.filter(is_healthy)


def compute_prediction_deviations(
    predictions: DataFrame,
    series_keys: Sequence[str],
    thresholds_pct: Sequence[int] = (7, 15),
) -> DataFrame:
    """Summarize the absolute error relative to ``measured`` per series, and how often it exceeds each threshold.

    A measured value of 0 exceeds every threshold but is excluded from the mean, standard deviation and maximum.
    """
    deviation = divide_or_inf(F.abs(col("measured") - col("predicted")), "measured")
    exceedances = {
        pct: count_if((col("measured") == 0) | (deviation > pct / 100))
        for pct in thresholds_pct
    }
    return predictions.groupBy(*series_keys).agg(
        F.count("*").alias("n_samples"),
        *[count.alias(f"n_over_{pct}") for pct, count in exceedances.items()],
        *[
            percent(count, F.count("*")).alias(f"pct_over_{pct}")
            for pct, count in exceedances.items()
        ],
        avg(finite_or_null(deviation)).alias("mean_deviation"),
        stddev_samp(finite_or_null(deviation)).alias("std_deviation"),
        F.max(finite_or_null(deviation)).alias("max_deviation"),
    )


class PerformanceEstimate(NamedTuple):
    """The output of each stage of ``estimate_performance``."""

    training: DataFrame
    models: DataFrame
    predictions: DataFrame
    deviations: DataFrame


def estimate_performance(
    inverter_data: DataFrame,
    inverters: DataFrame,
    readings: DataFrame,
    month: int,
    *,
    min_irradiance: float = 400.0,
    min_samples: int = MIN_SAMPLES,
) -> PerformanceEstimate:
    """Fit each inverter's PR on one month of healthy samples, then evaluate it on all high-irradiance samples."""
    samples = materialize(
        build_high_irradiance_samples(
            inverter_data, inverters, readings, min_irradiance
        ),
        "samples",
    )
    training = filter_healthy_samples(samples, month)
    fits = fit_least_squares(
        with_derived_terms(training, PR_TERMS), INVERTER, "pr", PR_TERMS
    )
    fits = materialize(fits.filter(col("n_train") >= min_samples), "fits")
    predictions = lookup_join(
        with_derived_terms(samples, PR_TERMS), fits, INVERTER, "inner"
    ).select(
        *INVERTER,
        "n_train",
        "ts",
        col("pr").alias("measured"),
        predict_linear(PR_TERMS).alias("predicted"),
    )
    deviations = compute_prediction_deviations(predictions, [*INVERTER, "n_train"])
    return PerformanceEstimate(
        training,
        _expand_coefficients(fits, PR_TERMS),
        predictions.drop("n_train"),
        deviations,
    )


def _expand_coefficients(
    fits: DataFrame, terms: Sequence[str], standardize: bool = False
) -> DataFrame:
    names = ["intercept", *[f"per_{term}" for term in terms]]
    coefficients = col("standardized" if standardize else "coefficients")
    return fits.select("*", *array_to_columns(coefficients, names)).drop(
        "coefficients", "standardized"
    )
