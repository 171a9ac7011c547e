"""Regression, curve fitting and clustering queries for each device in the fleet."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.models import clustering, curves, regression
from heliofleet.sources.fleet import Fleet

TRAINING_MONTH = 12


def power_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each inverter's power from irradiance, module temperature and wind, scored on held-out samples."""
    fleet = Fleet.from_folder(spark, folder)
    return regression.train_and_score(
        regression.build_power_samples(fleet.inverter_data, fleet.readings)
    ).predictions


def power_model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intercept, coefficients and held-out scores of each inverter's power model."""
    fleet = Fleet.from_folder(spark, folder)
    return regression.train_and_score(
        regression.build_power_samples(fleet.inverter_data, fleet.readings)
    ).models


def voltage_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each inverter's DC voltage from module temperature and irradiance, scored on held-out samples."""
    fleet = Fleet.from_folder(spark, folder)
    return regression.train_and_score(
        regression.build_voltage_samples(fleet.inverter_data, fleet.readings)
    ).predictions


def current_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each string's current from irradiance and module temperature, scored on held-out samples."""
    fleet = Fleet.from_folder(spark, folder)
    return regression.train_and_score(
        regression.build_current_samples(fleet.string_data, fleet.readings)
    ).predictions


def pr_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each inverter's performance ratio from weather data at high irradiance, scored on held-out samples."""
    fleet = Fleet.from_folder(spark, folder)
    samples = regression.build_pr_samples(
        fleet.inverter_data, fleet.inverters, fleet.readings
    )
    return regression.train_and_score(samples).predictions


def regression_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Select high-irradiance December samples in which the inverter is operating normally."""
    fleet = Fleet.from_folder(spark, folder)
    samples = regression.build_high_irradiance_samples(
        fleet.inverter_data, fleet.inverters, fleet.readings
    )
    return regression.filter_healthy_samples(samples, TRAINING_MONTH)


def performance_estimation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each inverter's performance ratio deviation from its healthy December baseline at high irradiance."""
    fleet = Fleet.from_folder(spark, folder)
    estimate = regression.estimate_performance(
        fleet.inverter_data, fleet.inverters, fleet.readings, TRAINING_MONTH
    )
    return estimate.deviations


def power_curve_polynomial(spark: SparkSession, folder: str) -> DataFrame:
    """Fit linear and quadratic curves of power against irradiance for each inverter."""
    fleet = Fleet.from_folder(spark, folder)
    return curves.fit_power_curve_polynomials(fleet.inverter_data, fleet.irradiance)


def power_curve_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Return samples with positive output and their fitted values from the inverter's quadratic power curve."""
    fleet = Fleet.from_folder(spark, folder)
    return curves.fit_power_curve_quadratic(
        fleet.inverter_data, fleet.irradiance
    ).fitted()


def power_curve_exponential(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an exponential curve of power against irradiance for each inverter."""
    fleet = Fleet.from_folder(spark, folder)
    return curves.fit_power_curve_exponential(
        fleet.inverter_data, fleet.irradiance
    ).parameters


def temperature_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each string's efficiency at 25 °C and its temperature coefficient from field data."""
    fleet = Fleet.from_folder(spark, folder)
    return curves.temperature_coefficient(
        fleet.string_data, fleet.string_map, fleet.readings
    ).parameters


def soiling_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a constant daily soiling rate for each dust sensor."""
    return curves.fit_soiling_linear(
        Fleet.from_folder(spark, folder).readings
    ).parameters


def soiling_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the covariance of the fitted initial level and soiling rate for each dust sensor."""
    return curves.fit_soiling_linear(
        Fleet.from_folder(spark, folder).readings
    ).covariance()


def soiling_exponential(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an exponential soiling curve with a lower asymptote for each dust sensor."""
    return curves.fit_soiling_exponential(
        Fleet.from_folder(spark, folder).readings
    ).parameters


def string_anomaly_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each plant's strings by daylight current profile, flagging those outside dense clusters as anomalies."""
    fleet = Fleet.from_folder(spark, folder)
    return clustering.cluster_string_anomalies(fleet.string_data, fleet.irradiance)


def string_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the string clusters and anomalous strings in each plant."""
    return clustering.summarize_clusters(string_anomaly_clusters(spark, folder))
