"""Tests for fitted models and estimates against single-machine reference implementations and known ground truth."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from heliofleet import Fleet
from heliofleet.models import clustering, curves, regression
from heliofleet.operators.signals import align_signals
from heliofleet.queries import (
    models,
    models_sql,
    performance,
    performance_sql,
    signals,
    signals_sql,
)
from heliofleet.toolkit.exponential import fit_exponential
from heliofleet.toolkit.least_squares import fit_least_squares
from tests.support import at, label_by_density, readings, run_sql, table, values

INVERTER = ["plant_id", "inverter_id"]
STRING_KEYS = ["plant_id", "string_id"]
CHANNEL_KEYS = ["plant_id", "channel"]


def groups(
    statement: str, folder: str, keys: list[str], min_rows: int = 1
) -> dict[tuple, pd.DataFrame]:
    rows = run_sql(statement, folder).to_pandas()
    return {key: group for key, group in rows.groupby(keys) if len(group) >= min_rows}


def solve_least_squares(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve least squares with the intercept in the first column. Constant features get a zero coefficient."""
    means = design[:, 1:].mean(axis=0)
    scale = np.abs(design[:, 1:]).max(axis=0).clip(1e-300)
    slopes = (
        np.linalg.lstsq(
            (design[:, 1:] - means) / scale, target - target.mean(), rcond=1e-13
        )[0]
        / scale
    )
    return np.array([target.mean() - means @ slopes, *slopes])


def assert_scores(
    measured: np.ndarray, predicted: np.ndarray, rmse: float, r2: float
) -> None:
    mse = np.mean((measured - predicted) ** 2)
    assert rmse == approx(mse**0.5, rel=1e-6, abs=1e-7)
    assert (
        np.isnan(r2)
        if np.ptp(measured) == 0
        else r2 == approx(1 - mse / np.var(measured), rel=1e-6, abs=1e-7)
    )


@pytest.mark.parametrize(
    ("query", "statement", "series"),
    [
        (models.power_model, models_sql.POWER_SAMPLES, INVERTER),
        (models.voltage_model, models_sql.VOLTAGE_SAMPLES, INVERTER),
        (models.current_model, models_sql.CURRENT_SAMPLES, STRING_KEYS),
        (models.pr_model, models_sql.PR_SAMPLES, INVERTER),
    ],
    ids=["power", "voltage", "current", "pr"],
)
def test_regression_excludes_held_out_samples_from_training(
    spark, any_fleet, query, statement, series
):
    expected = groups(statement, any_fleet, series, min_rows=30)
    actual = dict(list(query(spark, any_fleet).toArrow().to_pandas().groupby(series)))
    assert expected and actual.keys() == expected.keys()
    for key, samples in expected.items():
        samples = samples.sort_values("ts")
        rows = actual[key].sort_values("ts")
        assert list(rows.ts) == list(samples.ts)
        design = np.stack(samples.terms)
        measured = samples.measured.to_numpy()
        is_test = rows.held_out.to_numpy()
        assert rows.measured.to_numpy() == approx(measured)
        assert is_test.sum() == -(-33 * len(rows) // 100)
        predicted = design @ solve_least_squares(design[~is_test], measured[~is_test])
        assert np.abs(rows.predicted - predicted).max() <= 1e-6 * np.abs(measured).max()
        assert_scores(
            measured[is_test],
            predicted[is_test],
            rows.test_rmse.iloc[0],
            rows.test_r2.iloc[0],
        )


def test_coefficients_reproduce_predictions_across_runs(spark, awkward_fleet):
    coefficients = (
        models.power_model_coefficients(spark, awkward_fleet)
        .toArrow()
        .to_pandas()
        .set_index(INVERTER)
    )
    predictions = (
        models.power_model(spark, awkward_fleet)
        .toArrow()
        .to_pandas()
        .sort_values("ts")
        .groupby(INVERTER)
    )
    samples = groups(models_sql.POWER_SAMPLES, awkward_fleet, INVERTER, min_rows=30)
    assert set(coefficients.index) == samples.keys()
    for key, rows in predictions:
        model = coefficients.loc[key]
        design = np.stack(samples[key].sort_values("ts").terms)
        assert design @ model.filter(regex="^(intercept|per_)") == approx(
            rows.predicted.to_numpy()
        )
        assert (model.n_test, model.test_mse) == approx(
            (rows.held_out.sum(), rows.test_rmse.iloc[0] ** 2)
        )


def test_standardized_coefficients_are_per_standard_deviation(spark):
    rows = [(1, at(step), 5.0 + 2 * step, float(step)) for step in range(40)]
    samples = table(
        spark, "id int, ts timestamp_ntz, measured double, irradiance double", rows
    )
    fitted = regression.train_and_score(
        regression.TrainingSamples(samples, ["id"], ["irradiance"]), standardize=True
    )
    y_train = np.array(values(fitted.predictions.where("NOT held_out"), "measured"))
    expected = (y_train.mean(), y_train.std(), 1)
    assert values(
        fitted.models, "intercept", "per_irradiance", "test_r2", by=["id"]
    ) == [approx(expected)]


def test_performance_estimation_scores_all_samples_against_healthy_month_baseline(
    spark, any_fleet
):
    training = groups(models_sql.REGRESSION_SAMPLE, any_fleet, INVERTER, min_rows=30)
    samples = groups(models_sql.ESTIMATION_SAMPLES, any_fleet, INVERTER)
    actual = (
        models.performance_estimation(spark, any_fleet)
        .toArrow()
        .to_pandas()
        .set_index(INVERTER)
    )
    assert training and set(actual.index) == training.keys()
    for key, baseline in training.items():
        design, pr = np.stack(samples[key].terms), samples[key].measured.to_numpy()
        is_train = samples[key].ts.isin(baseline.ts).to_numpy()
        error = np.abs(
            pr - design @ solve_least_squares(design[is_train], pr[is_train])
        )
        deviation = error[pr != 0] / pr[pr != 0]
        n_over = np.array(
            [
                (deviation > threshold).sum() + (pr == 0).sum()
                for threshold in (0.07, 0.15)
            ]
        )
        stats = [deviation.mean(), deviation.std(ddof=1), deviation.max()]
        assert list(actual.loc[key]) == approx(
            [len(baseline), len(pr), *n_over, *(100 * n_over / len(pr)), *stats]
        )


def test_polynomial_power_curves_match_numpy_least_squares(spark, any_fleet):
    actual = (
        models.power_curve_polynomial(spark, any_fleet)
        .toArrow()
        .to_pandas()
        .set_index([*INVERTER, "curve_type"])
    )
    fitted = (
        models.power_curve_fitted(spark, any_fleet)
        .toArrow()
        .to_pandas()
        .groupby(INVERTER)
    )
    points = groups(models_sql.POWER_POINTS, any_fleet, INVERTER, min_rows=10)
    assert points and len(actual) == 2 * len(points)
    for key, rows in points.items():
        for curve_type, degree in (("linear", 1), ("quadratic", 2)):
            curve = np.polynomial.Polynomial.fit(rows.x, rows.y, degree).convert()
            fit = actual.loc[(*key, curve_type)]
            assert list(fit[["c0", "c1", "c2"]].dropna()) == approx(
                curve.coef, rel=1e-6
            )
            assert_scores(rows.y, curve(rows.x), fit.rmse, fit.r2)
        assert fitted.get_group(key).fitted.to_numpy() == approx(
            curve(fitted.get_group(key).x.to_numpy()), abs=1e-6
        )


def best_exponential_rmse(x: np.ndarray, y: np.ndarray, rates: np.ndarray) -> float:
    basis = np.expm1(
        rates[:, None] * (x - np.where(rates > 0, x.max(), x.min())[:, None])
    )
    basis -= basis.mean(axis=1, keepdims=True)
    amplitudes = basis @ (y - y.mean()) / (basis**2).sum(axis=1)
    return np.sqrt(
        ((y - y.mean() - amplitudes[:, None] * basis) ** 2).mean(axis=1)
    ).min()


def test_exponential_power_curve_is_no_worse_than_grid_search(spark, any_fleet):
    actual = (
        models.power_curve_exponential(spark, any_fleet)
        .toArrow()
        .to_pandas()
        .set_index(INVERTER)
    )
    points = groups(models_sql.POWER_POINTS, any_fleet, INVERTER, min_rows=10)
    assert points and set(actual.index) == points.keys()
    rates = np.geomspace(1e-8, 0.01, 600)
    for key, rows in points.items():
        fit = actual.loc[key]
        x = rows.x.to_numpy()
        y = rows.y.to_numpy()
        assert fit.n_points == len(rows) and abs(fit.b) <= 0.01
        assert_scores(y, fit.a * np.exp(fit.b * x) + fit.c, fit.rmse, fit.r2)
        assert fit.rmse <= 1.00001 * best_exponential_rmse(
            x, y, np.concatenate([rates, -rates])
        )


def test_exponential_soiling_is_no_worse_than_grid_search(spark, any_fleet):
    actual = (
        models.soiling_exponential(spark, any_fleet)
        .toArrow()
        .to_pandas()
        .set_index(CHANNEL_KEYS)
    )
    points = groups(models_sql.SOILING_POINTS, any_fleet, CHANNEL_KEYS, min_rows=4)
    assert points and set(actual.index) == points.keys()
    for key, rows in points.items():
        fit = actual.loc[key]
        x = rows.x.to_numpy()
        y = rows.y.to_numpy()
        assert (fit.n_points, fit.span_days) == approx(
            (len(rows), np.ptp(x))
        ) and 0 < fit.k <= 10
        assert_scores(
            y, fit.s_min + (fit.s0 - fit.s_min) * np.exp(-fit.k * x), fit.rmse, fit.r2
        )
        assert fit.rmse <= 1.00001 * best_exponential_rmse(
            x, y, -np.geomspace(1e-6, 10, 1200)
        )


def test_exponential_fit_recovers_known_parameters_and_handles_degenerate_input(spark):
    x = np.linspace(5, 1200, 40)
    true_curves = {
        "bending": -80 * np.exp(-0.002 * x) + 80,
        "constant": 0 * x + 0.1,
        "growing": 0.5 * np.exp(0.004 * x) + 3,
        "straight": 0.04 * x,
    }
    rows = [(name, *point) for name, y in true_curves.items() for point in zip(x, y)]
    rows += [("two levels", 100.0 * (index % 2), 1.0 * index) for index in range(20)]
    result = fit_exponential(
        table(spark, "name string, x double, y double", rows), ["name"], max_rate=0.01
    )
    fits = {
        name: params
        for name, *params in values(
            result, "name", "amplitude", "rate", "offset", by=["name"]
        )
    }
    assert fits.keys() == true_curves.keys()
    assert fits["bending"] == approx([-80, -0.002, 80], rel=1e-5)
    assert fits["growing"] == approx([0.5, 0.004, 3], rel=1e-5)
    for name, (amplitude, rate, offset) in fits.items():
        assert (
            np.sqrt(
                np.mean(
                    (amplitude * np.exp(rate * x) + offset - true_curves[name]) ** 2
                )
            )
            < 1e-6 * true_curves[name].mean()
        )


def test_soiling_fit_is_finite_after_long_leading_gap(spark):
    leading_gap = [...] * 30_000
    soiling = readings(
        spark, soiling={"probe": [None, *leading_gap, 1.0, 0.8, 0.8, 0.8, 0.8]}
    )
    (fit,) = values(
        curves.fit_soiling_exponential(soiling).parameters,
        "s0",
        "k",
        "s_min",
        "rmse",
        by=["channel"],
    )
    assert np.isfinite(fit).all()


def test_least_squares_handles_constant_and_collinear_features(spark):
    rows = [(1, 3.0 + 2 * x, float(x), 2.0 * x, 0.1) for x in range(50)]
    points = table(
        spark, "id int, y double, x double, twice double, constant double", rows
    ).repartition(7)
    ((intercept, x_coef, collinear_coef, constant_coef),) = values(
        fit_least_squares(points, ["id"], "y", points.columns[2:]),
        "coefficients",
        by=["id"],
    )
    assert (intercept, x_coef + 2 * collinear_coef, constant_coef) == approx((3, 2, 0))


CURVES = {
    "linear": (
        lambda fleet: curves.fit_power_curve_linear(
            fleet.inverter_data, fleet.irradiance
        ),
        lambda x, c0, c1: c0 + c1 * x,
    ),
    "quadratic": (
        lambda fleet: curves.fit_power_curve_quadratic(
            fleet.inverter_data, fleet.irradiance
        ),
        lambda x, c0, c1, c2: c0 + c1 * x + c2 * x**2,
    ),
    "exponential": (
        lambda fleet: curves.fit_power_curve_exponential(
            fleet.inverter_data, fleet.irradiance
        ),
        lambda x, a, b, c: a * np.exp(b * x) + c,
    ),
    "temperature": (
        lambda fleet: curves.temperature_coefficient(
            fleet.string_data, fleet.string_map, fleet.readings
        ),
        lambda x, eta_ref, gamma: eta_ref * (1 + gamma * x),
    ),
    "soiling": (
        lambda fleet: curves.fit_soiling_exponential(fleet.readings),
        lambda x, s0, k, s_min: s_min + (s0 - s_min) * np.exp(-k * x),
    ),
}


@pytest.mark.parametrize("name", CURVES)
def test_covariance_matches_numerical_jacobian_estimate(spark, awkward_fleet, name):
    fit_curve, curve = CURVES[name]
    fit = fit_curve(Fleet.from_folder(spark, awkward_fleet))
    series_keys = list(fit.series)
    names = list(fit.gradient)
    parameters = fit.parameters.toArrow().to_pandas().set_index(series_keys)
    covariances = fit.covariance().toArrow().to_pandas().groupby(series_keys)
    n_checked = 0
    for key, points in fit.fitted().toArrow().to_pandas().groupby(series_keys):
        params, x = parameters.loc[key, names].to_numpy(float), points.x.to_numpy()
        assert points.fitted.to_numpy() == approx(curve(x, *params))
        jacobian = np.column_stack(
            [
                curve(x, *(params + 1e-30j * step)).imag / 1e-30
                for step in np.eye(len(names))
            ]
        )
        # Skip ill-conditioned fits: the three parameters of a nearly linear curve are not identifiable.
        if np.linalg.cond(jacobian / np.linalg.norm(jacobian, axis=0)) < 1e4:
            variance = ((points.y - points.fitted) ** 2).sum() / (len(x) - len(names))
            actual = covariances.get_group(key).pivot(
                index="parameter", columns="other", values="covariance"
            )
            assert actual.loc[names, names].to_numpy() == approx(
                variance * np.linalg.inv(jacobian.T @ jacobian), rel=1e-5
            )
            n_checked += 1
    assert n_checked > len(parameters) / 2


def test_covariance_is_null_for_unidentifiable_parameters(spark):
    levels = range(100, 1000, 50)
    irradiance = align_signals(readings(spark, irradiance={"a": levels}), "irradiance")
    linear_rows = [(1, 1, at(step), 0.04 * level) for step, level in enumerate(levels)]
    power = table(
        spark,
        "plant_id bigint, inverter_id bigint, ts timestamp_ntz, ac_power_kw double",
        linear_rows,
    )
    assert (
        values(
            curves.fit_power_curve_exponential(power, irradiance).covariance(),
            "covariance",
            by=["other"],
        )
        == [None] * 9
    )


def brute_force_clusters(points: pd.DataFrame, radius: float = 0.5) -> Iterator[tuple]:
    """Run DBSCAN on each plant's strings using a full pairwise distance matrix."""
    for plant, rows in points.groupby("plant_id"):
        string_ids = np.unique(rows.string_id)
        daylight = rows[rows.g >= 100].pivot(
            index="ts", columns="string_id", values="dc_current_a"
        )
        currents = daylight.reindex(columns=string_ids).dropna().to_numpy()
        if len(currents) < 10:
            continue
        stddev = np.where(np.ptp(currents, axis=1) > 0, currents.std(axis=1), np.inf)
        z_scores = (currents - currents.mean(axis=1, keepdims=True)) / stddev[:, None]
        euclidean = np.sqrt(
            ((z_scores[:, :, None] - z_scores[:, None, :]) ** 2).sum(axis=0)
        )
        for metric, distances in (
            ("euclidean", euclidean),
            ("rms", euclidean / len(z_scores) ** 0.5),
        ):
            for string_id, is_core, cluster in zip(
                string_ids, *label_by_density(distances <= radius, 5)
            ):
                yield plant, string_id, metric, is_core, (
                    None if cluster is None else string_ids[cluster]
                ), cluster is None


def test_string_clusters_match_brute_force(spark, any_fleet):
    expected = sorted(
        brute_force_clusters(
            run_sql(models_sql.STRING_PROFILE_POINTS, any_fleet).to_pandas()
        )
    )
    clusters = models.string_anomaly_clusters(spark, any_fleet)
    assert {row[-1] for row in expected} == {True, False}
    assert values(clusters, *clusters.columns, by=clusters.columns[:3]) == expected
    grouped = pd.DataFrame(expected, columns=clusters.columns).groupby(
        ["plant_id", "metric"]
    )
    actual = values(
        clustering.summarize_clusters(clusters),
        "n_clusters",
        "n_anomalies",
        by=["plant_id", "metric"],
    )
    assert actual == list(zip(grouped.cluster_id.nunique(), grouped.anomaly.sum()))


@pytest.mark.parametrize(
    ("query", "statement", "keys", "rank_error"),
    [
        (
            signals.approx_string_percentiles,
            signals_sql.DAYLIGHT_STRING_CURRENTS,
            ["plant_id", "month_start"],
            0.001,
        ),
        (
            performance.approx_fleet_pr_percentiles,
            performance_sql.DAYLIGHT_INVERTER_PR,
            ["report_day"],
            0.0002,
        ),
    ],
    ids=["string currents", "fleet PR"],
)
def test_approximate_percentiles_are_within_rank_error_bound(
    spark, any_fleet, query, statement, keys, rank_error
):
    expected = groups(statement, any_fleet, keys)
    actual = {
        tuple(row[key] for key in keys): row
        for row in query(spark, any_fleet).toArrow().to_pylist()
    }
    assert expected and actual.keys() == expected.keys()
    for key, row in actual.items():
        x = expected[key].x
        exact_stats = {
            "n_values": len(x),
            "min_value": x.min(),
            "max_value": x.max(),
            "mean_pr": x.mean(),
        }
        assert all(
            row[name] == approx(value)
            for name, value in exact_stats.items()
            if name in row
        )
        tolerance = rank_error + 1 / len(x)
        for percentile in (25, 50, 75, 90, 95):
            low, high = np.quantile(
                x,
                np.clip(
                    [percentile / 100 - tolerance, percentile / 100 + tolerance], 0, 1
                ),
            )
            assert low <= row.get(f"p{percentile}", low) <= high
