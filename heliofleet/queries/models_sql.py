"""Reference SQL for the closed-form curve fits, and the training data for the other models."""

from heliofleet.queries.common_sql import with_fleet_ctes


def _model_samples_sql(
    table: str, device_col: str, target_expr: str, feature_exprs: str, condition: str
) -> str:
    return with_fleet_ctes(f"""
        SELECT plant_id, {device_col}, ts, {target_expr} AS measured, [1, {feature_exprs}] AS terms FROM {table}
        WHERE {condition} AND measured IS NOT NULL""")


_PR = "ac_power_kw / nullif(g * capacity_kw / 1000, 0)"
_PR_TERMS = "t - 25, w, g, g * (t - 25), a"
_HAS_CAPACITY_AND_WEATHER = "capacity_kw > 0 AND t + w + a IS NOT NULL"

POWER_SAMPLES = _model_samples_sql(
    "inverter_samples",
    "inverter_id",
    "ac_power_kw",
    "g, log10(g), g * (t - 25), g * w, g * g",
    "g >= 200 AND t + w IS NOT NULL",
)
VOLTAGE_SAMPLES = _model_samples_sql(
    "inverter_samples",
    "inverter_id",
    "dc_voltage_v",
    "t - 25, log10(g), g",
    "g > 0 AND t IS NOT NULL",
)
CURRENT_SAMPLES = _model_samples_sql(
    "string_samples",
    "string_id",
    "dc_current_a",
    "g, g * (t - 25)",
    "g + t IS NOT NULL",
)
PR_SAMPLES = _model_samples_sql(
    "inverter_samples",
    "inverter_id",
    _PR,
    _PR_TERMS,
    f"g >= 400 AND {_HAS_CAPACITY_AND_WEATHER}",
)
ESTIMATION_SAMPLES = _model_samples_sql(
    "inverter_samples",
    "inverter_id",
    _PR,
    _PR_TERMS,
    f"g > 400 AND {_HAS_CAPACITY_AND_WEATHER}",
)

REGRESSION_SAMPLE = with_fleet_ctes(f"""
    SELECT plant_id, inverter_id, ts, {_PR} AS pr, ac_power_kw, dc_power_kw,
        g AS irradiance, t AS temperature, a AS ambient_temperature, w AS wind_speed
    FROM inverter_samples
    WHERE g > 400 AND {_HAS_CAPACITY_AND_WEATHER} AND month(ts) = 12 AND pr > 0.7 AND pr < 0.93
        AND ac_power_kw < 670 AND dc_power_kw < 670""")

POWER_POINTS = with_fleet_ctes(
    """
    SELECT plant_id, inverter_id, ts, g AS x, ac_power_kw AS y FROM inverter_samples WHERE g > 0 AND ac_power_kw > 0"""
)

SOILING_POINTS = with_fleet_ctes("""
    SELECT plant_id, channel, ts,
        (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY plant_id, channel)) / 86400e6 AS x, reading AS y
    FROM sensor_rows WHERE dataset = 'soiling' QUALIFY y > 0 AND y <= 1""")

STRING_PROFILE_POINTS = with_fleet_ctes(
    "SELECT plant_id, string_id, ts, g, dc_current_a FROM string_samples"
)


def _lines(points_sql: str, series_keys: str) -> str:
    return f"""
        WITH points AS ({points_sql}),
        lines AS (
            SELECT {series_keys}, regr_intercept(y, x) AS c0, regr_slope(y, x) AS c1
            FROM points GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT x) >= 2)
        SELECT {series_keys}, count(*) AS n_points, max(x) - min(x) AS span, c0, c1, avg(x) AS mean_x, var_pop(x) AS var_x,
            sqrt(avg((y - c0 - c1 * x) ^ 2)) AS rmse, CASE WHEN min(y) < max(y) THEN 1 - rmse ^ 2 / var_pop(y) END AS r2
        FROM points JOIN lines USING ({series_keys}) GROUP BY {series_keys}, c0, c1"""


_EFFICIENCY_POINTS = with_fleet_ctes("""
    SELECT plant_id, string_id, t - 25 AS x, dc_current_a * dc_voltage_v / nullif(g * capacity_kw, 0) AS y
    FROM string_samples WHERE g > 50 AND capacity_kw > 0 AND t IS NOT NULL AND y > 0""")

TEMPERATURE_COEFFICIENT = f"""
    SELECT plant_id, string_id, n_points, c0 AS eta_ref, c1 / nullif(c0, 0) AS gamma, rmse, r2
    FROM ({_lines(_EFFICIENCY_POINTS, "plant_id, string_id")})"""

SOILING_LINEAR = f"""
    SELECT plant_id, channel, n_points, span AS span_days, c0 AS s0, -c1 AS k, rmse, r2
    FROM ({_lines(SOILING_POINTS, "plant_id, channel")})"""

SOILING_COVARIANCE = f"""
    SELECT plant_id, channel, unnest(['s0', 's0', 'k', 'k']) AS parameter, unnest(['s0', 'k', 's0', 'k']) AS other,
        unnest([var_x + mean_x ^ 2, mean_x, mean_x, 1]) * rmse ^ 2 / (n_points - 2) / var_x AS covariance
    FROM ({_lines(SOILING_POINTS, "plant_id, channel")})"""
