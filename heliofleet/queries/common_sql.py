"""CTEs and SQL builders shared by all reference queries."""


def _nullify_non_finite(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def _first_deliveries(table: str, series_keys: str, *value_cols: str) -> str:
    return f"""
        SELECT * REPLACE ({_nullify_non_finite(*value_cols)}) FROM {table} WHERE ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY plant_id, {series_keys}, ts ORDER BY row_id) = 1"""


_INVERTER_VALUE_COLUMNS = (
    "ac_power_kw",
    "dc_power_kw",
    "dc_voltage_v",
    "dc_current_a",
    "efficiency_pct",
)
_PLANT_SETTING_COLUMNS = (
    "dc_capacity_kw",
    "string_dc_capacity_kw",
    "temp_coefficient",
    "expected_pr",
    "benchmark_pr",
)

TELEMETRY_CTES = f"""
    sensor_rows AS ({_first_deliveries("readings", "dataset, channel", "reading")}),
    string_rows AS ({_first_deliveries("string_data", "string_id", "dc_current_a", "dc_voltage_v")}),
    inverter_rows AS ({_first_deliveries("inverter_data", "inverter_id", *_INVERTER_VALUE_COLUMNS)}),
    alarm_rows AS (SELECT DISTINCT * FROM alarms)"""

_DERIVED_CTES = f"""
    tracker_rows AS ({_first_deliveries("tracker_data", "tracker", "angle_deg", "expected_deg", "power_kw")}),
    plant_list AS (SELECT * REPLACE ({_nullify_non_finite(*_PLANT_SETTING_COLUMNS)}) FROM plants),
    inverter_list AS (SELECT * REPLACE ({_nullify_non_finite("capacity_kw", "power_limit_kw")}) FROM inverters),
    string_list AS (SELECT * REPLACE ({_nullify_non_finite("capacity_kw")}) FROM string_map),
    signals AS (
        SELECT plant_id, ts,
            avg(reading) FILTER (dataset = 'irradiance') AS g,
            avg(reading) FILTER (dataset = 'temperature') AS t,
            avg(reading) FILTER (dataset = 'wind_speed') AS w,
            avg(reading) FILTER (dataset = 'ambient_temperature') AS a,
            sum(coalesce(reading, 0)) FILTER (dataset = 'meter') AS m
        FROM sensor_rows GROUP BY ALL),
    inverter_samples AS (
        SELECT * FROM inverter_rows
        LEFT JOIN (SELECT * EXCLUDE (plant_id) FROM inverter_list) USING (inverter_id)
        LEFT JOIN signals USING (plant_id, ts)),
    string_samples AS (
        SELECT * FROM string_rows
        LEFT JOIN (SELECT * EXCLUDE (plant_id) FROM string_list) USING (string_id)
        LEFT JOIN signals USING (plant_id, ts))"""

STEP_SECONDS = """
    (CASE WHEN dataset IN ('meter_register', 'satellite') THEN 900 WHEN dataset = 'soiling' THEN 3600 ELSE 300 END)"""
MONTH_START = "date_trunc('month', ts)::DATE AS month_start"
MPPT = "left(string_name, CASE WHEN length(string_name) > 14 THEN 14 ELSE 11 END)"


def with_fleet_ctes(query: str) -> str:
    """Wrap ``query`` in a complete statement with CTEs for the deduplicated tables and the plant signals."""
    return f"WITH {TELEMETRY_CTES}, {_DERIVED_CTES}\nSELECT * FROM ({query})"


def values_table(name: str, *values: str) -> str:
    """Build an inline table with a single text column called ``name``."""
    return f"(SELECT unnest({list(values)}) AS {name})"


def seconds_between(start: str, end: str) -> str:
    """Build an expression for the whole seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def divide(dividend: str, divisor: str) -> str:
    """Build a division expression in which nonzero / 0 is infinite and 0 / 0 is null."""
    zero_divisor_result = f"nullif({dividend}, 0) * 'inf'::DOUBLE"
    return f"(CASE WHEN {divisor} = 0 THEN {zero_divisor_result} ELSE ({dividend}) / ({divisor}) END)"


def clamp(expr: str, upper_bound: int) -> str:
    """Clamp ``expr`` to the range from 0 to ``upper_bound``, preserving nulls."""
    return f"(CASE WHEN {expr} < 0 THEN 0 WHEN {expr} > {upper_bound} THEN {upper_bound} ELSE {expr} END)"


def with_run_ids(query: str, series_keys: str, value_col: str) -> str:
    """Add a ``run`` ID for consecutive equal values (gaps and islands) and the next row's timestamp to ``query``."""
    return f"""
        SELECT *, sum(begins::INT) OVER (PARTITION BY {series_keys} ORDER BY ts) AS run FROM (
            SELECT *, coalesce({value_col} <> lag({value_col}) OVER series, true) AS begins, lead(ts) OVER series AS next_ts
            FROM ({query}) WINDOW series AS (PARTITION BY {series_keys} ORDER BY ts))"""


def with_frozen_flag(query: str, series_keys: str, value_col: str) -> str:
    """Add a ``frozen`` flag that is true for all but the first of five or more consecutive equal values."""
    return f"""
        SELECT *, NOT begins AND count(*) OVER (PARTITION BY {series_keys}, run) >= 5 AS frozen
        FROM ({with_run_ids(query, series_keys, value_col)})"""


def flagged_periods(query: str, series_keys: str) -> str:
    """Group consecutive ``flagged`` rows into periods, each ending at the next row's timestamp if there is one."""
    return f"""
        SELECT {series_keys}, min(ts) AS start_ts, max(coalesce(next_ts, ts)) AS end_ts,
            {seconds_between("start_ts", "end_ts")} AS duration_s, count(*) AS n_points
        FROM ({with_run_ids(query, series_keys, "flagged")}) WHERE flagged GROUP BY {series_keys}, run"""
