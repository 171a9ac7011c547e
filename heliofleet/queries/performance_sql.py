"""Reference SQL for the performance ratio queries."""

from heliofleet.queries.cleaning_sql import EQUIPMENT_IRRADIANCE, unit_irradiance_sql
from heliofleet.queries.common_sql import (
    MONTH_START,
    clamp,
    divide,
    values_table,
    with_fleet_ctes,
)

_PERIOD_START = (
    "date_trunc(replace(resolution, 'sample', 'microseconds'), ts) AS period_start"
)


def _plant_pr_sql(correction_expr: str) -> str:
    return with_fleet_ctes(f"""
        SELECT plant_id, resolution, {_PERIOD_START}, count(*) AS n_samples, sum(m) / 12000 AS energy_kwh,
            sum(reference) / 12000 AS reference_kwh,
            CASE WHEN reference_kwh > 0 THEN energy_kwh / reference_kwh ELSE 0 END AS pr
        FROM (
            SELECT *, g * coalesce(dc_capacity_kw, 1000) * {correction_expr} AS reference
            FROM signals LEFT JOIN plant_list USING (plant_id)), {values_table("resolution", "sample", "day", "month")}
        WHERE m IS NOT NULL AND reference IS NOT NULL GROUP BY 1, 2, 3""")


PLANT_PR = _plant_pr_sql("1")
PLANT_PR_TEMP_CORRECTED = _plant_pr_sql(
    "(1 + coalesce(temp_coefficient, -0.004) * (t - 25))"
)

PR_STATISTICS = f"""
    SELECT plant_id, resolution, count(*) AS n_values, avg(pr) AS mean_pr, median(pr) AS median_pr,
        stddev_samp(pr) AS std_pr, min(pr) AS min_pr, max(pr) AS max_pr, quantile_cont(pr, 0.25) AS p25,
        quantile_cont(pr, 0.75) AS p75, quantile_cont(pr, 0.9) AS p90, quantile_cont(pr, 0.95) AS p95
    FROM ({PLANT_PR}) WHERE pr > 0 GROUP BY ALL"""

PR_DISTRIBUTION = f"""
    WITH days AS (SELECT plant_id, pr FROM ({PLANT_PR}) WHERE resolution = 'day'),
    bins AS (
        SELECT *, low + (bin_no - 1) * (high - low) / 50 AS bin_low, low + bin_no * (high - low) / 50 AS bin_high
        FROM (
            SELECT plant_id, min(pr) AS low, max(pr) AS high, avg(pr) AS mean_pr, quantile_cont(pr, 0.25) AS p25,
                median(pr) AS median_pr, quantile_cont(pr, 0.75) AS p75
            FROM days GROUP BY ALL), (SELECT unnest(generate_series(1, 50))::INT AS bin_no))
    SELECT plant_id, bin_no, bin_low, bin_high, count(*) AS n_days, mean_pr, p25, median_pr, p75
    FROM days JOIN bins USING (plant_id)
    WHERE CASE WHEN low = high THEN bin_no = 1 ELSE pr >= bin_low AND (pr < bin_high OR bin_no = 50) END GROUP BY ALL"""

INVERTER_PR = with_fleet_ctes("""
    SELECT plant_id, inverter_id, ts, g * capacity_kw / 1000 AS reference_kw,
        CASE WHEN reference_kw > 0 THEN ac_power_kw / reference_kw ELSE 0 END AS pr
    FROM inverter_samples WHERE capacity_kw IS NOT NULL""")

MULTI_AZIMUTH_PR = with_fleet_ctes(f"""
    SELECT plant_id, inverter_id, {MONTH_START}, count(ratio) AS n_samples, avg(ratio) AS pr FROM (
        SELECT *, irradiance * capacity_kw / 1000 AS reference,
            CASE WHEN reference > 0 THEN ac_power_kw / reference ELSE 0 END AS ratio
        FROM inverter_samples SEMI JOIN string_list USING (plant_id, inverter_id)
        LEFT JOIN (
            SELECT plant_id, TRY_CAST(unit_name AS BIGINT) AS inverter_id, ts, irradiance
            FROM ({EQUIPMENT_IRRADIANCE}) WHERE unit_level = 'inverter') USING (plant_id, inverter_id, ts))
    GROUP BY ALL""")

EQUIPMENT_PR = with_fleet_ctes(f"""
    WITH units AS (
        SELECT plant_id, 'transformer' AS unit_level, transformer AS unit_name, ts, sum(ac_power_kw) AS power, rated
        FROM inverter_samples SEMI JOIN string_list USING (plant_id, transformer)
        JOIN (
            SELECT plant_id, transformer, sum(capacity_kw) AS rated
            FROM (SELECT DISTINCT plant_id, inverter_id, transformer, capacity_kw FROM inverter_samples) GROUP BY ALL
        ) USING (plant_id, transformer) GROUP BY ALL
        UNION ALL
        SELECT plant_id, 'string', string_id::TEXT, ts,
            CASE WHEN dc_current_a * dc_voltage_v < 0 THEN 0 ELSE dc_current_a * dc_voltage_v / 1000 END, capacity_kw
        FROM string_samples SEMI JOIN string_list USING (plant_id, string_id)),
    ratios AS (
        SELECT *, irradiance * rated / 1000 AS reference, CASE WHEN reference > 0 THEN power / reference ELSE 0 END AS x
        FROM units LEFT JOIN ({unit_irradiance_sql(transformer="transformer", string="string_id")})
            USING (plant_id, unit_level, unit_name, ts))
    SELECT plant_id, unit_level, unit_name, resolution, date_trunc(resolution, ts)::DATE AS period_start,
        count(x) AS n_samples, avg(x) AS pr
    FROM ratios, {values_table("resolution", "day", "month")} GROUP BY ALL""")

STRING_PR = with_fleet_ctes(f"""
    SELECT plant_id, string_id, {MONTH_START}, count(ratio) AS n_samples, avg(ratio) AS pr FROM (
        SELECT *, dc_current_a * dc_voltage_v / 1000 AS power, g * capacity_kw / 1000 AS reference,
            CASE WHEN power < 0 THEN 0 WHEN reference > 0 THEN power / reference ELSE 0 END AS ratio
        FROM string_samples WHERE capacity_kw IS NOT NULL)
    GROUP BY ALL""")

STRING_NORMALIZED_PR = with_fleet_ctes(f"""
    SELECT plant_id, unit_level, unit_id, {MONTH_START}, count(power) AS n_samples, avg(power / (g * strings)) AS ratio
    FROM (
        SELECT plant_id, 'inverter' AS unit_level, inverter_id AS unit_id, ts, g, string_count AS strings,
            ac_power_kw AS power
        FROM inverter_samples
        UNION ALL
        SELECT plant_id, 'plant', plant_id, ts, g, strings, coalesce(sum(ac_power_kw), 0)
        FROM inverter_samples
        JOIN (SELECT plant_id, sum(string_count) AS strings FROM inverter_list GROUP BY ALL) USING (plant_id)
        GROUP BY plant_id, ts, g, strings)
    WHERE g > 50 AND strings > 0 GROUP BY ALL""")

PERFORMANCE_METRICS = with_fleet_ctes(f"""
    WITH samples AS (
        SELECT plant_id, ts, g, installed, coalesce(sum(ac_power_kw), 0) AS power
        FROM inverter_samples
        JOIN (SELECT plant_id, sum(capacity_kw) AS installed FROM inverter_list GROUP BY ALL) USING (plant_id)
        WHERE installed > 0 GROUP BY ALL)
    SELECT plant_id, resolution, {_PERIOD_START}, sum(power) AS total_power,
        avg({clamp(divide("power", "installed * g / 1000"), 2)}) AS pr, sum(power / installed) AS specific_yield,
        avg({clamp("power / installed", 1)}) AS capacity_factor
    FROM samples, {values_table("resolution", "sample", "month")} GROUP BY ALL""")

# Input values for the percentiles estimated by approx_fleet_pr_percentiles.
DAYLIGHT_INVERTER_PR = with_fleet_ctes(
    """
    SELECT plant_id, inverter_id, ts::DATE AS report_day, ac_power_kw / (g * capacity_kw / 1000) AS x
    FROM inverter_samples WHERE g > 50 AND ac_power_kw IS NOT NULL AND capacity_kw > 0"""
)

TARGET_COMPARISON = with_fleet_ctes(
    f"""
    SELECT plant_id, count(*) AS n_inverters, avg(mean) AS current_pr, current_pr - benchmark_pr AS benchmark_diff,
        100 * benchmark_diff / nullif(benchmark_pr, 0) AS benchmark_diff_pct, expected_pr - current_pr AS target_gap,
        100 * current_pr / nullif(expected_pr, 0) AS achievement_pct
    FROM (SELECT plant_id, inverter_id, avg(x) AS mean FROM ({DAYLIGHT_INVERTER_PR}) GROUP BY ALL)
    LEFT JOIN plant_list USING (plant_id) GROUP BY plant_id, benchmark_pr, expected_pr"""
)
