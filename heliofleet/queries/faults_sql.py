"""SQL equivalents of the fault detection queries."""

from heliofleet.queries.common_sql import (
    divide,
    values_table,
    with_fleet_ctes,
    flagged_periods,
)

STRING_LOW_CURRENT = with_fleet_ctes("""
    SELECT plant_id, string_id, ts,
        max(dc_current_a) OVER (PARTITION BY plant_id, ts, split_part(string_name, '_', 1)) AS device_max_a,
        coalesce(dc_current_a < device_max_a * 0.1, false) AS is_low
    FROM string_samples WHERE string_name IS NOT NULL AND g > 50""")

INVERTER_LOW_POWER = with_fleet_ctes("""
    SELECT plant_id, inverter_id, ts, CASE WHEN capacity_kw > 0 THEN 'capacity' ELSE 'peers' END AS basis,
        CASE basis WHEN 'capacity' THEN g / 1000 * capacity_kw
            ELSE max(ac_power_kw) OVER (PARTITION BY plant_id, ts) END AS expected_kw,
        coalesce(ac_power_kw < expected_kw * 0.1, false) AS is_low
    FROM inverter_samples WHERE g > 50""")

STRING_UNDERPERFORMANCE = with_fleet_ctes(
    f"""
    WITH listed AS (SELECT *, left(string_name, 10) AS box FROM string_samples WHERE string_name IS NOT NULL),
    boxes AS (SELECT plant_id, box FROM listed WHERE working > 0 GROUP BY ALL HAVING count(DISTINCT string_id) >= 2),
    medians AS (
        SELECT plant_id, box, ts, median(dc_current_a) AS middle
        FROM listed SEMI JOIN boxes USING (plant_id, box) WHERE working > 0 GROUP BY ALL)
    SELECT plant_id, string_id, ts::DATE AS report_day,
        count(*) FILTER (working > 0 AND {divide("abs(dc_current_a - middle)", "middle + 0.000001")} > 0.15) AS hits,
        hits > 42 AS faulty
    FROM listed LEFT JOIN medians USING (plant_id, box, ts) GROUP BY plant_id, string_id, report_day"""
)

STRING_FAULT_COUNTS = f"""
    WITH string_days AS ({STRING_UNDERPERFORMANCE})
    SELECT plant_id, report_day, daily_faults,
        (sum(daily_faults) OVER (PARTITION BY plant_id, date_trunc('month', report_day)))::BIGINT AS monthly_faults,
        total_fault_days, strings_affected
    FROM (SELECT plant_id, report_day, count(*) FILTER (faulty) AS daily_faults FROM string_days GROUP BY ALL)
    JOIN (
        SELECT plant_id, count(*) FILTER (faulty) AS total_fault_days,
            count(DISTINCT string_id) FILTER (faulty) AS strings_affected
        FROM string_days GROUP BY ALL) USING (plant_id)"""

STRING_DEVIATION_FAULTS = with_fleet_ctes(f"""
    WITH deviations AS (
        SELECT *, {divide("abs(x - middle)", "middle")} AS deviation,
            deviation > CASE measure WHEN 'current' THEN 0.2 ELSE 0.1 END AS flagged
        FROM (
            SELECT plant_id, string_id, ts, measure,
                CASE measure WHEN 'current' THEN dc_current_a ELSE dc_voltage_v END AS x,
                median(x) OVER (PARTITION BY plant_id, ts, measure) AS middle
            FROM string_samples, {values_table("measure", "current", "voltage")} WHERE g >= 100))
    SELECT * EXCLUDE (n_points) FROM ({flagged_periods("FROM deviations", "plant_id, string_id, measure")})
    JOIN (
        SELECT plant_id, string_id, measure, max(deviation) FILTER (isfinite(deviation)) AS max_deviation,
            100 * count(*) FILTER (flagged) / count(*) AS fault_pct
        FROM deviations GROUP BY ALL) USING (plant_id, string_id, measure)""")

_INVERTER_KINDS = (
    "low_power",
    "high_power",
    "low_voltage",
    "high_voltage",
    "zero_output",
)

_INVERTER_FLAGS = f"""
    SELECT plant_id, inverter_id, ts, kind, {divide("ac_power_kw", "g * capacity_kw / 1000")} AS ratio,
        CASE kind WHEN 'low_power' THEN ratio < 0.8 WHEN 'high_power' THEN ratio > 1.2
            WHEN 'low_voltage' THEN dc_voltage_v < 400 WHEN 'high_voltage' THEN dc_voltage_v > 1000
            ELSE ac_power_kw = 0 END AS flagged
    FROM inverter_samples, {values_table("kind", *_INVERTER_KINDS)}"""

INVERTER_FAULT_PERIODS = with_fleet_ctes(
    f"""
    SELECT * EXCLUDE (n_points) FROM ({flagged_periods(_INVERTER_FLAGS, "plant_id, inverter_id, kind")})"""
)

_IMBALANCE_FLAGS = f"""
    SELECT plant_id, ts, round({divide("stddev_samp(dc_current_a)", "avg(dc_current_a)")}, 9) > 0.15 AS flagged
    FROM inverter_rows GROUP BY ALL"""

CURRENT_IMBALANCE = with_fleet_ctes(flagged_periods(_IMBALANCE_FLAGS, "plant_id"))

FAULT_SUMMARY = f"""
    WITH found AS (
        SELECT plant_id, kind FROM ({INVERTER_FAULT_PERIODS})
        UNION ALL SELECT plant_id, 'current_imbalance' FROM ({CURRENT_IMBALANCE}))
    SELECT plant_id, kind, count(one) AS n_periods,
        CASE WHEN n_periods = 0 THEN 'success' WHEN n_periods <= 4 THEN 'warning' ELSE 'danger' END AS alert_level
    FROM (
        SELECT DISTINCT plant_id, kind
        FROM inverter_data, {values_table("kind", *_INVERTER_KINDS, "current_imbalance", "all")} WHERE ts IS NOT NULL)
    LEFT JOIN (SELECT plant_id, unnest([kind, 'all']) AS kind, 1 AS one FROM found) USING (plant_id, kind)
    GROUP BY plant_id, kind"""

_STATIONARY_FLAGS = """
    SELECT *, abs(angle_deg - lag(angle_deg) OVER (PARTITION BY plant_id, tracker ORDER BY ts)) < 0.1 AS flagged
    FROM tracker_rows"""

STUCK_TRACKERS = with_fleet_ctes(
    f"SELECT * FROM ({flagged_periods(_STATIONARY_FLAGS, 'plant_id, tracker')}) WHERE duration_s >= 1800"
)

_TRACKER_FLAGS = f"""
    SELECT *, CASE kind WHEN 'angle' THEN abs(angle_deg - expected_deg) > 5
        ELSE {divide("power_kw", "middle")} < 0.9 END AS flagged
    FROM (SELECT *, median(power_kw) OVER (PARTITION BY plant_id, ts) AS middle FROM tracker_rows),
        {values_table("kind", "angle", "power")}"""

TRACKER_DEVIATION_FAULTS = with_fleet_ctes(
    f"""
    SELECT * EXCLUDE (n_points) FROM ({flagged_periods(_TRACKER_FLAGS, "plant_id, tracker, kind")})"""
)
