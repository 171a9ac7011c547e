"""Reference SQL for the workflow and fleet assessment queries."""

from heliofleet.queries.capacity_sql import CAPACITY_ANALYSIS
from heliofleet.queries.cleaning_sql import CLEAN_BY_DATASET
from heliofleet.queries.common_sql import STEP_SECONDS, TELEMETRY_CTES, clamp
from heliofleet.queries.faults_sql import FAULT_SUMMARY, STRING_UNDERPERFORMANCE
from heliofleet.queries.losses_sql import (
    ALARM_DOWNTIME,
    INVERTER_CLIPPING,
    MPPT_CLIPPING,
    STATUS_DOWNTIME,
)
from heliofleet.queries.performance_sql import PLANT_PR, PR_STATISTICS
from heliofleet.queries.quality_sql import DATA_QUALITY_REPORT, DATASET_AVAILABILITY
from heliofleet.queries.signals_sql import MONTHLY_SUMMARY


def with_cleaned_period(
    query: str,
    default_start: str = "-infinity",
    default_end: str = "infinity",
    sensor_filter: str = "true",
    telemetry: str = TELEMETRY_CTES,
) -> str:
    """Rewrite ``query`` to read cleaned telemetry, filtered to each plant's period, instead of raw telemetry."""

    def filter_to_period(table: str, ts_col: str = "ts") -> str:
        return f"""
            WITH {telemetry} SELECT {table}.* FROM {table} JOIN plants USING (plant_id)
            WHERE {ts_col}::DATE BETWEEN coalesce(period_start, '{default_start}') AND coalesce(period_end, '{default_end}')"""

    period_ctes = "sensor_rows AS (FROM sensors), string_rows AS (FROM strings), inverter_rows AS (FROM converters)"
    cleaned_ctes = f"""
        sensor_rows AS (SELECT *, cleaned AS reading FROM cells WHERE origin = 'readings' AND {sensor_filter}),
        string_rows AS (
            SELECT plant_id, TRY_CAST(channel AS BIGINT) AS string_id, ts,
                max(cleaned) FILTER (dataset = 'string_current') AS dc_current_a,
                max(cleaned) FILTER (dataset = 'string_voltage') AS dc_voltage_v
            FROM cells WHERE origin = 'string_data' GROUP BY ALL),
        inverter_rows AS (
            SELECT plant_id, TRY_CAST(channel AS BIGINT) AS inverter_id, ts, cleaned AS ac_power_kw
            FROM cells WHERE origin = 'inverter_data'),
        alarm_rows AS (FROM period_alarms)"""
    return f"""
        WITH sensors AS ({filter_to_period("sensor_rows")}), strings AS ({filter_to_period("string_rows")}),
        converters AS ({filter_to_period("inverter_rows")}), period_alarms AS ({filter_to_period("alarm_rows", "occurred_round")}),
        cells AS ({CLEAN_BY_DATASET.replace(TELEMETRY_CTES, period_ctes)})
        SELECT * FROM ({query.replace(TELEMETRY_CTES, cleaned_ctes)})"""


def _left_join_kpi(query: str, agg_expr: str) -> str:
    return f"LEFT JOIN (SELECT plant_id, {agg_expr} FROM ({query}) GROUP BY plant_id) USING (plant_id)"


_MONTHLY_PR = "max(mean_pr) FILTER (resolution = 'month') AS mean_monthly_pr"
_PR_FACTOR = (
    clamp("avg(pr) FILTER (resolution = 'month') / 0.85 * 100", 100) + " AS pr_factor"
)
_FAULT_DAYS = _left_join_kpi(
    STRING_UNDERPERFORMANCE, "count(*) FILTER (faulty) AS fault_days"
)
_LOW_PR = f"FROM ({PR_STATISTICS}) WHERE resolution = 'month' AND mean_pr < 0.75"

PLANT_KPIS = f"""
    SELECT plant_id, energy_kwh, mean_monthly_pr, coalesce(fault_days, 0) AS string_fault_days,
        coalesce(n_inverters, 0) AS clipping_inverters, coalesce(n_mppts, 0) AS clipping_mppts,
        down_hours, alarm_lost_kwh, quality_score
    FROM plants
    {_left_join_kpi(MONTHLY_SUMMARY, "sum(amount) FILTER (dataset = 'meter') AS energy_kwh")}
    {_left_join_kpi(PR_STATISTICS, _MONTHLY_PR)}
    {_FAULT_DAYS}
    {_left_join_kpi(INVERTER_CLIPPING, "count(*) AS n_inverters")}
    {_left_join_kpi(MPPT_CLIPPING, "count(*) AS n_mppts")}
    {_left_join_kpi(STATUS_DOWNTIME, "sum(down_hours) AS down_hours")}
    {_left_join_kpi(ALARM_DOWNTIME, "sum(lost_energy_kwh) AS alarm_lost_kwh")}
    {_left_join_kpi(DATASET_AVAILABILITY, "max(quality_score) AS quality_score")}"""

PLANT_ANALYSIS = with_cleaned_period(PLANT_KPIS)

_QUICK_ASSESSMENT_KPIS = f"""
    SELECT plant_id, month_start, energy_kwh, month_pr, mean_daily_pr, mean_monthly_pr, availability_pct,
        coalesce(list_avg([availability_pct, pr_factor]), 0) AS health_score
    FROM (
        SELECT plant_id, month_start, coalesce(sum(amount) FILTER (dataset = 'meter'), 0) AS energy_kwh
        FROM ({MONTHLY_SUMMARY}) GROUP BY ALL)
    LEFT JOIN (
        SELECT plant_id, period_start::DATE AS month_start, pr AS month_pr FROM ({PLANT_PR}) WHERE resolution = 'month'
    ) USING (plant_id, month_start)
    {_left_join_kpi(PR_STATISTICS, "max(mean_pr) FILTER (resolution = 'day') AS mean_daily_pr, " + _MONTHLY_PR)}
    {_left_join_kpi(DATASET_AVAILABILITY, "max(quality_score) AS availability_pct")}
    {_left_join_kpi(PLANT_PR, _PR_FACTOR)}"""

QUICK_ASSESSMENT = with_cleaned_period(
    _QUICK_ASSESSMENT_KPIS,
    "2023-01-01",
    "2023-12-31",
    "dataset IN ('meter', 'irradiance')",
)

_QUARTER_HOUR_READINGS = """(
    SELECT * REPLACE ('meter' AS dataset, reading * 1000 AS reading) FROM readings
    WHERE dataset = 'meter_register' AND regexp_matches(channel, '[pP][aA][cC]')
    UNION ALL SELECT * REPLACE ('irradiance' AS dataset) FROM readings
    WHERE dataset = 'satellite' AND regexp_matches(channel, '[gG][hH][iI]'))"""

QUARTER_HOUR_ASSESSMENT = with_cleaned_period(
    _QUICK_ASSESSMENT_KPIS.replace("12000", "4000").replace(STEP_SECONDS, " 900"),
    "2023-01-01",
    "2023-12-31",
    telemetry=TELEMETRY_CTES.replace("FROM readings", f"FROM {_QUARTER_HOUR_READINGS}"),
)

FAULT_INVESTIGATION = with_cleaned_period(f"""
    WITH found AS (
        SELECT plant_id, 'string' AS kind, string_id AS subject_id, count(*)::DOUBLE AS amount, inverter_id
        FROM ({STRING_UNDERPERFORMANCE}) JOIN (SELECT string_id, inverter_id FROM string_map) USING (string_id)
        WHERE faulty GROUP BY ALL
        UNION ALL SELECT plant_id, 'clipping', inverter_id, clipped_pct, inverter_id FROM ({INVERTER_CLIPPING})
        UNION ALL SELECT plant_id, 'downtime', alarm_id, lost_wh_m2, inverter_id
        FROM ({ALARM_DOWNTIME}) JOIN (SELECT DISTINCT alarm_id, inverter_id FROM alarms) USING (alarm_id)),
    reported AS (
        SELECT plant_id, kind, subject_id, amount
        FROM found JOIN plants USING (plant_id)
        LEFT JOIN (SELECT inverter_id, inverter_name FROM inverters) USING (inverter_id)
        WHERE coalesce(len(focus_equipment), 0) = 0 OR (kind = 'downtime' AND inverter_id IS NULL)
            OR (inverter_name IS NOT NULL AND list_contains(focus_equipment, inverter_name)))
    SELECT *, NULL AS severity FROM reported
    UNION ALL SELECT plant_id, 'low_pr', plant_id, mean_pr, 'high' {_LOW_PR}
    UNION ALL SELECT plant_id, 'string_faults', plant_id, sum(amount), 'medium'
    FROM reported WHERE kind = 'string' GROUP BY plant_id""")

PLANT_HEALTH_SCORE = f"""
    SELECT plant_id, availability_factor, pr_factor, string_factor,
        coalesce(list_avg([availability_factor, pr_factor, string_factor]), 0) AS health_score
    FROM plants
    {_left_join_kpi(DATASET_AVAILABILITY, "max(quality_score) AS availability_factor")}
    {_left_join_kpi(PLANT_PR, _PR_FACTOR)}
    {_left_join_kpi(CAPACITY_ANALYSIS, "max(working_pct) AS string_factor")}"""

PERFORMANCE_DEVIATIONS = f"""
    SELECT plant_id, 'low_pr' AS kind, mean_pr AS amount, 'high' AS severity {_LOW_PR}
    UNION ALL SELECT plant_id, 'string_faults', count(*), 'medium'
    FROM ({STRING_UNDERPERFORMANCE}) WHERE faulty GROUP BY plant_id"""

MAINTENANCE_RECOMMENDATIONS = f"""
    SELECT plant_id, coalesce(kind, 'no_issues') AS recommendation, coalesce(about, 'plant') AS subject, amount
    FROM plants LEFT JOIN (
        SELECT plant_id, 'data_quality' AS kind, origin || '.' || dataset AS about, clean_pct AS amount
        FROM ({DATA_QUALITY_REPORT}) WHERE clean_pct < 80
        UNION ALL SELECT plant_id, 'clipping', inverter_id::TEXT, clipped_pct
        FROM ({INVERTER_CLIPPING}) WHERE clipped_pct > 5
        UNION ALL SELECT plant_id, kind, NULL, amount FROM ({PERFORMANCE_DEVIATIONS})) USING (plant_id)"""

FLEET_COMPARISON = f"""
    SELECT plant_id, plant_name, country, coalesce(days, 0) AS n_days, mean_pr, min_pr, max_pr, std_pr,
        availability_pct, coalesce(periods, 0) AS inverter_faults, coalesce(fault_days, 0) AS string_fault_days
    FROM plants
    LEFT JOIN (
        SELECT plant_id, count(*) AS days, avg(pr) AS mean_pr, min(pr) AS min_pr, max(pr) AS max_pr,
            stddev_samp(pr) AS std_pr
        FROM ({PLANT_PR}) WHERE resolution = 'day' GROUP BY ALL) USING (plant_id)
    {_left_join_kpi(DATASET_AVAILABILITY, "max(quality_score) AS availability_pct")}
    {_left_join_kpi(FAULT_SUMMARY, "max(n_periods) FILTER (kind = 'all') AS periods")}
    {_FAULT_DAYS}"""
