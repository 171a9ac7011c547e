"""SQL queries for the expected contents of exports when they are read back."""

from heliofleet.queries.cleaning_sql import CLEAN_BY_DATASET
from heliofleet.queries.common_sql import MONTH_START, values_table, with_fleet_ctes
from heliofleet.queries.faults_sql import STRING_UNDERPERFORMANCE
from heliofleet.queries.performance_sql import PLANT_PR, PR_STATISTICS, STRING_PR
from heliofleet.queries.quality_sql import (
    CHANNEL_AVAILABILITY,
    DATA_QUALITY_REPORT,
    DATASET_AVAILABILITY,
)
from heliofleet.queries.signals_sql import MONTHLY_SUMMARY

RESULTS_EXPORT = f"""
    SELECT result_name, file_format, plant_id, count(*) AS n_rows, sum(checked) AS checked_sum FROM (
        SELECT 'plant_pr' AS result_name, plant_id, energy_kwh AS checked FROM ({PLANT_PR})
        UNION ALL SELECT 'string_pr', plant_id, n_samples FROM ({STRING_PR})
        UNION ALL SELECT 'string_underperformance', plant_id, hits FROM ({STRING_UNDERPERFORMANCE})
        UNION ALL SELECT 'monthly_summary', plant_id, amount FROM ({MONTHLY_SUMMARY})
        UNION ALL SELECT 'data_quality_report', plant_id, clean_pct FROM ({DATA_QUALITY_REPORT})
    ), {values_table("file_format", "csv", "json", "parquet")} GROUP BY ALL"""

CLEANED_DATASET_EXPORT = f"""
    SELECT plant_id, origin, dataset, dataset || '_cleaned' AS export_name, count(DISTINCT ts) AS n_rows,
        count(DISTINCT channel) AS n_columns, count(cleaned) AS n_values, coalesce(sum(cleaned), 0) AS value_sum,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({CLEAN_BY_DATASET}) GROUP BY ALL"""

PERFORMANCE_REPORT = f"""
    WITH days AS (FROM ({PLANT_PR}) WHERE resolution = 'day'),
    body AS (
        SELECT plant_id, 'Performance_Ratio' AS report_section, period_start::DATE::TEXT AS item, pr AS amount FROM days
        UNION ALL SELECT plant_id, 'Energy_Yield', period_start::DATE::TEXT, energy_kwh FROM days
        UNION ALL SELECT plant_id, 'Availability', period_start::TEXT, avg(availability_pct)
        FROM ({CHANNEL_AVAILABILITY}) WHERE resolution = 'day' AND dataset = 'meter' GROUP BY plant_id, period_start)
    SELECT *, TIMESTAMP '2024-03-01' AS export_timestamp FROM (
        FROM body
        UNION ALL BY NAME
        SELECT plant_id, body.report_section AS item, 'Summary' AS report_section, count(*) AS n_values,
            avg(amount) AS mean_value, median(amount) AS median_value, stddev_samp(amount) AS std_value,
            min(amount) AS min_value, max(amount) AS max_value
        FROM body GROUP BY plant_id, body.report_section
        UNION ALL BY NAME SELECT DISTINCT plant_id, 'Metadata' AS report_section, 'daily' AS item FROM body)"""

ANNUAL_SUMMARY = with_fleet_ctes(f"""
    SELECT plant_id, dataset, channel, year(month_start)::INT AS report_year, count(*) AS months_available,
        avg(mean) AS annual_mean, min(mean) AS annual_min, max(mean) AS annual_max, stddev_pop(mean) AS annual_std
    FROM (
        SELECT plant_id, dataset, channel, {MONTH_START}, avg(reading) AS mean
        FROM sensor_rows WHERE reading IS NOT NULL GROUP BY ALL)
    GROUP BY ALL""")

_PR_STAT_FIELDS = [
    "n_values",
    "mean_pr",
    "median_pr",
    "std_pr",
    "min_pr",
    "max_pr",
    "p25",
    "p75",
    "p90",
    "p95",
]

FLATTENED_RESULTS = f"""
    WITH available AS ({DATASET_AVAILABILITY})
    SELECT plant_id, 'pr_' || resolution || '_' || unnest({_PR_STAT_FIELDS}) AS metric,
        unnest([{", ".join(_PR_STAT_FIELDS)}]) AS amount
    FROM ({PR_STATISTICS})
    UNION ALL SELECT plant_id, 'availability_overall_' || dataset, availability_pct FROM available
    UNION ALL SELECT plant_id, 'availability_quality_score', max(quality_score) FROM available GROUP BY plant_id"""

DATABASE_TABLE_LOAD = f"""
    SELECT plant_id, period_start::DATE AS report_day, n_samples, pr FROM ({PLANT_PR}) WHERE resolution = 'day'"""
