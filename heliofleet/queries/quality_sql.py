"""Reference SQL for the data quality queries."""

from heliofleet.queries.cleaning_sql import RAW_AND_CLEANED
from heliofleet.queries.common_sql import (
    STEP_SECONDS,
    values_table,
    with_fleet_ctes,
    seconds_between,
    with_run_ids,
)

TIMELINE_VALIDATION = """
    SELECT plant_id, dataset, channel, count(*) AS n_rows, count(*) - count(ts) AS n_missing_ts,
        count(ts) - count(DISTINCT ts) AS n_duplicates, count(*) FILTER (ts < earlier) AS n_backward,
        CASE WHEN n_missing_ts > 0 THEN 'missing_ts' WHEN n_duplicates > 0 THEN 'duplicates'
            WHEN n_backward > 0 THEN 'unsorted' ELSE 'valid' END AS verdict
    FROM (
        SELECT *, lag(ts) OVER (PARTITION BY plant_id, dataset, channel, ts IS NULL ORDER BY row_id) AS earlier
        FROM (SELECT DISTINCT ON (row_id) * FROM readings))
    GROUP BY plant_id, dataset, channel"""

_TIME_GRID = f"""
    SELECT *, present IS NULL AS absent FROM (
        SELECT plant_id, dataset, unnest(generate_series(min(ts), max(ts), to_seconds({STEP_SECONDS}))) AS ts
        FROM readings GROUP BY plant_id, dataset)
    LEFT JOIN (SELECT DISTINCT plant_id, dataset, ts, true AS present FROM readings) USING (plant_id, dataset, ts)"""

DATA_GAPS = f"""
    SELECT plant_id, dataset, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS missing_points,
        count(*) * {STEP_SECONDS} AS duration_s
    FROM ({with_run_ids(_TIME_GRID, "plant_id, dataset", "absent")}) WHERE absent GROUP BY plant_id, dataset, run"""

CHANNEL_AVAILABILITY = with_fleet_ctes(f"""
    SELECT *, CASE resolution WHEN 'day' THEN 1 ELSE day(last_day(period_start)) END * 86400 // {STEP_SECONDS}
            AS n_expected,
        least(100 * n_values / n_expected, 100) AS availability_pct
    FROM (
        SELECT plant_id, dataset, channel, resolution, date_trunc(resolution, ts)::DATE AS period_start,
            count(reading) AS n_values
        FROM sensor_rows, {values_table("resolution", "day", "month")} GROUP BY ALL)""")

DATASET_AVAILABILITY = with_fleet_ctes(f"""
    SELECT *, avg(availability_pct) OVER (PARTITION BY plant_id) AS quality_score FROM (
        SELECT plant_id, dataset, count(DISTINCT channel) AS n_channels, count(reading) AS n_values,
            n_channels * (1 + {seconds_between("min(ts)", "max(ts)")} // {STEP_SECONDS}) AS n_expected,
            100 * n_values / n_expected AS availability_pct
        FROM sensor_rows GROUP BY plant_id, dataset)""")

SENSOR_COVERAGE = with_fleet_ctes(f"""
    WITH light AS (
        SELECT *, date_trunc(resolution, ts)::DATE AS period_start
        FROM sensor_rows, {values_table("resolution", "day", "month")} WHERE dataset = 'irradiance'),
    expected AS (
        SELECT plant_id, resolution, date_trunc(resolution, point)::DATE AS period_start, count(*) AS n_expected
        FROM (
            SELECT plant_id, resolution, unnest(generate_series(min(ts), max(ts), INTERVAL 5 MINUTE)) AS point
            FROM light GROUP BY plant_id, resolution)
        GROUP BY ALL),
    delivered AS (SELECT plant_id, channel, resolution, period_start, count(reading) AS n FROM light GROUP BY ALL),
    covered AS (
        SELECT plant_id, resolution, period_start, count(DISTINCT ts) AS n_times
        FROM light WHERE reading IS NOT NULL GROUP BY ALL)
    SELECT plant_id, channel, resolution, period_start, n_expected, coalesce(n, 0) AS n_values,
        n_values / n_expected AS coverage,
        CASE resolution WHEN 'day' THEN coalesce(n_times, 0) / 288 END AS plant_coverage
    FROM expected JOIN (SELECT DISTINCT plant_id, channel FROM light) USING (plant_id)
    LEFT JOIN delivered USING (plant_id, channel, resolution, period_start)
    LEFT JOIN covered USING (plant_id, resolution, period_start)""")

DATA_QUALITY_REPORT = f"""
    SELECT plant_id, origin, dataset, count(DISTINCT ts) * count(DISTINCT channel) AS n_cells,
        n_cells - count(raw) AS raw_missing, n_cells - count(cleaned) AS clean_missing,
        100 * count(raw) / n_cells AS raw_pct, 100 * count(cleaned) / n_cells AS clean_pct
    FROM ({RAW_AND_CLEANED}) GROUP BY plant_id, origin, dataset"""
