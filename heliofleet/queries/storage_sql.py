"""Reference SQL for the queries on partitioned, indexed and bucketed fleet tables."""

from heliofleet.queries.common_sql import with_fleet_ctes
from heliofleet.schemas import TIME_COLUMNS

PERIOD_COVERAGE = with_fleet_ctes("""
    SELECT plant_id, dataset, count(*) AS n_rows, count(reading) AS n_values, count(DISTINCT ts::DATE) AS n_days,
        min(ts)::DATE AS first_day, max(ts)::DATE AS last_day,
        100 * n_days / (period_end - period_start + 1) AS days_pct
    FROM sensor_rows JOIN plants USING (plant_id)
    WHERE ts::DATE BETWEEN coalesce(period_start, '-infinity') AND coalesce(period_end, 'infinity')
    GROUP BY plant_id, dataset, period_start, period_end""")

RECORDED_SPANS = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS origin, plant_id, count(*) AS n_rows, min({time_col}) AS first_ts, max({time_col}) AS last_ts
    FROM {table_name} GROUP BY plant_id"""
    for table_name, time_col in TIME_COLUMNS.items()
)

RESEND_REPORT = """
    SELECT plant_id, dataset, channel, count(*) AS n_samples, sum(n_rows - 1)::BIGINT AS n_dropped,
        count(*) FILTER (n_ids > 1) AS n_resent, count(*) FILTER (n_values > 1) AS n_conflicting
    FROM (
        SELECT plant_id, dataset, channel, count(*) AS n_rows, count(DISTINCT row_id) AS n_ids,
            count(DISTINCT CASE WHEN isfinite(reading) THEN reading + 0 ELSE 'inf'::DOUBLE END) AS n_values
        FROM readings WHERE ts IS NOT NULL GROUP BY plant_id, dataset, channel, ts)
    GROUP BY ALL"""
