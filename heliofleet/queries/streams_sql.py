"""Reference SQL for the streaming jobs' expected final output, computed in batch over the full input."""

from heliofleet.queries.cleaning_sql import RANGE_CHECKED
from heliofleet.queries.common_sql import with_fleet_ctes, with_run_ids
from heliofleet.queries.faults_sql import STRING_UNDERPERFORMANCE
from heliofleet.queries.files_sql import PORTAL_INGEST
from heliofleet.queries.losses_sql import DOWNTIME_EVENTS
from heliofleet.queries.performance_sql import PLANT_PR

STREAM_PORTAL_INGEST = f"""
    SELECT file_id, plant_id,
        CASE WHEN NOT ends_with(file_path, '.csv') THEN 'ignored' WHEN count(ts) > 0 THEN 'loaded'
            ELSE 'rejected' END AS outcome,
        count(ts) AS n_cells, count(reading) AS n_values, sum(reading) AS value_sum,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM portal_files LEFT JOIN ({PORTAL_INGEST}) USING (file_id, plant_id) GROUP BY file_id, plant_id, file_path"""

STREAM_READINGS_MERGE = with_fleet_ctes(
    "SELECT plant_id, dataset, channel, ts, row_id, reading, received_at FROM sensor_rows"
)

STREAM_DAILY_PR = f"""
    SELECT plant_id, period_start::DATE AS report_day, n_samples, energy_kwh, pr
    FROM ({PLANT_PR}) WHERE resolution = 'day'"""

STREAM_FROZEN_SENSORS = with_fleet_ctes(f"""
    SELECT plant_id, dataset, channel, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points,
        min(checked) AS stuck_value
    FROM ({with_run_ids(RANGE_CHECKED, "plant_id, dataset, channel", "checked")})
    GROUP BY plant_id, dataset, channel, run HAVING count(*) >= 5""")

STREAM_DOWNTIME_EVENTS = DOWNTIME_EVENTS

STREAM_STRING_FAULTS = (
    f"SELECT * EXCLUDE (faulty) FROM ({STRING_UNDERPERFORMANCE}) WHERE faulty"
)
