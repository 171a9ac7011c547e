"""SQL equivalents of the clipping and downtime queries."""

from heliofleet.queries.cleaning_sql import FUSE_IRRADIANCE
from heliofleet.queries.common_sql import (
    MONTH_START,
    MPPT,
    with_fleet_ctes,
    seconds_between,
)

INVERTER_CLIPPING = with_fleet_ctes("""
    SELECT plant_id, inverter_id, threshold_kw, count(*) FILTER (clipped) AS n_clipped,
        100 * n_clipped / count(ac_power_kw) AS clipped_pct, max(ac_power_kw) AS max_power_kw,
        avg(g) FILTER (clipped) AS mean_irradiance, quantile_cont(g, 0.1) FILTER (clipped) AS onset_irradiance
    FROM (SELECT *, power_limit_kw * 0.98 AS threshold_kw, ac_power_kw >= threshold_kw AS clipped FROM inverter_samples)
    GROUP BY plant_id, inverter_id, threshold_kw HAVING n_clipped > 0""")

ENERGY_LOSSES = with_fleet_ctes(f"""
    WITH samples AS (
        SELECT plant_id, inverter_id, {MONTH_START}, fused, greatest(ac_power_kw, 0) AS power,
            CASE WHEN power = 0 THEN 'down' WHEN power_limit_kw > 0 AND power >= 0.98 * power_limit_kw THEN 'clipped'
                ELSE 'normal' END AS state
        FROM inverter_samples JOIN ({FUSE_IRRADIANCE}) USING (plant_id, ts)
        WHERE ac_power_kw IS NOT NULL AND fused > 10),
    judged AS (
        SELECT *, fused * sum(power) FILTER (state = 'normal') OVER one_month
            / sum(fused) FILTER (state = 'normal') OVER one_month - power AS shortfall
        FROM samples WINDOW one_month AS (PARTITION BY plant_id, inverter_id, month_start))
    SELECT plant_id, inverter_id, month_start, count(*) AS n_samples, count(*) FILTER (state = 'down') AS n_down,
        count(*) FILTER (state = 'clipped') AS n_clipped, sum(power) / 12 AS energy_kwh,
        sum(shortfall * (state = 'down' AND shortfall > 0)::INT) / 12 AS down_loss_kwh,
        sum(shortfall * (state = 'clipped' AND shortfall > 0)::INT) / 12 AS clipping_loss_kwh,
        100 * clipping_loss_kwh / (energy_kwh + down_loss_kwh + clipping_loss_kwh) AS clipping_loss_pct
    FROM judged GROUP BY plant_id, inverter_id, month_start""")

_MPPT_CURRENTS = f"""
    SELECT plant_id, {MPPT} AS mppt, ts, coalesce(sum(dc_current_a), 0) AS current_a
    FROM string_samples WHERE string_name IS NOT NULL GROUP BY ALL"""

MPPT_CLIPPING = with_fleet_ctes(f"""
    SELECT plant_id, mppt, count(*) FILTER (current_a > 25.8) AS n_clipped, 100 * n_clipped / count(*) AS clipped_pct,
        max(current_a) AS max_current_a, avg(current_a) FILTER (current_a > 25.8) AS mean_clipped_a
    FROM ({_MPPT_CURRENTS}) GROUP BY plant_id, mppt HAVING n_clipped >= 10""")

MPPT_CLIPPED_SAMPLES = with_fleet_ctes(f"""
    SELECT * FROM ({_MPPT_CURRENTS}) WHERE current_a > 25.8
    QUALIFY count(*) OVER (PARTITION BY plant_id, mppt) >= 10""")

_DOWNTIME_SAMPLES = """
    SELECT plant_id, channel, ts, g FROM sensor_rows JOIN signals USING (plant_id, ts)
    WHERE dataset = 'status' AND reading = 0 AND g > 10"""

STATUS_DOWNTIME = with_fleet_ctes(f"""
    SELECT plant_id, channel, month_start, n / 12 AS down_hours, lost / 12 AS lost_wh_m2,
        CASE WHEN available > 0 THEN 100 * lost / available ELSE 0 END AS impact_pct,
        sum(n) OVER series / 12 AS total_hours, sum(lost) OVER series / 12 AS total_lost_wh_m2
    FROM (SELECT plant_id, channel, {MONTH_START}, count(*) AS n, sum(g) AS lost FROM ({_DOWNTIME_SAMPLES}) GROUP BY ALL)
    JOIN (SELECT plant_id, {MONTH_START}, sum(g) AS available FROM signals GROUP BY ALL) USING (plant_id, month_start)
    WINDOW series AS (PARTITION BY plant_id, channel)""")

DOWNTIME_EVENTS = with_fleet_ctes(f"""
    WITH linked AS (
        SELECT *, (lag(ts) OVER (PARTITION BY plant_id, channel ORDER BY ts) + INTERVAL 5 MINUTE) IS DISTINCT FROM ts
            AS begins
        FROM ({_DOWNTIME_SAMPLES}))
    SELECT plant_id, channel, min(ts) AS start_ts, max(ts) AS end_ts,
        {seconds_between("start_ts", "end_ts")} + 300 AS duration_s, sum(g) / 12 AS lost_wh_m2
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY plant_id, channel ORDER BY ts) AS event FROM linked)
    GROUP BY plant_id, channel, event""")

ALARM_DOWNTIME = with_fleet_ctes("""
    SELECT alarm_id, plant_id, occurred_round, cleared_round, count(*) AS n_samples, avg(g) AS mean_irradiance,
        duration_check_seconds / 3600 AS duration_hours, sum(g) / 12 AS lost_wh_m2,
        sum(g) / 12 * max(dc_capacity_kw) / 1000 AS lost_energy_kwh
    FROM alarm_rows JOIN signals USING (plant_id) LEFT JOIN plant_list USING (plant_id)
    WHERE g IS NOT NULL AND ts BETWEEN occurred_round AND cleared_round GROUP BY ALL""")

ALARM_DOWNTIME_MONTHLY = f"""
    SELECT *, (sum(n_alarms) OVER plant)::BIGINT AS total_alarms, sum(lost_wh_m2) OVER plant AS total_lost_wh_m2 FROM (
        SELECT plant_id, date_trunc('month', occurred_round)::DATE AS month_start, count(*) AS n_alarms,
            coalesce(sum(duration_hours), 0) AS duration_hours, sum(lost_wh_m2) AS lost_wh_m2,
            coalesce(sum(lost_energy_kwh), 0) AS lost_energy_kwh
        FROM ({ALARM_DOWNTIME}) GROUP BY ALL)
    WINDOW plant AS (PARTITION BY plant_id)"""
