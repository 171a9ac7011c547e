"""Reference SQL for the channel and summary queries."""

from heliofleet.queries.common_sql import MONTH_START, values_table, with_fleet_ctes
from heliofleet.queries.files_sql import MULTI_YEAR_CONSOLIDATION

CHANNEL_EXTRACT = with_fleet_ctes("""
    SELECT plant_id, dataset, channel, ts,
        reading / CASE WHEN dataset = 'irradiance' THEN 12 WHEN dataset IN ('power', 'energy') THEN 1000 ELSE 1 END
            AS converted
    FROM sensor_rows
    WHERE regexp_matches(channel, 'gti|tmod', 'i') AND regexp_matches(channel, '[0-9]')
        AND NOT regexp_matches(channel, 'R_[0-9]|west')""")

METER_CONSOLIDATION = with_fleet_ctes(
    """
    WITH roles AS (
        SELECT *, reading - lag(reading) OVER (PARTITION BY plant_id, meter_role, channel ORDER BY ts) AS difference
        FROM sensor_rows
        JOIN (VALUES ('power', 'pac'), ('energy', 'energy'), ('yield', 'yield')) AS words(meter_role, word)
            ON contains(lower(channel), word)
        WHERE dataset = 'meter_register'),
    falling AS (
        SELECT plant_id FROM roles WHERE meter_role = 'yield' GROUP BY plant_id, channel
        HAVING 5 * count(*) FILTER (difference >= 0) < 4 * count(difference))
    SELECT plant_id, meter_role, channel, ts,
        CASE WHEN differenced THEN greatest(difference, 0) ELSE reading END AS amount, differenced
    FROM (SELECT *, meter_role = 'yield' AND plant_id NOT IN (FROM falling) AS differenced FROM roles)"""
)


def _interpolate_sql(source_sql: str, series_keys: str) -> str:
    return f"""
        SELECT *, coalesce(reading, y0 + (y1 - y0) * (x - x0) / nullif(x1 - x0, 0), y0, y1) AS filled FROM (
            SELECT *,
                last_value(reading IGNORE NULLS) OVER earlier AS y0, last_value(reading IGNORE NULLS) OVER later AS y1,
                max(x) FILTER (reading IS NOT NULL) OVER earlier AS x0,
                min(x) FILTER (reading IS NOT NULL) OVER later AS x1
            FROM ({source_sql})
            WINDOW earlier AS (PARTITION BY {series_keys} ORDER BY x), later AS (PARTITION BY {series_keys} ORDER BY x DESC))"""


_WEATHER_READINGS = """
    SELECT *, epoch_us(ts) AS x FROM sensor_rows
    WHERE dataset IN ('irradiance', 'temperature', 'ambient_temperature', 'wind_speed')"""

INTERPOLATE_READINGS = with_fleet_ctes(f"""
    SELECT plant_id, dataset, channel, ts, filled, reading IS NULL AS was_null
    FROM ({_interpolate_sql(_WEATHER_READINGS, "plant_id, dataset, channel")})""")

_SATELLITE_ON_TIMELINE = """
    SELECT plant_id, channel, ts, reading, row_number() OVER (PARTITION BY plant_id, channel ORDER BY ts) AS x
    FROM (SELECT DISTINCT plant_id, ts FROM sensor_rows WHERE dataset = 'meter')
    JOIN (SELECT DISTINCT plant_id, channel FROM sensor_rows WHERE dataset = 'satellite') USING (plant_id)
    LEFT JOIN (SELECT * FROM sensor_rows WHERE dataset = 'satellite') USING (plant_id, channel, ts)"""

SIDE_SOURCE_ALIGNMENT = with_fleet_ctes(f"""
    SELECT plant_id, channel, ts, filled AS aligned, reading IS NOT NULL AS measured
    FROM ({_interpolate_sql(_SATELLITE_ON_TIMELINE, "plant_id, channel")})""")

ALIGN_SIGNALS = with_fleet_ctes(
    """
    SELECT plant_id, ts, m AS meter, g AS irradiance, t AS temperature FROM signals WHERE m + g + t IS NOT NULL"""
)

UNION_SOURCES = with_fleet_ctes(f"""
    WITH stacked AS (
        SELECT plant_id, dataset, channel, ts, reading FROM sensor_rows
        UNION ALL SELECT * EXCLUDE (file_id) FROM ({MULTI_YEAR_CONSOLIDATION}))
    SELECT plant_id, dataset, channel, ts, reading
    FROM (SELECT DISTINCT plant_id, dataset, channel FROM stacked)
    JOIN (SELECT DISTINCT plant_id, dataset, ts FROM stacked) USING (plant_id, dataset)
    LEFT JOIN stacked USING (plant_id, dataset, channel, ts)""")

DAYLIGHT_FILTER = with_fleet_ctes("""
    SELECT plant_id, ts, tracker, angle_deg, expected_deg, power_kw, g AS irradiance
    FROM tracker_rows JOIN signals USING (plant_id, ts) WHERE g > 50""")

DATE_SPINE = """
    SELECT plant_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 DAY)) AS ts FROM readings GROUP BY plant_id"""

RESAMPLE_READINGS = with_fleet_ctes(
    f"""
    WITH labelled AS (
        SELECT plant_id, dataset, channel, resolution, reading,
            date_trunc(resolution, ts) + to_days(CASE resolution WHEN 'week' THEN 6 ELSE 0 END) AS period_label
        FROM sensor_rows, {values_table("resolution", "hour", "day", "week", "month")}),
    weeks AS (
        SELECT plant_id, dataset, channel, resolution,
            unnest(generate_series(min(period_label), max(period_label), INTERVAL 7 DAY)) AS period_label
        FROM labelled WHERE resolution = 'week' GROUP BY plant_id, dataset, channel, resolution)
    SELECT plant_id, dataset, channel, resolution, period_label, count(reading) AS n_values, sum(reading) AS sum_value,
        avg(reading) AS mean_value, min(reading) AS min_value, max(reading) AS max_value,
        CASE WHEN dataset IN ('meter', 'power', 'energy') THEN sum_value ELSE mean_value END AS amount
    FROM (FROM labelled UNION ALL BY NAME FROM weeks) GROUP BY plant_id, dataset, channel, resolution, period_label"""
)

MONTHLY_SUMMARY = with_fleet_ctes(f"""
    SELECT plant_id, dataset, channel, {MONTH_START},
        dataset = 'meter' OR dataset ILIKE '%energy%' OR (dataset ILIKE '%irradiance%' AND dataset NOT ILIKE '%power%')
            AS summed,
        CASE WHEN summed THEN coalesce(sum(reading), 0) / 12000 ELSE avg(reading) END AS amount
    FROM sensor_rows GROUP BY plant_id, dataset, channel, month_start""")

CHANNEL_STATISTICS = with_fleet_ctes("""
    SELECT plant_id, dataset, channel, count(reading) AS n_values, 100 * count(reading) / count(*) AS filled_pct,
        avg(reading) AS mean_value, stddev_samp(reading) AS std_value, min(reading) AS min_value,
        max(reading) AS max_value, quantile_cont(reading, 0.25) AS p25, median(reading) AS median_value,
        quantile_cont(reading, 0.75) AS p75
    FROM sensor_rows GROUP BY ALL""")

PERFORMANCE_SUMMARY = with_fleet_ctes(f"""
    WITH figures AS (
        SELECT plant_id, dataset, channel, resolution, date_trunc(resolution, ts) AS period_start,
            CASE WHEN dataset IN ('meter', 'irradiance') THEN coalesce(sum(reading), 0) / 12000
                ELSE avg(reading) END AS figure
        FROM sensor_rows, {values_table("resolution", "day", "month")}
        GROUP BY plant_id, dataset, channel, resolution, period_start)
    SELECT plant_id, dataset, channel, resolution, count(figure) AS n_values, avg(figure) AS mean_value,
        min(figure) AS min_value, max(figure) AS max_value, stddev_samp(figure) AS std_value,
        quantile_cont(figure, 0.25) AS p25, median(figure) AS median_value, quantile_cont(figure, 0.75) AS p75,
        quantile_cont(figure, 0.9) AS p90, arg_max_null(figure, period_start) AS latest_value,
        CASE WHEN count(figure) > 1 AND abs(regr_slope(figure, place)) >= 1e-9 THEN regr_slope(figure, place)
            ELSE 0 END AS trend
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY plant_id, dataset, channel, resolution, figure IS NULL ORDER BY period_start) AS place
        FROM figures)
    GROUP BY ALL""")

PLANT_ROLLUP = with_fleet_ctes("""
    WITH required AS (SELECT DISTINCT plant_id, dataset FROM sensor_rows WHERE dataset IN ('meter', 'irradiance')),
    lacking AS (
        SELECT plant_id, ts FROM inverter_rows JOIN required USING (plant_id)
        ANTI JOIN sensor_rows USING (plant_id, dataset, ts)),
    rated AS (
        SELECT plant_id, sum(capacity_kw) AS weight, count(capacity_kw) AS n_rated
        FROM (SELECT DISTINCT plant_id, inverter_id, capacity_kw FROM inverter_samples) GROUP BY ALL)
    SELECT plant_id, ts, coalesce(sum(ac_power_kw), 0) AS ac_power_kw, coalesce(sum(dc_power_kw), 0) AS dc_power_kw,
        CASE WHEN coalesce(weight, 0) <= 0 THEN 0
            WHEN count(efficiency_pct * capacity_kw) = n_rated THEN sum(efficiency_pct * capacity_kw) / weight
        END AS efficiency_pct
    FROM inverter_samples JOIN rated USING (plant_id) ANTI JOIN lacking USING (plant_id, ts)
    GROUP BY plant_id, ts, weight, n_rated""")

# Input values for the percentiles estimated by approx_string_percentiles.
DAYLIGHT_STRING_CURRENTS = with_fleet_ctes(
    f"""
    SELECT plant_id, {MONTH_START}, dc_current_a AS x FROM string_samples WHERE g > 50 AND dc_current_a IS NOT NULL"""
)
