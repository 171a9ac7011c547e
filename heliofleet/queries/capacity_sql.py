"""Reference SQL for the capacity queries."""

from heliofleet.queries.common_sql import MONTH_START, MPPT, with_fleet_ctes

DERIVE_HIERARCHY = f"""
    SELECT string_id, plant_id, string_name, {MPPT} AS mppt, left(string_name, 10) AS box,
        split_part(string_name, '_', 1) AS device
    FROM string_map"""

WORKING_CHANNELS = with_fleet_ctes(f"""
    WITH months AS (
        SELECT plant_id, string_id, {MONTH_START}, max(dc_current_a) FILTER (dc_current_a < 30) AS top
        FROM string_rows GROUP BY ALL),
    peaks AS (
        SELECT plant_id, string_id, max(top) AS peak_a, count(*) FILTER (top < 1) AS idle
        FROM months GROUP BY plant_id, string_id HAVING peak_a > 1)
    SELECT plant_id, string_id, peak_a,
        CASE WHEN mean < 0.6 * highest OR mean > 10.8
            THEN CASE WHEN peak_a > 0.6 * highest THEN 2 WHEN peak_a > 0.2 * highest THEN 1 END
            WHEN peak_a > 0.4 * highest THEN 1 END AS n_strings
    FROM peaks
    JOIN (SELECT plant_id, max(peak_a) AS highest, avg(peak_a) AS mean FROM peaks GROUP BY ALL) USING (plant_id)
    JOIN (SELECT plant_id, count(DISTINCT month_start) AS n_months FROM months GROUP BY ALL) USING (plant_id)
    WHERE n_strings IS NOT NULL AND 10 * idle <= 9 * n_months""")

WORKING_STRINGS = with_fleet_ctes("""
    SELECT plant_id, string_id, count(dc_current_a) AS n_values,
        count(*) FILTER (dc_current_a BETWEEN 0.5 AND 30) AS n_in_range,
        n_values >= 100 AND n_in_range > n_values / 2 AS works
    FROM string_rows GROUP BY plant_id, string_id""")

CAPACITY_BY_LEVEL = with_fleet_ctes(f"""
    SELECT plant_id, unit_level, unit_name, count(*) AS total_strings, count(*) FILTER (works) AS working_strings,
        working_strings * coalesce(max(string_dc_capacity_kw), 8) AS working_kw
    FROM ({WORKING_STRINGS})
    JOIN (
        SELECT string_id, unnest(['string', 'mppt', 'box', 'device']) AS unit_level,
            unnest([string_name, mppt, box, device]) AS unit_name
        FROM ({DERIVE_HIERARCHY})) USING (string_id)
    LEFT JOIN plant_list USING (plant_id) GROUP BY plant_id, unit_level, unit_name""")

INVERTER_UTILIZATION = with_fleet_ctes("""
    SELECT plant_id, inverter_id, avg(ac_power_kw) AS mean_power_kw,
        coalesce(power_limit_kw, max(ac_power_kw)) AS rating_kw, power_limit_kw IS NOT NULL AS rated,
        100 * mean_power_kw / nullif(rating_kw, 0) AS utilization_pct
    FROM inverter_samples GROUP BY plant_id, inverter_id, power_limit_kw""")

CAPACITY_ANALYSIS = with_fleet_ctes(
    f"""
    WITH units AS ({CAPACITY_BY_LEVEL})
    SELECT plant_id, total_strings, working_strings, 100 * working_strings / total_strings AS working_pct,
        n_boxes, mean_box_working, min_box_working, max_box_working,
        total_strings * coalesce(string_dc_capacity_kw, 8) AS total_kw,
        working_strings * coalesce(string_dc_capacity_kw, 8) AS working_kw,
        100 * m / nullif(g * working_kw, 0) AS capacity_factor_pct
    FROM (
        SELECT plant_id, sum(total_strings)::BIGINT AS total_strings, sum(working_strings)::BIGINT AS working_strings
        FROM units WHERE unit_level = 'string' GROUP BY ALL)
    JOIN (
        SELECT plant_id, count(*) AS n_boxes, avg(working_strings) AS mean_box_working,
            min(working_strings) AS min_box_working, max(working_strings) AS max_box_working
        FROM units WHERE unit_level = 'box' GROUP BY ALL) USING (plant_id)
    LEFT JOIN plant_list USING (plant_id)
    LEFT JOIN (SELECT plant_id, avg(m) AS m, avg(g) AS g FROM signals GROUP BY ALL) USING (plant_id)"""
)
