"""Reference SQL for the cleaning and irradiance queries."""

from heliofleet.queries.common_sql import with_fleet_ctes, with_frozen_flag

RANGE_CHECKED = """
    SELECT *,
        CASE WHEN reading IS NULL THEN 'missing' WHEN reading < low THEN 'low' WHEN reading > high THEN 'high'
            ELSE 'ok' END AS range_check,
        CASE range_check WHEN 'ok' THEN reading WHEN 'low' THEN when_low END AS checked
    FROM sensor_rows JOIN (
        VALUES ('irradiance', 0, 1500, 0), ('temperature', -20, 70, NULL), ('ambient_temperature', -20, 70, NULL),
            ('meter', 0, NULL, 0)
    ) AS ranges(dataset, low, high, when_low) USING (dataset)"""

_FROZEN_FLAGS = with_frozen_flag(RANGE_CHECKED, "plant_id, dataset, channel", "checked")

CLEAN_SERIES = with_fleet_ctes(f"""
    SELECT plant_id, dataset, channel, ts, CASE WHEN NOT frozen THEN checked END AS cleaned, range_check, frozen
    FROM ({_FROZEN_FLAGS})""")

CLEANING_REPORT = with_fleet_ctes(f"""
    SELECT *, count(*) OVER sheet AS dataset_series, (sum(n_rows) OVER sheet)::BIGINT AS dataset_rows,
        (sum(n_null) OVER sheet)::BIGINT AS dataset_nulls, avg(valid_pct) OVER sheet AS dataset_valid_pct
    FROM (
        SELECT plant_id, dataset, channel, count(*) AS n_rows, count(*) FILTER (range_check = 'low') AS n_low,
            count(*) FILTER (range_check = 'high') AS n_high, count(*) FILTER (frozen) AS n_frozen,
            count(*) - count(checked) AS n_null, 100 * count(checked) / count(*) AS valid_pct
        FROM ({_FROZEN_FLAGS}) GROUP BY ALL)
    WINDOW sheet AS (PARTITION BY plant_id, dataset)""")

_RANGE_CHECKED_BY_DATASET = """
    SELECT *, regexp_matches(dataset, 'irradiance|gti', 'i') AS is_light,
        CASE WHEN is_light THEN CASE WHEN raw < 0 THEN 0 WHEN raw <= 1500 THEN raw END
            WHEN dataset ILIKE '%temperature%' THEN CASE WHEN raw BETWEEN -50 AND 100 THEN raw END
            WHEN dataset ILIKE '%current%' THEN CASE WHEN raw < 0 THEN 0 WHEN raw <= 30 THEN raw END
            WHEN dataset ILIKE '%power%' AND raw < 0 THEN 0
            ELSE raw END AS checked
    FROM (
        SELECT plant_id, 'readings' AS origin, dataset, channel, ts, reading AS raw FROM sensor_rows
        UNION ALL
        SELECT plant_id, 'inverter_data', 'inverter_power', inverter_id::TEXT, ts, ac_power_kw FROM inverter_rows
        UNION ALL
        SELECT plant_id, 'string_data', 'string_current', string_id::TEXT, ts, dc_current_a FROM string_rows
        UNION ALL
        SELECT plant_id, 'string_data', 'string_voltage', string_id::TEXT, ts, dc_voltage_v FROM string_rows)"""

RAW_AND_CLEANED = with_fleet_ctes(
    f"""
    SELECT plant_id, origin, dataset, channel, ts, raw, CASE WHEN NOT (is_light AND frozen) THEN checked END AS cleaned
    FROM ({with_frozen_flag(_RANGE_CHECKED_BY_DATASET, "plant_id, origin, dataset, channel", "checked")})"""
)

CLEAN_BY_DATASET = f"SELECT * EXCLUDE (raw) FROM ({RAW_AND_CLEANED})"


def fused(query: str) -> str:
    """Build SQL that fuses the ``cleaned`` values of ``query`` into one value per plant and timestamp."""
    return f"""
        SELECT plant_id, ts, n_sensors, coalesce(top > 0 AND mean / nullif(top, 0) < 0.7, false) AS used_max,
            CASE WHEN used_max THEN top ELSE mean END AS fused
        FROM (
            SELECT plant_id, ts, count(cleaned) AS n_sensors, max(cleaned) AS top,
                CASE WHEN min(cleaned) = 0 THEN 0 ELSE avg(cleaned) END AS mean
            FROM ({query}) GROUP BY ALL)"""


FUSE_IRRADIANCE = fused(f"SELECT * FROM ({CLEAN_SERIES}) WHERE dataset = 'irradiance'")

IRRADIANCE_CLEANING_LEVELS = with_fleet_ctes("""
    WITH one AS (
        SELECT plant_id, channel, ts,
            CASE WHEN reading = 0 AND avg(reading) OVER (PARTITION BY plant_id, ts) > 3 THEN NULL
                ELSE reading END AS level1
        FROM sensor_rows WHERE dataset = 'irradiance'),
    two AS (
        SELECT plant_id, channel, ts, level1,
            CASE WHEN level1 IS NULL THEN NULL WHEN mean > 0 THEN abs(level1 - mean) / mean ELSE 0 END AS deviation,
            CASE WHEN deviation > 0.1 AND n > 2 THEN NULL ELSE level1 END AS level2
        FROM one JOIN (SELECT plant_id, ts, avg(level1) AS mean, count(level1) AS n FROM one GROUP BY ALL)
            USING (plant_id, ts)),
    three AS (
        SELECT plant_id, channel, ts,
            CASE WHEN level2 = lag(level2) OVER series AND level2 = lead(level2) OVER series THEN 0
                ELSE level2 END AS level3
        FROM two WHERE level2 > 0 WINDOW series AS (PARTITION BY plant_id, channel ORDER BY ts))
    SELECT * FROM two LEFT JOIN three USING (plant_id, channel, ts)""")

MULTILEVEL_IRRADIANCE = f"""
    SELECT plant_id, ts, count(*) AS n_sensors, count(*) FILTER (level3 = 0) AS n_flat, avg(level3) AS irradiance
    FROM ({IRRADIANCE_CLEANING_LEVELS}) WHERE level3 IS NOT NULL GROUP BY ALL"""

_ZONE_MEMBER_CTES = """
    light AS (SELECT * FROM sensor_rows WHERE dataset = 'irradiance'),
    members AS (
        SELECT DISTINCT plant_id, channel, zone_id, weight
        FROM (SELECT DISTINCT plant_id, channel FROM light)
        JOIN (SELECT *, unnest(patterns) AS piece FROM irradiance_zones WHERE isfinite(weight)) USING (plant_id)
        WHERE contains(channel, piece))"""

ZONE_WEIGHTED_IRRADIANCE = with_fleet_ctes(f"""
    WITH {_ZONE_MEMBER_CTES},
    zones AS (
        SELECT plant_id, ts, zone_id, weight, avg(reading) AS mean
        FROM light JOIN members USING (plant_id, channel) GROUP BY ALL)
    SELECT plant_id, ts, count(mean) AS n_zones, coalesce(sum(mean * weight), 0) AS irradiance
    FROM (SELECT DISTINCT plant_id, ts FROM light SEMI JOIN members USING (plant_id))
    LEFT JOIN zones USING (plant_id, ts) GROUP BY ALL""")

PLANTS_WITHOUT_ZONES = with_fleet_ctes(f"""
    WITH {_ZONE_MEMBER_CTES}
    SELECT plant_id, count(DISTINCT channel) AS n_channels
    FROM light ANTI JOIN members USING (plant_id) GROUP BY ALL""")

_STRING_IRRADIANCE_CTES = """
    light AS (SELECT * FROM sensor_rows WHERE dataset = 'irradiance'),
    planes AS (
        SELECT plant_id, tilt, azimuth, ts, avg(reading) AS mean
        FROM light JOIN (SELECT DISTINCT plant_id, channel, tilt, azimuth FROM pyranometers) USING (plant_id, channel)
        GROUP BY ALL),
    string_light AS (
        SELECT *, coalesce(capacity_kw, 1) AS weight
        FROM string_list
        JOIN (SELECT DISTINCT plant_id, ts FROM light) USING (plant_id)
        LEFT JOIN (SELECT DISTINCT plant_id, tilt, azimuth, true AS sensed FROM pyranometers)
            USING (plant_id, tilt, azimuth)
        LEFT JOIN planes USING (plant_id, tilt, azimuth, ts))"""

MULTI_AZIMUTH_IRRADIANCE = with_fleet_ctes(
    f"""
    WITH {_STRING_IRRADIANCE_CTES}
    SELECT plant_id, ts,
        CASE WHEN count(sensed) = count(mean) THEN coalesce(sum(mean * weight), 0) / sum(weight) END AS irradiance
    FROM string_light WHERE tilt IS NOT NULL AND azimuth IS NOT NULL GROUP BY plant_id, ts HAVING sum(weight) > 0"""
)


def unit_irradiance_sql(**columns_by_level: str) -> str:
    """Build SQL for irradiance per equipment unit. Each keyword maps a level to the column identifying a string's unit."""
    level_queries = [
        f"SELECT *, '{level}' AS unit_level, {unit_col}::TEXT AS unit_name FROM string_light"
        for level, unit_col in columns_by_level.items()
    ]
    return with_fleet_ctes(f"""
        WITH {_STRING_IRRADIANCE_CTES}
        SELECT plant_id, unit_level, unit_name, ts,
            CASE WHEN coalesce(sum(weight) FILTER (sensed), 0) <= 0 THEN 0
                WHEN count(sensed) = count(mean) THEN sum(mean * weight) / sum(weight) FILTER (sensed) END AS irradiance
        FROM ({" UNION ALL ".join(level_queries)})
        WHERE unit_name IS NOT NULL GROUP BY ALL""")


EQUIPMENT_IRRADIANCE = unit_irradiance_sql(
    inverter="inverter_id", transformer="transformer"
)
