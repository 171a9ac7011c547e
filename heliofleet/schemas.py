"""Fleet table schemas. New sensors add rows, never columns; timestamps are in each plant's local time."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "plants": """
        plant_id bigint, plant_name string, country string, site struct<lat: double, lon: double>,
        dc_capacity_kw double, string_dc_capacity_kw double, temp_coefficient double, expected_pr double,
        benchmark_pr double, period_start date, period_end date, focus_equipment array<string>""",
    "inverters": """
        inverter_id bigint, plant_id bigint, inverter_name string, transformer string,
        capacity_kw double, power_limit_kw double, string_count int""",
    "string_map": """
        string_id bigint, plant_id bigint, string_name string, inverter_id bigint, transformer string,
        tilt int, azimuth int, capacity_kw double, working int""",
    "pyranometers": "sensor_id bigint, plant_id bigint, channel string, tilt int, azimuth int",
    "irradiance_zones": "zone_id bigint, plant_id bigint, zone_name string, patterns array<string>, weight double",
    "readings": """
        row_id bigint, plant_id bigint, dataset string, channel string, ts timestamp_ntz,
        reading double, received_at timestamp_ntz""",
    "string_data": """
        row_id bigint, plant_id bigint, string_id bigint, ts timestamp_ntz,
        dc_current_a double, dc_voltage_v double, received_at timestamp_ntz""",
    "inverter_data": """
        row_id bigint, plant_id bigint, inverter_id bigint, ts timestamp_ntz, ac_power_kw double, dc_power_kw double,
        dc_voltage_v double, dc_current_a double, efficiency_pct double, status string, received_at timestamp_ntz""",
    "tracker_data": """
        row_id bigint, plant_id bigint, tracker string, ts timestamp_ntz,
        angle_deg double, expected_deg double, power_kw double, received_at timestamp_ntz""",
    "alarms": """
        alarm_id bigint, plant_id bigint, inverter_id bigint, event_code string, message string,
        occurred_round timestamp_ntz, cleared_round timestamp_ntz, duration_check_seconds bigint""",
    "portal_files": "file_id bigint, plant_id bigint, file_path string, modified_at timestamp_ntz, content string",
    "archive_files": """
        file_id bigint, plant_id bigint, dataset string, folder_year int, file_path string, content string""",
}

DIMENSION_TABLES = (
    "plants",
    "inverters",
    "string_map",
    "pyranometers",
    "irradiance_zones",
)

# Key columns that identify a time series in each telemetry table.
SENSOR_KEYS = ("plant_id", "dataset", "channel")
STRING_KEYS = ("plant_id", "string_id")
INVERTER = ("plant_id", "inverter_id")
TRACKER_KEYS = ("plant_id", "tracker")
SERIES_KEYS = {
    "readings": SENSOR_KEYS,
    "string_data": STRING_KEYS,
    "inverter_data": INVERTER,
    "tracker_data": TRACKER_KEYS,
}

DATASET = ("plant_id", "dataset")
CHANNEL_KEYS = ("plant_id", "channel")
PLANT_TS_KEYS = ("plant_id", "ts")

# Each table's event-time column, and the optional date partition column derived from it.
TIME_COLUMNS = {**dict.fromkeys(SERIES_KEYS, "ts"), "alarms": "occurred_round"}
DAY = "day"
ROW_ID_COLUMNS = {**dict.fromkeys(SERIES_KEYS, "row_id"), "alarms": "alarm_id"}

ALARM_INTERVAL_COLUMNS = ("occurred_round", "cleared_round", "duration_check_seconds")


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if any of ``columns`` is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"The table {table_name} lacks required columns: {', '.join(missing)}"
        )
    return df


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly, filling missing columns with nulls.

    Columns that already have the target type are not cast: even a redundant cast can prevent shuffle reuse across
    the branches of a union.
    """
    source_types = dict(df.dtypes)

    def cast_expr(name: str, dtype: str) -> str:
        return (
            name
            if source_types.get(name) == dtype
            else f"CAST({name if name in source_types else 'NULL'} AS {dtype}) AS {name}"
        )

    return df.selectExpr(
        [
            cast_expr(field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(schema)
        ]
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).filter("false"), schema)
