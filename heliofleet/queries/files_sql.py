"""SQL equivalents of the portal and archive queries."""

from heliofleet.queries.cleaning_sql import fused
from heliofleet.queries.common_sql import (
    clamp,
    divide,
    values_table,
    seconds_between,
    with_frozen_flag,
)
from heliofleet.queries.quality_sql import DATA_GAPS
from heliofleet.sources.portal import PORTAL_DATASETS

LANDING_FILE_AUDIT = r"""
    SELECT file_id, plant_id, file_path, modified_at, strlen(content) AS size_bytes,
        round_even(size_bytes * 100 / 1048576, 0) / 100 AS size_mb,
        CASE WHEN content IS NULL THEN 'missing' WHEN content = '' THEN 'empty'
            WHEN regexp_matches(regexp_extract(content, '^[^\r\n]*'), '[;,\t]') THEN 'valid'
            ELSE 'no_separator' END AS verdict
    FROM portal_files"""

PORTAL_ARRIVALS = rf"""
    WITH exports AS (
        SELECT plant_id, dataset, content IS NOT NULL AS present,
            try_strptime(regexp_extract(name, '\d{{8}}'), '%Y%m%d')::DATE AS day
        FROM (SELECT *, string_split(file_path, '/')[-1] AS name FROM portal_files), {values_table("dataset", *PORTAL_DATASETS)}
        WHERE ends_with(name, '.csv') AND contains(name, dataset) AND NOT contains(name, 'change') AND day IS NOT NULL),
    due AS (
        SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT plant_id, min(day) AS first_day, max(day) AS last_day FROM exports GROUP BY ALL)
            JOIN (SELECT DISTINCT plant_id, dataset FROM exports) USING (plant_id)),
    days AS (
        SELECT due.*, count(*) FILTER (present) AS arrived, count(*) FILTER (NOT present) AS absent
        FROM due LEFT JOIN exports USING (plant_id, dataset, day) GROUP BY ALL)
    SELECT plant_id, dataset, first_day, last_day, sum(arrived)::BIGINT AS n_files,
        sum(absent)::BIGINT AS n_absent_files, count(*) FILTER (arrived = 0) AS n_days_without,
        max(day - coalesce(latest, first_day - 1)) AS longest_gap_days, max(latest) AS latest_day
    FROM (
        SELECT *, max(day) FILTER (arrived > 0) OVER (PARTITION BY plant_id, dataset ORDER BY day) AS latest FROM days)
    GROUP BY plant_id, dataset, first_day, last_day"""

_PORTAL_LINES = r"""
    WITH files AS (
        SELECT file_id, plant_id, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines,
            string_split(lines[1], ';') AS names,
            CASE WHEN list_contains(names, 'DateTime') THEN [list_position(names, 'DateTime')]
                WHEN list_contains(names, 'Date Time') THEN [list_position(names, 'Date Time')]
                WHEN list_has_all(names, ['Date', 'Time'])
                    THEN [list_position(names, 'Date'), list_position(names, 'Time')] END AS time_columns
        FROM portal_files WHERE ends_with(file_path, '.csv'))
    SELECT *, string_split(line_text, ';') AS fields,
        fields[time_columns[1]] || CASE WHEN len(time_columns) = 2 THEN ' ' || fields[time_columns[2]] ELSE '' END
            AS stamp,
        CASE WHEN regexp_full_match(stamp, '(\d\d\.\d\d\.|\d\d/\d\d/)\d{4} \d\d:\d\d(:\d\d)?') AND stamp[7:10] <> '0000'
            THEN try_strptime(replace(stamp, '/', '.'), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M']) END AS ts,
        CASE WHEN len(fields) > len(names) THEN 'too_many_fields' WHEN ts IS NULL THEN 'bad_time' END AS reason
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
        FROM files WHERE time_columns IS NOT NULL)
    WHERE line_no > 2 AND line_text <> ''"""

PORTAL_INGEST = rf"""
    SELECT file_id, line_no, column_no, plant_id, names[column_no] AS channel, ts,
        CASE WHEN regexp_full_match(fields[column_no], '-?\d+(,\d+)?')
            THEN replace(fields[column_no], ',', '.')::DOUBLE END AS reading
    FROM (SELECT *, generate_subscripts(names, 1)::INT AS column_no FROM ({_PORTAL_LINES}) WHERE reason IS NULL)
    WHERE NOT list_contains(time_columns, column_no)"""

PORTAL_REJECTED_LINES = f"SELECT file_id, line_no, reason, line_text FROM ({_PORTAL_LINES}) WHERE reason IS NOT NULL"

_REPORT_DATASETS = (
    "meteo",
    "pyran",
    "invPOut",
    "invPIn",
    "meter",
    "cbCurr",
    "cbVolt",
    "cbTotCurr",
)

SELECT_FILES_BY_DATE = rf"""
    SELECT file_id, plant_id, file_path, dataset
    FROM (SELECT *, string_split(file_path, '/')[-1] AS name FROM portal_files), {values_table("dataset", *_REPORT_DATASETS)}
    WHERE ends_with(name, '.csv') AND contains(name, dataset) AND NOT contains(name, 'change')
        AND regexp_extract(name, '\d{{8}}') BETWEEN '20231201' AND '20231231'
    """

PORTAL_PERIOD_LOAD = f"""
    SELECT dataset, file_id, line_no, column_no, plant_id, channel, ts, reading
    FROM ({PORTAL_INGEST}) JOIN ({SELECT_FILES_BY_DATE}) USING (file_id, plant_id)
    WHERE CASE dataset WHEN 'pyran' THEN NOT regexp_matches(channel, 'AC|CEWE|Meter|Station|WR|nION|oION')
            WHEN 'cbCurr' THEN NOT regexp_matches(channel, 'total|IV|DC|re|Capacity')
            WHEN 'cbVolt' THEN NOT regexp_matches(channel, 'Meter|WR')
            WHEN 'meteo' THEN channel ILIKE '%temp%' ELSE true END"""

_RANGE_CHECKED_CELLS = f"""
    SELECT plant_id, dataset, channel, ts,
        CASE WHEN reading < 0 THEN 0 WHEN dataset <> 'pyran' OR reading <= 1500 THEN reading END AS checked
    FROM ({PORTAL_PERIOD_LOAD}) JOIN (SELECT file_id, file_path FROM portal_files) USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY plant_id, dataset, channel, ts ORDER BY file_path, line_no, column_no, file_id) = 1"""


def _fused_irradiance_sql(plane: str) -> str:
    sensors_sql = f"FROM cells WHERE dataset = 'pyran' AND channel ILIKE '%{plane}%'"
    return f"(SELECT plant_id, ts, fused AS {plane} FROM ({fused(sensors_sql)}))"


def _channel_sum_sql(dataset: str, name: str) -> str:
    return f"""
        (SELECT plant_id, ts, coalesce(sum(cleaned), 0) AS {name} FROM cells WHERE dataset = '{dataset}' GROUP BY ALL)
    """


PORTAL_MONTHLY_REPORT = f"""
    WITH cells AS (
        SELECT *, CASE WHEN NOT frozen THEN checked END AS cleaned
        FROM ({with_frozen_flag(_RANGE_CHECKED_CELLS, "plant_id, dataset, channel", "checked")}))
    SELECT plant_id, ts, gti / 12 AS gti_wh_m2, ghi / 12 AS ghi_wh_m2, meter_w, inverter_w,
        {clamp(divide("inverter_w", "gti * coalesce(dc_capacity_kw, 1000)"), 2)} AS pr
    FROM {_fused_irradiance_sql("gti")}
    FULL JOIN {_fused_irradiance_sql("ghi")} USING (plant_id, ts)
    FULL JOIN {_channel_sum_sql("meter", "meter_w")} USING (plant_id, ts)
    FULL JOIN {_channel_sum_sql("invPOut", "inverter_w")} USING (plant_id, ts)
    LEFT JOIN (FROM plants WHERE isfinite(dc_capacity_kw)) USING (plant_id)"""

_ARCHIVE_CTES = r"""
    files AS (
        SELECT * EXCLUDE (content), [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines,
            lines[1] AS header, string_split(header, ',')[2:] AS names
        FROM archive_files WHERE header IS NOT NULL),
    data_lines AS (
        SELECT * EXCLUDE (lines), unnest(lines[2:]) AS line_text, generate_subscripts(lines[2:], 1) AS place,
            len(lines) - 1 AS n_lines
        FROM files),
    loaded AS (
        SELECT *, string_split(line_text, ',') AS fields, try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') AS ts
        FROM data_lines
        WHERE place < n_lines AND year(ts) > 0 AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')),
    channels AS (SELECT DISTINCT file_id, plant_id, dataset, unnest(names) AS channel FROM files),
    cells AS (
        SELECT file_id, place, channel, fields[list_position(names, channel) + 1] AS cell,
            CASE WHEN regexp_full_match(cell, '-?\d+(\.\d+)?') THEN cell::DOUBLE END AS reading
        FROM loaded JOIN channels USING (file_id))"""

MULTI_YEAR_CONSOLIDATION = f"""
    WITH {_ARCHIVE_CTES}
    SELECT plant_id, dataset, channel, ts, reading, file_id FROM (
        FROM loaded
        QUALIFY row_number() OVER (
            PARTITION BY plant_id, dataset, ts ORDER BY folder_year, file_path, file_id, place) = 1)
    JOIN (SELECT DISTINCT plant_id, dataset, channel FROM channels) USING (plant_id, dataset)
    LEFT JOIN cells USING (file_id, place, channel)"""

_PLANT_PERIOD_CTES = f"""
    sources AS (
        SELECT plant_id, dataset, year(period_start) AS first_year, year(period_end) AS last_year
        FROM plants, {values_table("dataset", "meter", "irradiance", "temperature")}),
    own_files AS (
        SELECT archive_files.* FROM archive_files JOIN sources USING (plant_id, dataset)
        WHERE folder_year BETWEEN coalesce(first_year, folder_year) AND coalesce(last_year, folder_year)),
    judged AS (
        SELECT file_id, own.plant_id, own.dataset, own.folder_year,
            CASE WHEN content IS NULL THEN 'missing' WHEN n_rows IS NULL THEN 'empty'
                WHEN n_rows * n_channels = 0 THEN 'no_data' END AS problem
        FROM own_files own LEFT JOIN (
            WITH {_ARCHIVE_CTES.replace("archive_files", "own_files")}
            SELECT file_id, len(files.names) AS n_channels, count(place) AS n_rows
            FROM files LEFT JOIN loaded USING (file_id) GROUP BY ALL) USING (file_id))"""

PLANT_SOURCE_LOADING = f"""
    WITH {_PLANT_PERIOD_CTES}, history AS ({MULTI_YEAR_CONSOLIDATION.replace("archive_files", "own_files")})
    SELECT plant_id, dataset,
        CASE WHEN n_files = 0 THEN 'no_files' WHEN n_times = 0 THEN 'failed'
            WHEN n_missing + n_empty + n_no_data > 0 THEN 'partial' ELSE 'loaded' END AS outcome,
        * EXCLUDE (plant_id, dataset)
    FROM (
        SELECT plant_id, dataset, count(file_id) AS n_files, count(*) FILTER (problem = 'missing') AS n_missing,
            count(*) FILTER (problem = 'empty') AS n_empty, count(*) FILTER (problem = 'no_data') AS n_no_data
        FROM sources LEFT JOIN judged USING (plant_id, dataset) GROUP BY ALL)
    JOIN (
        SELECT plant_id, dataset, count(DISTINCT ts) AS n_times, count(reading) AS n_values, sum(reading) AS value_sum,
            min(ts) AS first_ts, max(ts) AS last_ts
        FROM sources LEFT JOIN history USING (plant_id, dataset) GROUP BY ALL) USING (plant_id, dataset)"""

EMPTY_ARCHIVE_YEARS = f"""
    WITH {_PLANT_PERIOD_CTES}
    SELECT plant_id, dataset, folder_year, CASE WHEN count(file_id) = 0 THEN 'no_files' ELSE 'no_data' END AS problem
    FROM (SELECT plant_id, dataset, unnest(range(first_year, last_year + 1))::INT AS folder_year FROM sources)
    LEFT JOIN judged USING (plant_id, dataset, folder_year)
    GROUP BY plant_id, dataset, folder_year HAVING count(file_id) = count(judged.problem)"""

SOURCE_MANIFEST = f"""
    WITH {_ARCHIVE_CTES}
    SELECT file_id, plant_id, dataset, folder_year, coalesce(n, 0) AS n_rows, len(list_distinct(names)) AS n_channels,
        first_ts, last_ts, coalesce(100 * n_values / nullif(n_rows * n_channels, 0), 0) AS quality_pct,
        year(opening_ts) = folder_year AS year_ok
    FROM files
    LEFT JOIN (
        SELECT file_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts, arg_min(ts, place) AS opening_ts
        FROM loaded GROUP BY ALL) USING (file_id)
    LEFT JOIN (SELECT file_id, count(reading) AS n_values FROM cells GROUP BY ALL) USING (file_id)"""

CONSOLIDATION_QUALITY = f"""
    WITH {_ARCHIVE_CTES}, history AS ({MULTI_YEAR_CONSOLIDATION})
    SELECT plant_id, dataset, channel, channel_pct, n_rows, n_loaded - n_rows AS n_duplicates, missing_cells,
        quality_pct, 100 * n_rows / n_expected AS coverage_pct, n_files, n_years, mean_file_pct
    FROM (SELECT plant_id, dataset, channel, 100 * count(reading) / count(*) AS channel_pct FROM history GROUP BY ALL)
    JOIN (
        SELECT plant_id, dataset, count(DISTINCT ts) AS n_rows, count(*) - count(reading) AS missing_cells,
            100 * count(reading) / count(*) AS quality_pct, 1 + {seconds_between("min(ts)", "max(ts)")} // 300 AS n_expected
        FROM history GROUP BY ALL) USING (plant_id, dataset)
    JOIN (SELECT plant_id, dataset, count(*) AS n_loaded FROM loaded GROUP BY ALL) USING (plant_id, dataset)
    JOIN (
        SELECT plant_id, dataset, count(*) AS n_files, count(DISTINCT folder_year) AS n_years,
            avg(quality_pct) AS mean_file_pct
        FROM ({SOURCE_MANIFEST}) GROUP BY ALL) USING (plant_id, dataset)"""

ARCHIVE_GAPS = f"""
    WITH {_ARCHIVE_CTES}, readings AS (SELECT plant_id, dataset, ts FROM loaded) {DATA_GAPS}"""

CROSS_YEAR_CONSISTENCY = f"""
    WITH {_ARCHIVE_CTES},
    years AS (SELECT DISTINCT plant_id, dataset, folder_year AS other_year FROM loaded),
    peaks AS (
        SELECT plant_id, dataset, channel, folder_year, max(reading) AS peak
        FROM loaded JOIN cells USING (file_id, place) GROUP BY ALL)
    SELECT plant_id, dataset, channel, this_year, other_year,
        CASE WHEN found IS NULL THEN 'missing'
            WHEN bool_and(found IS NOT NULL) OVER (PARTITION BY plant_id, dataset, channel)
                AND abs(this_max - other_max) > greatest(this_max, other_max) / 2 THEN 'max_differs' END AS kind,
        this_max, other_max
    FROM (SELECT * RENAME (folder_year AS this_year, peak AS this_max) FROM peaks)
    JOIN years USING (plant_id, dataset)
    LEFT JOIN (SELECT * RENAME (folder_year AS other_year, peak AS other_max), true AS found FROM peaks)
        USING (plant_id, dataset, channel, other_year)
    WHERE this_year <> other_year QUALIFY kind IS NOT NULL"""

ARCHIVE_COMPACTION = f"""
    WITH {_ARCHIVE_CTES}
    SELECT first_path,
        row_number() OVER (PARTITION BY plant_id, dataset, folder_year, header ORDER BY file_path, file_id, place)
            AS line_no,
        plant_id, dataset, folder_year, line_text
    FROM data_lines
    JOIN (SELECT plant_id, dataset, folder_year, header, min(file_path) AS first_path FROM files GROUP BY ALL)
        USING (plant_id, dataset, folder_year, header)"""


def _split_csv_fields(line: str) -> str:
    quoted_re = """"((?:[^"]|"")*)"?([^,]*)"""
    return f"""[
        CASE WHEN field LIKE '"%'
            THEN replace(regexp_extract(field, '{quoted_re}', 1), '""', '"') || regexp_extract(field, '{quoted_re}', 2)
            ELSE field END
        FOR field IN regexp_extract_all(',' || {line}, ',({quoted_re}|[^,]*)', 1)]"""


READ_SOURCES = rf"""
    WITH split AS (
        SELECT *, regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\r?\n') AS lines
        FROM archive_files),
    numbered AS (
        SELECT file_id, plant_id, dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
    filled AS (SELECT *, {_split_csv_fields("line")} AS fields FROM numbered WHERE line <> ''),
    data AS (
        SELECT *, first(fields) OVER file AS names, trim(fields[1], ' ') AS stamp FROM filled
        WINDOW file AS (PARTITION BY file_id ORDER BY line_no) QUALIFY row_number() OVER file > 1),
    judged AS (
        SELECT *,
            CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?')
                AND stamp NOT LIKE '0000%' THEN TRY_CAST(stamp AS TIMESTAMP) END AS ts,
            CASE WHEN len(fields) > len(names) THEN 'too_many_fields' WHEN ts IS NULL THEN 'invalid_time'
                ELSE 'loaded' END AS outcome
        FROM data),
    cells AS (
        SELECT file_id, line_no, n::INT AS column_no, plant_id, dataset, outcome, names[n] AS channel, ts,
            CASE WHEN regexp_full_match(fields[n], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(fields[n] AS DOUBLE)) THEN TRY_CAST(fields[n] AS DOUBLE) END AS reading
        FROM (SELECT *, unnest(range(2, len(names) + 1)) AS n FROM judged WHERE outcome = 'loaded'))
    FROM cells
    UNION ALL SELECT file_id, line_no, 0, plant_id, dataset, outcome, NULL, NULL, NULL
    FROM judged WHERE outcome <> 'loaded'
    UNION ALL SELECT file_id, 0, 0, plant_id, dataset, 'no_data', NULL, NULL, NULL
    FROM archive_files ANTI JOIN cells USING (file_id)"""
