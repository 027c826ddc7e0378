"""SQL fragments for the DuckDB reference queries that define each query's expected result.

The queries are written for clarity on small data and share no logic with the Spark code. The
tests run both and compare the rows. Each block is a list of common table expressions (CTEs).
"""


def number(text: str) -> str:
    """Return SQL that parses text as a finite decimal number, or null if invalid."""
    pattern = r" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def time(text: str) -> str:
    """Return SQL that parses ISO 8601 text as a UTC timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?"
    seconds = (
        f"coalesce(nullif(regexp_extract(substr({text}, 17), '^:[0-9.]+'), ''), ':00')"
    )
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') THEN
        TRY_CAST(left({text}, 16) || {seconds} AS TIMESTAMP) - to_minutes(
            CASE ({text})[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END * coalesce(
                TRY_CAST(({text})[-5:-4] AS INT) * 60 + TRY_CAST(right({text}, 2) AS INT), 0))
        END"""


def utc_sql(timestamp: str) -> str:
    """Return SQL that converts a stored timestamp to UTC, ignoring the connection time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def clean_name_sql(name: str) -> str:
    """Return SQL that lowercases a name and trims surrounding whitespace."""
    whitespace = r"[\s\pZ\x0b\x{85}]+"
    return f"lower(regexp_replace({name}, '^{whitespace}|{whitespace}$', '', 'g'))"


def intensity_level(value: str) -> str:
    """Return SQL that maps a grid intensity to its level."""
    return f"""CASE WHEN {value} IS NULL THEN 'unknown' WHEN {value} <= 100 THEN 'low'
        WHEN {value} <= 200 THEN 'moderate' WHEN {value} <= 300 THEN 'high' ELSE 'very high' END"""


def factor_level(value: str) -> str:
    """Return SQL that maps a fuel emission factor to its level."""
    return f"""CASE WHEN {value} IS NULL THEN 'unknown' WHEN {value} <= 150 THEN 'low'
        WHEN {value} <= 400 THEN 'medium' ELSE 'high' END"""


def _response_bodies_sql(table: str) -> str:
    return f"""
    SELECT *, CASE
        WHEN coalesce(http_status >= 400, true) THEN 'failed'
        WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
        WHEN coalesce(json_type(doc, '$.data'), 'NULL') = 'NULL' THEN 'empty'
        WHEN json_type(doc, '$.data') <> 'ARRAY' THEN 'malformed'
        WHEN json_array_length(doc, '$.data') = 0 THEN 'empty'
        WHEN list_distinct(json_type(doc, '$.data[*]')) <> ['OBJECT'] THEN 'malformed'
        END AS body_verdict
    FROM (
        SELECT * REPLACE ({utc_sql("fetched_at")} AS fetched_at),
            CASE WHEN json_valid(body) THEN body END AS doc
        FROM (SELECT DISTINCT * FROM {table}))"""


NOW = "TIMESTAMP '2024-04-08 12:00:00'"
AUDIT_TIMESTAMP = "'2024-04-08T12:00:00+00:00'"
KEY = "series_id, from_ts, to_ts"
DAY_KEY = "strftime(from_ts, '%Y-%m-%d')"

CALENDAR = f"""{DAY_KEY} AS date, year(from_ts)::INT AS year, month(from_ts)::INT AS month,
    day(from_ts)::INT AS day, hour(from_ts)::INT AS hour, dayname(from_ts) AS weekday"""

VALUE_SUMMARY = """avg(intensity_value) AS intensity_mean, max(intensity_value) AS intensity_max,
    count(intensity_value) AS interval_count"""

HISTORY = f"""
history AS (
    SELECT *, coalesce(intensity_actual, intensity_forecast) AS intensity_value
    FROM (
        SELECT row_id, series_id, {utc_sql("from_ts")} AS from_ts, {utc_sql("to_ts")} AS to_ts,
            if(isfinite(intensity_actual), intensity_actual, NULL) AS intensity_actual,
            if(isfinite(intensity_forecast), intensity_forecast, NULL) AS intensity_forecast,
            ingestion_ts
        FROM bronze_intervals)),
intervals AS (
    SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY row_id) = 1),
slots AS (
    SELECT *, epoch_us(from_ts) // 1800000000 AS slot FROM intervals
    WHERE to_ts = from_ts + INTERVAL 30 MINUTE AND epoch_us(from_ts) % 1800000000 = 0)"""

READINGS = f"""
all_readings AS (
    SELECT reading_id, series_id, {utc_sql("received_at")} AS received_at, from_text, to_text,
        {time("from_text")} AS from_ts, {time("to_text")} AS to_ts,
        {number("intensity.actual")} AS intensity_actual,
        {number("intensity.forecast")} AS intensity_forecast,
        {number("intensity.basis")} AS intensity_basis
    FROM interval_readings),
readings AS (
    SELECT *, coalesce(intensity_actual, intensity_forecast) AS intensity_value,
        row_number() OVER (ORDER BY received_at, reading_id) AS arrival
    FROM (SELECT DISTINCT * FROM all_readings WHERE from_ts IS NOT NULL AND to_ts IS NOT NULL)),
first_readings AS (
    SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY arrival) = 1),
last_numbers AS (
    SELECT {KEY}, arg_max(intensity_actual, arrival) AS last_actual,
        arg_max(intensity_forecast, arrival) AS last_forecast
    FROM readings GROUP BY ALL)"""

RESPONSES = f"""
response_bodies AS ({_response_bodies_sql("interval_responses")}),
response_texts AS (
    SELECT *, record ->> '$.from' AS from_text, record ->> '$.to' AS to_text,
        record ->> '$.intensity.actual' AS actual, record ->> '$.intensity.forecast' AS forecast
    FROM (
        SELECT response_id, series_id, fetched_at, unnest(data) AS record,
            generate_subscripts(data, 1)::INT - 1 AS record_pos
        FROM (
            SELECT *, json_extract(doc, '$.data[*]') AS data
            FROM response_bodies WHERE body_verdict IS NULL))),
all_records AS (
    SELECT *, (from_text IS NOT NULL AND from_ts IS NULL)
        OR (to_text IS NOT NULL AND to_ts IS NULL) AS bad_time
    FROM (
        SELECT *, {time("from_text")} AS from_ts, {time("to_text")} AS to_ts,
            {number("actual")} AS intensity_actual, {number("forecast")} AS intensity_forecast
        FROM response_texts)),
records AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, response_id, record_pos) AS arrival
    FROM all_records
    WHERE response_id NOT IN (SELECT response_id FROM all_records WHERE bad_time)),
first_records AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY arrival) = 1)"""

SNAPSHOTS = f"""
snapshot_bodies AS ({_response_bodies_sql("factor_responses")}),
snapshot_records AS (
    SELECT snapshot_id, unnest(data) AS record, generate_subscripts(data, 1)::INT - 1 AS record_pos
    FROM (
        SELECT *, json_extract(doc, '$.data[*]') AS data
        FROM snapshot_bodies WHERE body_verdict IS NULL)),
members AS (
    SELECT *, {number("cell")} AS gco2_value
    FROM (
        SELECT snapshot_id, record_pos, {clean_name_sql("m.key")} AS fuel, m.value ->> '$' AS cell,
            m.type = 'VARCHAR' AS is_string
        FROM snapshot_records, json_each(record) m)),
clashing AS (
    SELECT snapshot_id FROM members GROUP BY snapshot_id, record_pos, fuel HAVING count(*) > 1),
snapshots AS (
    SELECT snapshot_id, series_id, fetched_at,
        json_array_length(doc, '$.data')::BIGINT AS record_count,
        row_number() OVER w AS place, lead(fetched_at) OVER w AS next_fetched_at
    FROM snapshot_bodies
    WHERE body_verdict IS NULL AND snapshot_id NOT IN (FROM clashing)
    WINDOW w AS (PARTITION BY series_id ORDER BY fetched_at, snapshot_id)),
latest_snapshots AS (SELECT * FROM snapshots WHERE next_fetched_at IS NULL),
listed AS (
    SELECT snapshot_id, fuel, arg_min(gco2_value, record_pos) AS gco2_value
    FROM members WHERE gco2_value IS NOT NULL GROUP BY ALL)"""


def bronze_merge_sql(batch: str) -> str:
    """Return a ``bronze`` CTE of the stored ``intervals`` plus the ``batch`` rows with new keys."""
    return f"""
bronze AS (
    SELECT *, coalesce(intensity_actual, intensity_forecast) AS intensity_value,
        {DAY_KEY} AS date_part
    FROM (
        SELECT * EXCLUDE (intensity_value), false AS added FROM intervals
        UNION ALL BY NAME
        SELECT COLUMNS(lambda c: c <> 'intensity_value'), {AUDIT_TIMESTAMP} AS ingestion_ts, true AS added
        FROM {batch})
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY added) = 1)"""


BRONZE_ROWS = f"SELECT {KEY}, intensity_actual, intensity_forecast, date_part, ingestion_ts FROM bronze"
