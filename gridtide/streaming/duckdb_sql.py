"""DuckDB SQL equivalents of each stream's final output, over the tables in the data directory."""

from gridtide.duckdb_sql import (
    BRONZE_ROWS,
    DAY_KEY,
    HISTORY,
    KEY,
    READINGS,
    RESPONSES,
    SNAPSHOTS,
    VALUE_SUMMARY,
    bronze_merge_sql,
    factor_level,
    intensity_level,
)

LOAD_INCREMENTAL_STREAM = f"""
WITH {HISTORY}, {RESPONSES}, {bronze_merge_sql("first_records")} {BRONZE_ROWS}
"""

STREAM_SILVER_DAILY = f"""
WITH {READINGS}
SELECT series_id, {DAY_KEY} AS date, {VALUE_SUMMARY},
    year(from_ts)::INT AS year, month(from_ts)::INT AS month
FROM first_readings GROUP BY ALL
"""

STREAM_CURRENT_INTENSITY = f"""
WITH {READINGS}
SELECT series_id, reading_id, from_ts, to_ts, intensity_actual,
    {intensity_level("intensity_actual")} AS intensity_level
FROM readings WHERE intensity_actual IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY from_ts DESC, arrival DESC) = 1
"""

STREAM_FACTOR_CATALOGUE = f"""
WITH {SNAPSHOTS}
SELECT series_id, fuel, snapshot_id, gco2_value, {factor_level("gco2_value")} AS factor_level
FROM latest_snapshots JOIN listed USING (snapshot_id)
"""

STREAM_LEVEL_DISTRIBUTION = f"""
WITH {READINGS}
SELECT series_id, {intensity_level("coalesce(last_actual, last_forecast)")} AS intensity_level,
    count(*) AS interval_count
FROM last_numbers GROUP BY ALL
"""

STREAM_FORECAST_SETTLEMENT = f"""
WITH {READINGS},
forecasts AS (
    SELECT {KEY}, arg_min(intensity_forecast, arrival) AS intensity_forecast,
        min(received_at) AS forecast_at
    FROM readings WHERE intensity_forecast IS NOT NULL AND received_at < from_ts GROUP BY ALL),
actuals AS (
    SELECT {KEY}, arg_min(intensity_actual, arrival) AS intensity_actual,
        min(received_at) AS settled_at
    FROM readings
    WHERE intensity_actual IS NOT NULL AND received_at BETWEEN to_ts AND to_ts + INTERVAL 24 HOUR
    GROUP BY ALL)
SELECT *, settled_at IS NOT NULL AS settled, intensity_forecast - intensity_actual AS forecast_error
FROM forecasts LEFT JOIN actuals USING ({KEY})
"""

STREAM_HIGH_ALERTS = f"""
WITH {READINGS},
hits AS (
    SELECT series_id, from_ts, max(intensity_actual) AS peak,
        from_ts > lag(from_ts) OVER (PARTITION BY series_id ORDER BY from_ts) + INTERVAL 60 MINUTE
            AS after_pause
    FROM readings WHERE intensity_actual > 300 GROUP BY series_id, from_ts)
SELECT series_id, min(from_ts) AS first_ts, max(from_ts) AS last_ts, count(*) AS hit_count,
    max(peak) AS peak_actual
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY series_id ORDER BY from_ts) AS alert
    FROM hits)
GROUP BY series_id, alert
"""

STREAM_FETCH_HEALTH = f"""
WITH {RESPONSES}
SELECT window_from, window_from + INTERVAL 6 HOUR AS window_to, count(*) AS attempt_count,
    count(*) FILTER (http_status IS NULL) AS timeout_count,
    count(*) FILTER (http_status >= 400) AS error_count,
    count(*) FILTER (attempt > 1) AS retry_count,
    (timeout_count + error_count) / attempt_count AS failure_share
FROM (
    SELECT http_status, attempt, date_trunc('hour', fetched_at) - to_hours(unnest(range(6)))
        AS window_from
    FROM response_bodies)
GROUP BY window_from
"""
