"""DuckDB SQL equivalents of this package's queries, run against the tables in the data folder."""

from gridtide.duckdb_sql import (
    BRONZE_ROWS,
    CALENDAR,
    DAY_KEY,
    HISTORY,
    KEY,
    NOW,
    READINGS,
    RESPONSES,
    SNAPSHOTS,
    AUDIT_TIMESTAMP,
    VALUE_SUMMARY,
    bronze_merge_sql,
    factor_level,
    intensity_level,
    number,
    time,
)

LOADED_BRONZE = f"""{HISTORY}, {RESPONSES},
due AS (
    SELECT r.* FROM first_records r
    LEFT JOIN (SELECT series_id, max(from_ts) AS mark FROM history GROUP BY ALL) USING (series_id)
    WHERE from_ts >= coalesce(mark + INTERVAL 30 MINUTE, {NOW} - INTERVAL 7 DAY)
        AND from_ts < {NOW}),
{bronze_merge_sql("due")}"""

_LEVEL = intensity_level("intensity_value")

_STATISTICS = """count(intensity_value) AS value_count, avg(intensity_value) AS value_mean,
    stddev_samp(intensity_value) AS value_std, min(intensity_value) AS value_min,
    quantile_cont(intensity_value, 0.25) AS p25, quantile_cont(intensity_value, 0.5) AS p50,
    quantile_cont(intensity_value, 0.75) AS p75, max(intensity_value) AS value_max"""

SCAN_INTERVAL_RANGE = f"""
WITH {RESPONSES}
SELECT response_id, record_pos, {KEY}, intensity_actual, intensity_forecast,
    CASE WHEN json_type(record, '$.intensity.basis') = 'VARCHAR'
        THEN record ->> '$.intensity.basis' END AS intensity_basis
FROM records WHERE from_ts >= TIMESTAMP '2024-03-25' AND from_ts < TIMESTAMP '2024-04-08'
"""

SCAN_FACTOR_SNAPSHOT = f"""
WITH {SNAPSHOTS}
SELECT snapshot_id, series_id, fetched_at, record_pos, fuel, gco2_value
FROM snapshots JOIN members USING (snapshot_id)
"""

INCREMENTAL_WINDOW = f"""
WITH {HISTORY},
marks AS (
    SELECT series_id, max(from_ts) AS mark_ts,
        coalesce(max(from_ts) + INTERVAL 30 MINUTE, {NOW} - INTERVAL 7 DAY) AS start
    FROM grid_series FULL JOIN history USING (series_id) GROUP BY ALL)
SELECT series_id, mark_ts, mark_ts IS NULL AS first_run,
    CASE WHEN start < {NOW} THEN start END AS window_from,
    CASE WHEN start < {NOW} THEN {NOW} END AS window_to
FROM marks
"""

TYPE_READINGS_STRICT = f"""
WITH {READINGS}
SELECT DISTINCT reading_id, {KEY}, intensity_actual, intensity_forecast, intensity_basis,
    {DAY_KEY} AS date_part, {AUDIT_TIMESTAMP} AS ingestion_ts
FROM all_readings
WHERE (from_text IS NULL OR from_ts IS NOT NULL) AND (to_text IS NULL OR to_ts IS NOT NULL)
"""

TYPE_FACTOR_ENTRIES = f"""
SELECT * REPLACE ({number("gco2_margin")} AS gco2_margin, {number("gco2perkwh")} AS gco2perkwh,
    {number("lifecycle_gco2perkwh")} AS lifecycle_gco2perkwh, {AUDIT_TIMESTAMP} AS ingestion_ts)
FROM factor_entries
"""

LOAD_INCREMENTAL = f"WITH {LOADED_BRONZE} {BRONZE_ROWS}"

LOAD_FIRST_RUN = f"""
WITH {RESPONSES}
SELECT {KEY}, intensity_actual, intensity_forecast, {DAY_KEY} AS date_part,
    '2024-04-08T12:10:00+00:00' AS ingestion_ts
FROM first_records
WHERE from_ts >= TIMESTAMP '2024-04-01 12:10:00' AND from_ts < TIMESTAMP '2024-04-08 12:10:00'
"""

LOAD_FULL_FACTORS = f"""
WITH {SNAPSHOTS}
SELECT series_id, snapshot_id, record_pos, fuel AS column_name, gco2_value AS number_value,
    CASE WHEN gco2_value IS NULL THEN cell END AS text_value, {AUDIT_TIMESTAMP} AS ingestion_ts
FROM latest_snapshots JOIN members USING (snapshot_id)
WHERE gco2_value IS NOT NULL OR (is_string AND fuel NOT LIKE '%gco2%')
"""

RUN_EXTRACTION = f"""
WITH {LOADED_BRONZE}, {SNAPSHOTS}
SELECT series_id, count(added) AS interval_rows, count(*) FILTER (added) AS added_rows,
    max(from_ts) AS mark_ts, max(snapshot_id) AS snapshot_id,
    coalesce(max(record_count), 0) AS catalogue_rows
FROM bronze FULL JOIN latest_snapshots USING (series_id) GROUP BY ALL
"""

CATCH_UP_SCHEDULED_LOADS = f"""
WITH RECURSIVE {RESPONSES},
runs(series_id, now, mark) AS (
    SELECT DISTINCT series_id, TIMESTAMP '2024-04-01 12:00:00', NULL::TIMESTAMP FROM records
    UNION ALL
    SELECT runs.series_id, now + INTERVAL 1 DAY, coalesce(max(from_ts), mark)
    FROM runs LEFT JOIN records r ON r.series_id = runs.series_id AND fetched_at <= now
        AND from_ts < now AND from_ts >= coalesce(mark + INTERVAL 30 MINUTE, now - INTERVAL 7 DAY)
    WHERE now < {NOW} GROUP BY runs.series_id, now, mark)
SELECT {KEY}, intensity_actual, intensity_forecast,
    strftime(now, '%Y-%m-%dT%H:%M:%S+00:00') AS ingestion_ts
FROM runs JOIN records USING (series_id)
WHERE fetched_at <= now AND from_ts < now
    AND from_ts >= coalesce(mark + INTERVAL 30 MINUTE, now - INTERVAL 7 DAY)
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY now, arrival) = 1
"""

UPSERT_KEEP_EXISTING = (
    f"WITH {HISTORY}, {READINGS}, {bronze_merge_sql('first_readings')} {BRONZE_ROWS}"
)

UPSERT_NEW_COLUMNS = f"""
WITH {HISTORY}, {RESPONSES}, {bronze_merge_sql("first_records")}
SELECT {KEY}, intensity_actual, intensity_forecast, {number("spread")} AS intensity_spread,
    {number("basis")} AS intensity_basis, record ->> '$.source.method' AS source_method
FROM (
    SELECT *, record ->> '$.intensity.spread' AS spread, record ->> '$.intensity.basis' AS basis
    FROM bronze)
"""

UPSERT_REVISIONS = f"""
WITH {HISTORY}, {READINGS}
SELECT {KEY}, coalesce(last_actual, i.intensity_actual) AS intensity_actual,
    coalesce(last_forecast, i.intensity_forecast) AS intensity_forecast,
    CASE WHEN row_id IS NULL THEN 'inserted'
        WHEN coalesce(last_actual, i.intensity_actual) IS DISTINCT FROM i.intensity_actual
            OR coalesce(last_forecast, i.intensity_forecast) IS DISTINCT FROM i.intensity_forecast
        THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM intervals i FULL JOIN last_numbers USING ({KEY})
"""

BACKFILL_MISSED_INTERVALS = f"""
WITH {HISTORY}, {READINGS}
SELECT {KEY}, reading_id, intensity_actual, intensity_forecast,
    (epoch_us(mark) - epoch_us(from_ts)) / 6e7 AS minutes_behind
FROM first_readings ANTI JOIN history USING ({KEY})
JOIN (SELECT series_id, max(from_ts) AS mark FROM history GROUP BY ALL) USING (series_id)
WHERE from_ts <= mark
"""

SILVER_FROM_TEXT = f"""
WITH {READINGS}
SELECT {KEY}, reading_id, {CALENDAR},
    coalesce(intensity_actual, intensity_forecast) AS intensity_value, {_LEVEL} AS intensity_level
FROM all_readings
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY received_at, reading_id) = 1
"""

REFRESH_INTENSITY = f"""
WITH {HISTORY}
SELECT {KEY}, intensity_actual, intensity_forecast, ingestion_ts, {CALENDAR}, intensity_value,
    {_LEVEL} AS intensity_level, {AUDIT_TIMESTAMP} AS processed_ts
FROM intervals
"""

DAILY_INTENSITY = f"""
WITH {HISTORY}
SELECT series_id, {DAY_KEY} AS date, {VALUE_SUMMARY},
    year(from_ts)::INT AS year, month(from_ts)::INT AS month
FROM intervals GROUP BY ALL
"""

REFRESH_INTENSITY_DAILY = (
    f"SELECT *, {AUDIT_TIMESTAMP} AS processed_ts FROM ({DAILY_INTENSITY})"
)

REFRESH_FACTORS = f"""
SELECT *, {factor_level("gco2perkwh")} AS factor_level,
    row_number() OVER (PARTITION BY series_id ORDER BY gco2perkwh NULLS LAST, entry_id) AS position,
    {AUDIT_TIMESTAMP} AS processed_ts
FROM (SELECT * REPLACE ({number("gco2perkwh")} AS gco2perkwh) FROM factor_entries)
"""

REFRESH_FACTORS_WIDE = f"""
SELECT * REPLACE (if(isnan(gas_baseload), NULL, gas_baseload) AS gas_baseload,
    if(isnan(gas_peak), NULL, gas_peak) AS gas_peak), {AUDIT_TIMESTAMP} AS processed_ts
FROM factor_sheets
"""

REFRESH_SILVER_INCREMENTAL = f"""
WITH {HISTORY}, {READINGS}, {bronze_merge_sql("first_readings")}
SELECT series_id, date_part AS date, {VALUE_SUMMARY}, count(*) FILTER (added) AS added_count
FROM bronze GROUP BY ALL
"""

ROLLBACK_BAD_LOADS = f"""
WITH {HISTORY},
judged AS (
    SELECT *, {DAY_KEY} AS date,
        coalesce(({time("ingestion_ts")})::DATE = DATE '2024-04-05', false) AS faulty
    FROM history),
counted AS (
    SELECT * REPLACE (if(NOT faulty AND row_id = min(row_id) OVER (PARTITION BY {KEY}, faulty),
        intensity_value, NULL) AS intensity_value)
    FROM judged)
SELECT series_id, date, removed_rows, kept_rows,
    if(kept_rows > 0, interval_count, NULL) AS interval_count, intensity_mean, intensity_max
FROM (
    SELECT series_id, date, count(*) FILTER (faulty) AS removed_rows,
        count(*) FILTER (NOT faulty) AS kept_rows, {VALUE_SUMMARY}
    FROM counted GROUP BY ALL)
"""

RUN_PROCESSING = f"""
WITH {HISTORY}, days AS (SELECT DISTINCT series_id, from_ts::DATE FROM intervals)
SELECT 'bronze_intensity' AS table_name, count(*) AS row_count,
    count(DISTINCT series_id) AS series_count FROM history
UNION ALL SELECT 'silver_intensity', count(*), count(DISTINCT series_id) FROM intervals
UNION ALL SELECT 'silver_intensity_daily', count(*), count(DISTINCT series_id) FROM days
UNION ALL SELECT 'bronze_factors', count(*), count(DISTINCT series_id) FROM factor_entries
UNION ALL SELECT 'silver_factors', count(*), count(DISTINCT series_id) FROM factor_entries
"""

RUN_REPORTS = f"""
WITH {HISTORY}, days AS (SELECT DISTINCT series_id, from_ts::DATE FROM intervals)
SELECT 'rows' AS report, 'intensity' AS label, count(*)::DOUBLE AS figure FROM intervals
UNION ALL SELECT 'rows', 'intensity_daily', count(*) FROM days
UNION ALL SELECT 'rows', 'factors', count(*) FROM factor_sheets
UNION ALL SELECT 'levels', {_LEVEL}, count(*) FROM intervals GROUP BY 2
UNION ALL SELECT 'describe', unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']),
    unnest([value_count, value_mean, value_std, value_min, p25, p50, p75, value_max])
FROM (SELECT {_STATISTICS} FROM intervals)
"""

RUN_LAKE_END_TO_END = f"""
WITH {LOADED_BRONZE}, {SNAPSHOTS},
points AS (
    SELECT 'daily' AS chart, series_id, date_part AS label, avg(intensity_value) AS figure
    FROM bronze WHERE from_ts IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'levels', series_id, {_LEVEL}, count(*) FROM bronze GROUP BY ALL
    UNION ALL SELECT 'factors', series_id, fuel, gco2_value
    FROM latest_snapshots JOIN members USING (snapshot_id) WHERE gco2_value IS NOT NULL)
SELECT chart, series_id, row_number() OVER (
        PARTITION BY chart, series_id ORDER BY CASE WHEN chart = 'factors' THEN figure END, label
    ) AS position, label, figure
FROM points
"""

DESCRIBE_INTENSITY = f"""
WITH {HISTORY} SELECT series_id, {_STATISTICS} FROM intervals GROUP BY ROLLUP (series_id)
"""

SERIES_VALUES = f"""
WITH {HISTORY}
SELECT series_id,
    list(intensity_value ORDER BY intensity_value) FILTER (intensity_value IS NOT NULL) AS ordered
FROM intervals GROUP BY ROLLUP (series_id)
"""

PREVIEW_HEAD = f"""
WITH {HISTORY}
SELECT row_number() OVER (ORDER BY from_ts NULLS LAST, to_ts NULLS LAST, series_id) AS position,
    {KEY}, intensity_value, {_LEVEL} AS intensity_level
FROM intervals QUALIFY position <= 5
"""

VIEW_DAILY_SERIES = f"""
SELECT series_id, date::DATE AS date, intensity_mean,
    row_number() OVER (PARTITION BY series_id ORDER BY date NULLS LAST) AS position
FROM ({DAILY_INTENSITY})
"""

VIEW_LEVEL_DISTRIBUTION = f"""
WITH {HISTORY}
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY intensity_level) AS position
FROM (
    SELECT series_id, {_LEVEL} AS intensity_level, count(*) AS interval_count
    FROM intervals GROUP BY ALL)
"""

VIEW_FACTOR_RANKING = f"""
WITH texts AS (
    SELECT sheet_id, series_id, COLUMNS(* EXCLUDE (sheet_id, series_id, ingestion_ts))::VARCHAR
    FROM factor_sheets),
cells AS (
    SELECT sheet_id, series_id, fuel, {number("cell")} AS gco2_value FROM texts
    UNPIVOT INCLUDE NULLS (cell FOR fuel IN (COLUMNS(* EXCLUDE (sheet_id, series_id)))))
SELECT *, {factor_level("gco2_value")} AS factor_level,
    row_number() OVER (PARTITION BY sheet_id ORDER BY gco2_value NULLS LAST, fuel) AS position
FROM cells
"""
