"""DuckDB SQL equivalents of this package's queries, run against the tables in the data directory."""

from gridtide.duckdb_sql import (
    HISTORY,
    KEY,
    NOW,
    READINGS,
    RESPONSES,
    SNAPSHOTS,
    utc_sql,
)
from gridtide.plans.duckdb_sql import INCREMENTAL_WINDOW, LOADED_BRONZE

VALIDATE_RESPONSES = f"""
WITH {RESPONSES},
counts AS (
    SELECT response_id, count(record) AS record_count, count(*) FILTER (bad_time) AS bad_time_count,
        count(record) - count(coalesce(intensity_actual, intensity_forecast)) AS no_value_count
    FROM response_bodies LEFT JOIN all_records USING (response_id)
    WHERE coalesce(body_verdict, 'empty') = 'empty' GROUP BY ALL)
SELECT response_id, series_id,
    coalesce(body_verdict, if(bad_time_count > 0, 'bad_time', 'ok')) AS verdict,
    record_count, bad_time_count, no_value_count
FROM response_bodies LEFT JOIN counts USING (response_id)
"""

VALIDATE_FACTOR_RESPONSES = f"""
WITH {SNAPSHOTS},
counts AS (
    SELECT snapshot_id, coalesce(json_array_length(doc, '$.data'), 0)::BIGINT AS record_count,
        count(DISTINCT fuel) AS fuel_count, count(fuel) - count(gco2_value) AS bad_value_count
    FROM snapshot_bodies LEFT JOIN members USING (snapshot_id)
    WHERE coalesce(body_verdict, 'empty') = 'empty' GROUP BY ALL)
SELECT snapshot_id, series_id,
    coalesce(body_verdict, if(snapshot_id IN (FROM clashing), 'name_clash', 'ok')) AS verdict,
    record_count, fuel_count, bad_value_count
FROM snapshot_bodies LEFT JOIN counts USING (snapshot_id)
"""

REQUEST_RETRY_OUTCOMES = f"""
WITH {RESPONSES}
SELECT series_id, {utc_sql("requested_from")} AS requested_from, {utc_sql("requested_to")} AS requested_to,
    count(*) AS attempt_count,
    min(attempt) FILTER (http_status < 400 AND json_type(doc) = 'OBJECT') AS good_attempt,
    CASE WHEN good_attempt = 1 THEN 'first_try' WHEN good_attempt IS NOT NULL THEN 'retried'
        WHEN attempt_count >= 3 THEN 'gave_up' ELSE 'pending' END AS outcome,
    max(fetched_at) AS last_fetched_at
FROM response_bodies GROUP BY 1, 2, 3
"""

PAYLOAD_FIELD_CENSUS = f"""
WITH RECURSIVE {RESPONSES},
nodes(arrival, field_path, node) AS (
    SELECT arrival, NULL::VARCHAR, record FROM records
    UNION ALL
    SELECT arrival, concat_ws('.', field_path, name), node -> ('$.' || to_json(name))
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes WHERE json_type(node) = 'OBJECT'))
SELECT field_path,
    CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
    count(DISTINCT arrival) AS record_count, count(DISTINCT series_id) AS series_count,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes JOIN records USING (arrival) WHERE json_type(node) <> 'OBJECT' GROUP BY 1, 2
"""

DUPLICATE_KEY_CONFLICTS = f"""
WITH {HISTORY}
SELECT {KEY}, count(*) AS row_count,
    count(DISTINCT [intensity_actual, intensity_forecast]) AS variant_count,
    min(row_id) AS kept_row_id, first(intensity_value ORDER BY row_id) AS kept_value,
    min(intensity_value) AS value_min, max(intensity_value) AS value_max,
    first(intensity_actual ORDER BY row_id) IS NULL AND count(intensity_actual) > 0 AS actual_lost
FROM history GROUP BY {KEY} HAVING count(*) > 1
"""

INTERVAL_GAPS = f"""
WITH {HISTORY}
SELECT *, (epoch_us(gap_to) - epoch_us(gap_from)) / 6e7 AS gap_minutes
FROM (
    SELECT series_id, max(to_ts) OVER (PARTITION BY series_id ORDER BY from_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_from, from_ts AS gap_to
    FROM intervals WHERE from_ts < to_ts)
WHERE gap_from < gap_to
"""

IRREGULAR_INTERVALS = f"""
WITH {HISTORY},
faults AS (
    SELECT {KEY}, CASE WHEN from_ts IS NULL OR to_ts IS NULL THEN 'no_time'
        WHEN to_ts <= from_ts THEN 'not_forward'
        WHEN to_ts <> from_ts + INTERVAL 30 MINUTE THEN 'wrong_length'
        WHEN epoch_us(from_ts) % 1800000000 <> 0 THEN 'off_grid' END AS fault, count(*) AS row_count
    FROM history GROUP BY ALL)
SELECT *, (
    SELECT count(*) FROM intervals o
    WHERE o.series_id = f.series_id AND greatest(o.from_ts, f.from_ts) < least(o.to_ts, f.to_ts)
        AND o.from_ts < o.to_ts AND f.from_ts < f.to_ts
        AND (o.from_ts <> f.from_ts OR o.to_ts <> f.to_ts)) AS overlap_count
FROM faults f WHERE fault IS NOT NULL
"""

DAILY_COMPLETENESS = f"""
WITH {HISTORY},
dated AS (SELECT *, from_ts::DATE AS date FROM slots),
calendar AS (
    SELECT series_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM dated GROUP BY series_id)
SELECT series_id, date, count(intensity_actual) AS actual_count,
    count(intensity_value) - count(intensity_actual) AS forecast_only_count,
    count(slot) - count(intensity_value) AS blank_count, 48 - count(slot) AS missing_count
FROM calendar LEFT JOIN dated USING (series_id, date) GROUP BY ALL
"""

STUCK_READINGS = f"""
WITH {HISTORY}
SELECT series_id, min(from_ts) AS run_from, max(to_ts) AS run_to, count(*) AS slot_count,
    intensity_actual
FROM (
    SELECT *,
        slot - row_number() OVER (PARTITION BY series_id, intensity_actual ORDER BY slot) AS run
    FROM slots WHERE intensity_actual IS NOT NULL)
GROUP BY series_id, intensity_actual, run HAVING count(*) >= 6
"""

INTENSITY_OUTLIERS = f"""
WITH {HISTORY},
quartiles AS (
    SELECT series_id, quantile_cont(intensity_value, 0.25) AS q1,
        quantile_cont(intensity_value, 0.75) AS q3
    FROM intervals GROUP BY ALL)
SELECT {KEY}, intensity_value, q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence, if(intensity_value < lower_fence, 'below', 'above') AS side
FROM intervals JOIN quartiles USING (series_id)
WHERE intensity_value NOT BETWEEN lower_fence AND upper_fence
"""

INTERVAL_REVISION_HISTORY = f"""
WITH {READINGS},
changes AS (
    SELECT *, [intensity_actual, intensity_forecast] IS DISTINCT FROM
        lag([intensity_actual, intensity_forecast]) OVER (PARTITION BY {KEY} ORDER BY arrival)
        AS new
    FROM readings),
numbered AS (
    SELECT *, count(*) FILTER (new) OVER (PARTITION BY {KEY} ORDER BY arrival) AS version_no
    FROM changes)
SELECT *, lead(valid_from) OVER (PARTITION BY {KEY} ORDER BY version_no) AS valid_to
FROM (
    SELECT {KEY}, version_no, intensity_actual, intensity_forecast, count(*) AS reading_count,
        min(received_at) AS valid_from
    FROM numbered GROUP BY ALL)
"""

DAILY_AS_KNOWN_THEN = f"""
WITH {READINGS}
SELECT series_id, from_ts::DATE AS date, count(earlier) AS count_then, avg(earlier) AS mean_then,
    count(latest) AS count_final, avg(latest) AS mean_final
FROM (
    SELECT {KEY}, last(intensity_value ORDER BY arrival) AS latest,
        last(intensity_value ORDER BY arrival)
            FILTER (received_at <= TIMESTAMP '2024-04-06') AS earlier
    FROM readings GROUP BY ALL)
GROUP BY ALL
"""

RECONCILE_FEED_WITH_BRONZE = f"""
WITH {HISTORY}, {READINGS}
SELECT series_id, from_ts::DATE AS date, count(*) FILTER (delivered IS NULL) AS stored_only,
    count(*) FILTER (row_id IS NULL) AS feed_only,
    count(row_id) FILTER (intensity_actual IS NULL AND last_actual IS NOT NULL) AS actual_missed,
    count(*) FILTER (intensity_actual <> last_actual) AS actual_differs,
    count(*) - stored_only - feed_only - actual_missed - actual_differs AS agreeing
FROM (FROM intervals WHERE from_ts IS NOT NULL AND to_ts IS NOT NULL)
FULL JOIN (SELECT *, true AS delivered FROM last_numbers) USING ({KEY})
GROUP BY 1, 2
"""

ARRIVAL_DELAY_PROFILE = f"""
WITH {READINGS}
SELECT series_id, count(delay) AS settled_count, count(*) - count(delay) AS unsettled_count,
    quantile_cont(delay, 0.5) AS delay_p50, quantile_cont(delay, 0.95) AS delay_p95,
    max(delay) AS delay_max
FROM (
    SELECT series_id,
        (epoch_us(min(received_at) FILTER (intensity_actual IS NOT NULL)) - epoch_us(to_ts)) / 6e7
            AS delay
    FROM readings GROUP BY {KEY})
GROUP BY ALL
"""

EXACT_DELIVERY_VOLUME = f"""
WITH {READINGS}
SELECT received_at::DATE AS received_date, count(*) AS row_count,
    count(DISTINCT ({KEY})) AS interval_count, count(DISTINCT series_id) AS series_count
FROM all_readings WHERE from_ts IS NOT NULL AND to_ts IS NOT NULL GROUP BY ROLLUP (1)
"""

REQUEST_PLAN = f"""
WITH ranges(series_id, reason, start, stop) AS (
    SELECT series_id, 'due', window_from, window_to FROM ({INCREMENTAL_WINDOW})
    UNION ALL SELECT series_id, 'gap', gap_from, least(gap_to, {NOW}) FROM ({INTERVAL_GAPS}))
SELECT series_id, reason, request_from, least(request_from + INTERVAL 7 DAY, stop) AS request_to
FROM (SELECT *, unnest(range(start, stop, INTERVAL 7 DAY)) AS request_from FROM ranges)
"""

STALE_SILVER_DAYS = f"""
WITH {LOADED_BRONZE}
SELECT series_id, date_part AS date, if(bool_and(added), 'missing', 'outdated') AS problem,
    if(bool_and(added), NULL, count(intensity_value) FILTER (NOT added)) AS silver_count,
    count(intensity_value) AS bronze_count
FROM bronze GROUP BY 1, 2 HAVING silver_count IS DISTINCT FROM bronze_count
"""
