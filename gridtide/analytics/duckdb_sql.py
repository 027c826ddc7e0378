"""DuckDB SQL equivalents of this package's queries, run against the data directory's tables."""

from gridtide.duckdb_sql import (
    HISTORY,
    KEY,
    READINGS,
    SNAPSHOTS,
    VALUE_SUMMARY,
    clean_name_sql,
    intensity_level,
    number,
)

_DAILY_MEANS = f"""{HISTORY},
days AS (
    SELECT series_id, from_ts::DATE AS date, avg(intensity_value) AS intensity_mean
    FROM intervals WHERE from_ts IS NOT NULL AND intensity_value IS NOT NULL GROUP BY ALL)"""

_AREA_INTERVALS = f"""{HISTORY},
placed AS (
    SELECT *, year(from_ts)::INT AS year, month(from_ts)::INT AS month
    FROM intervals LEFT JOIN grid_series USING (series_id)
    WHERE from_ts IS NOT NULL AND intensity_value IS NOT NULL)"""

_FACTORS = f"""
factors AS (
    SELECT * FROM (
        SELECT entry_id, series_id, {clean_name_sql("fuel")} AS fuel, {number("gco2perkwh")} AS factor
        FROM factor_entries)
    WHERE fuel <> '' QUALIFY entry_id = max(entry_id) OVER (PARTITION BY series_id, fuel))"""

ROLLING_DAY_MEAN = f"""
WITH {HISTORY}
SELECT series_id, from_ts, intensity_value, count(intensity_value) OVER w AS rolling_count,
    avg(intensity_value) OVER w AS rolling_mean, max(intensity_value) OVER w AS rolling_max
FROM slots WINDOW w AS (PARTITION BY series_id ORDER BY slot RANGE 47 PRECEDING)
"""

CLEANEST_WINDOW = f"""
WITH {HISTORY},
candidates AS (
    SELECT series_id, min(from_ts)::DATE AS date, min(from_ts) AS window_from,
        max(to_ts) AS window_to, avg(intensity_value) AS window_mean
    FROM (SELECT *, slot - unnest([0, 1, 2, 3]) AS first_slot FROM slots)
    GROUP BY series_id, first_slot HAVING count(intensity_value) = 4)
SELECT *, count(*) OVER (PARTITION BY series_id, date) AS candidate_count FROM candidates
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY window_mean, window_from) = 1
"""

HIGH_INTENSITY_EPISODES = f"""
WITH {HISTORY}
SELECT series_id, min(from_ts) AS episode_from, max(to_ts) AS episode_to, count(*) AS slot_count,
    avg(intensity_value) AS intensity_mean, max(intensity_value) AS intensity_max,
    first(from_ts ORDER BY intensity_value DESC, from_ts) AS peak_ts
FROM (
    SELECT *, slot - row_number() OVER (PARTITION BY series_id ORDER BY slot) AS episode
    FROM slots WHERE intensity_value > 200)
GROUP BY series_id, episode
"""

LEVEL_TRANSITIONS = f"""
WITH {HISTORY}
SELECT *, transition_count / sum(transition_count) OVER (PARTITION BY series_id, from_level)
    AS transition_share
FROM (
    SELECT a.series_id, {intensity_level("a.intensity_value")} AS from_level,
        {intensity_level("b.intensity_value")} AS to_level, count(*) AS transition_count
    FROM slots a JOIN slots b ON a.series_id = b.series_id AND a.to_ts = b.from_ts GROUP BY ALL)
"""

FILL_SHORT_GAPS = f"""
WITH {HISTORY},
known AS (
    SELECT series_id, slot, intensity_value AS v FROM slots WHERE intensity_value IS NOT NULL),
grid AS (
    SELECT series_id, unnest(generate_series(min(slot), max(slot))) AS slot
    FROM known GROUP BY series_id)
SELECT g.series_id, make_timestamp(g.slot * 1800000000) AS from_ts,
    CASE WHEN a.slot = b.slot THEN a.v
        WHEN b.slot - a.slot <= 5 THEN a.v + (b.v - a.v) * (g.slot - a.slot) / (b.slot - a.slot)
        END AS intensity_value,
    CASE WHEN a.slot = b.slot THEN 'reported' WHEN b.slot - a.slot <= 5 THEN 'interpolated'
        ELSE 'missing' END AS origin
FROM grid g
ASOF JOIN known a ON a.series_id = g.series_id AND a.slot <= g.slot
ASOF JOIN known b ON b.series_id = g.series_id AND b.slot >= g.slot
"""

SMOOTHED_INTENSITY = f"""
WITH RECURSIVE {HISTORY},
numbered AS MATERIALIZED (
    SELECT series_id, from_ts, intensity_value,
        row_number() OVER (PARTITION BY series_id ORDER BY slot) AS place
    FROM slots WHERE intensity_value IS NOT NULL),
levels AS (
    SELECT *, intensity_value AS smoothed_value FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, 0.1 * n.intensity_value + 0.9 * smoothed_value
    FROM levels l JOIN numbered n ON n.series_id = l.series_id AND n.place = l.place + 1)
SELECT * EXCLUDE (place) FROM levels
"""

REGRID_INTERVALS = f"""
WITH {HISTORY},
shares AS (
    SELECT *, (epoch_us(least(to_ts, cell + INTERVAL 30 MINUTE))
        - epoch_us(greatest(from_ts, cell))) / 6e7 AS minutes
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 30 MINUTE, from_ts), to_ts, INTERVAL 30 MINUTE))
            AS cell
        FROM intervals WHERE from_ts < to_ts AND intensity_value IS NOT NULL))
SELECT series_id, cell AS from_ts, sum(intensity_value * minutes) / sum(minutes) AS intensity_value,
    sum(minutes) AS reported_minutes, count(*) AS interval_count
FROM shares GROUP BY series_id, cell
"""

HOUR_WEEKDAY_PROFILE = f"""
WITH {HISTORY}
SELECT series_id, dayname(from_ts) AS weekday, hour(from_ts)::INT AS hour, {VALUE_SUMMARY},
    avg((intensity_value <= 100)::INT) AS low_share
FROM intervals WHERE from_ts IS NOT NULL GROUP BY ALL
"""

DAILY_TREND = f"""
WITH {_DAILY_MEANS}
SELECT d.*, d.intensity_mean - max(e.intensity_mean) FILTER (e.date = d.date - 1) AS day_change,
    d.intensity_mean - max(e.intensity_mean) FILTER (e.date = d.date - 7) AS week_change,
    avg(e.intensity_mean) FILTER (e.date > d.date - 7) AS week_mean
FROM days d JOIN days e ON e.series_id = d.series_id AND e.date BETWEEN d.date - 7 AND d.date
GROUP BY 1, 2, 3
"""

DAILY_SERIES_RANKING = f"""
WITH {_DAILY_MEANS},
ranked AS (
    SELECT date, series_id, intensity_mean,
        rank() OVER (PARTITION BY date ORDER BY intensity_mean) AS day_rank,
        count(*) OVER (PARTITION BY date) AS series_count
    FROM days)
SELECT r.*, r.day_rank - p.day_rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.series_id = r.series_id AND p.date = r.date - 1
"""

DURATION_CURVE = f"""
WITH {HISTORY}
SELECT series_id, threshold, count(*) FILTER (intensity_value > threshold) AS above_count,
    above_count / count(*) AS above_share
FROM (SELECT *, unnest(generate_series(0, 600, 25))::INT AS threshold FROM intervals)
WHERE intensity_value IS NOT NULL GROUP BY 1, 2
"""

AREA_CALENDAR_ROLLUP = f"""
WITH {_AREA_INTERVALS}
SELECT CASE grouping(area, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'area'
        ELSE 'total' END AS grain,
    area, year, month, count(DISTINCT series_id) AS series_count, {VALUE_SUMMARY}
FROM placed GROUP BY ROLLUP (area, year, month) HAVING count(*) > 0
"""

PEAK_INTERVALS = f"""
WITH {_AREA_INTERVALS}
SELECT area, year, month, row_number() OVER (
        PARTITION BY area, year, month ORDER BY intensity_value DESC, row_id) AS position,
    {KEY}, intensity_value
FROM placed QUALIFY position <= 10
"""

AREA_MONTH_VALUES = f"""
WITH {_AREA_INTERVALS}
SELECT area, year, month, list(intensity_value ORDER BY intensity_value) AS ordered
FROM placed GROUP BY ALL
"""

AREA_CORRELATION = f"""
WITH {HISTORY},
known AS (
    SELECT series_id, area, slot, intensity_value AS v
    FROM slots JOIN grid_series USING (series_id) WHERE intensity_value IS NOT NULL),
paired AS (
    SELECT a.*, avg(b.v) AS peer_mean
    FROM known a JOIN known b ON a.area = b.area AND a.slot = b.slot AND a.series_id <> b.series_id
    GROUP BY ALL)
SELECT series_id, area, count(*) AS pair_count, avg(abs(v - peer_mean)) AS mean_distance,
    CASE WHEN min(v) < max(v) AND min(peer_mean) < max(peer_mean)
        THEN corr(v, peer_mean) END AS correlation
FROM paired GROUP BY ALL
"""

LOCAL_DAY_SUMMARY = f"""
WITH {HISTORY},
zoned AS (
    SELECT series_id, from_ts, intensity_value, coalesce(z.name, 'UTC') AS time_zone
    FROM intervals LEFT JOIN grid_series g USING (series_id)
    LEFT JOIN pg_timezone_names() z ON z.name = g.time_zone
    WHERE from_ts IS NOT NULL)
SELECT series_id, local_date, time_zone,
    (epoch(timezone(time_zone, (local_date + 1)::TIMESTAMP))
        - epoch(timezone(time_zone, local_date::TIMESTAMP))) / 3600 AS day_hours, {VALUE_SUMMARY}
FROM (SELECT *, timezone(time_zone, timezone('UTC', from_ts))::DATE AS local_date FROM zoned)
GROUP BY ALL
"""

FORECAST_ACCURACY = f"""
WITH {HISTORY}
SELECT series_id, year(from_ts)::INT AS year, month(from_ts)::INT AS month, count(*) AS pair_count,
    avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    avg(({intensity_level("intensity_actual")} = {intensity_level("intensity_forecast")})::INT)
        AS level_match_share
FROM (SELECT *, intensity_forecast - intensity_actual AS error FROM intervals)
WHERE from_ts IS NOT NULL AND error IS NOT NULL GROUP BY ALL
"""

FORECAST_ERROR_BY_LEAD = f"""
WITH {READINGS}
SELECT (epoch_us(from_ts) - epoch_us(received_at)) // 3600000000 AS lead_hours,
    count(*) AS forecast_count, count(DISTINCT series_id) AS series_count,
    avg(intensity_forecast - last_actual) AS bias, avg(abs(intensity_forecast - last_actual)) AS mae
FROM readings JOIN last_numbers USING ({KEY})
WHERE received_at < from_ts AND intensity_forecast IS NOT NULL AND last_actual IS NOT NULL
GROUP BY ALL
"""

LOAD_SHIFT_SAVINGS = f"""
WITH {HISTORY},
candidates AS (
    SELECT series_id, min(from_ts) AS start, avg(intensity_forecast) AS forecast,
        CASE WHEN count(intensity_actual) = 4 THEN avg(intensity_actual) END AS actual
    FROM (SELECT *, slot - unnest([0, 1, 2, 3]) AS first_slot FROM slots)
    GROUP BY series_id, first_slot HAVING count(intensity_forecast) = 4)
SELECT series_id, start::DATE AS date, first(start ORDER BY forecast, start) AS chosen_from,
    first(actual ORDER BY forecast, start) AS chosen_mean, avg(actual) - chosen_mean AS saving,
    chosen_mean - min(actual) AS regret
FROM candidates GROUP BY 1, 2
"""

FACTOR_PIVOT = f"""
WITH {_FACTORS}
SELECT series_id, max(factor) FILTER (fuel = 'biomass') AS biomass,
    max(factor) FILTER (fuel = 'coal') AS coal,
    max(factor) FILTER (fuel = 'gas (peak)') AS gas_peak,
    max(factor) FILTER (fuel = 'link no. 2') AS link_no_2,
    max(factor) FILTER (fuel = 'solar') AS solar, max(factor) FILTER (fuel = 'wind') AS wind,
    count(*) AS fuel_count
FROM factors GROUP BY ALL
"""

FACTOR_SPREAD = f"""
WITH {_FACTORS}
SELECT fuel, min(factor) AS factor_min, median(factor) AS factor_median, max(factor) AS factor_max,
    count(*) FILTER (factor <= 150) AS low_count,
    count(*) FILTER (factor > 150 AND factor <= 400) AS medium_count,
    count(*) FILTER (factor > 400) AS high_count, count(*) FILTER (factor IS NULL) AS unknown_count
FROM factors GROUP BY ALL
"""

FACTOR_HISTORY = f"""
WITH {SNAPSHOTS}
SELECT series_id, fuel,
    row_number() OVER (PARTITION BY series_id, fuel ORDER BY min(place)) AS version_no, gco2_value,
    count(*) AS snapshot_count, min(fetched_at) AS valid_from,
    last(next_fetched_at ORDER BY place) AS valid_to
FROM (
    SELECT *,
        place - row_number() OVER (PARTITION BY series_id, fuel, gco2_value ORDER BY place) AS run
    FROM snapshots JOIN listed USING (snapshot_id))
GROUP BY series_id, fuel, gco2_value, run
"""

FUELS_CLEANER_THAN_GRID = f"""
WITH {_DAILY_MEANS}, {SNAPSHOTS},
in_force AS (
    SELECT d.*, arg_max(snapshot_id, place) AS snapshot_id
    FROM days d LEFT JOIN snapshots s ON s.series_id = d.series_id AND fetched_at < date + 1
    GROUP BY ALL)
SELECT series_id, date, intensity_mean, snapshot_id,
    CASE WHEN snapshot_id IS NOT NULL THEN count(fuel) END AS fuel_count,
    CASE WHEN snapshot_id IS NOT NULL
        THEN count(*) FILTER (gco2_value < intensity_mean) END AS cleaner_count
FROM in_force LEFT JOIN listed USING (snapshot_id) GROUP BY 1, 2, 3, 4
"""
