"""DuckDB SQL equivalents of this package's exact queries, over the tables in the data directory."""

from gridtide.duckdb_sql import HISTORY

CLIPPED_BASELINE = f"""
WITH RECURSIVE {HISTORY},
passes(series_id, pass, v, total) AS (
    SELECT series_id, 0, intensity_value, count(*) OVER (PARTITION BY series_id)
    FROM intervals WHERE intensity_value IS NOT NULL
    UNION ALL
    SELECT series_id, pass + 1, v, total
    FROM (
        SELECT *, abs(v - avg(v) OVER w) > 3 * stddev_samp(v) OVER w AS extreme
        FROM passes WINDOW w AS (PARTITION BY series_id))
    QUALIFY bool_or(extreme) OVER (PARTITION BY series_id) AND NOT extreme)
SELECT series_id, pass AS round_count, total - count(*) AS removed_count, count(*) AS kept_count,
    avg(v) AS baseline_mean, stddev_samp(v) AS baseline_std
FROM passes GROUP BY series_id, pass, total
QUALIFY pass = max(pass) OVER (PARTITION BY series_id)
"""

FORECAST_CALIBRATION = f"""
WITH {HISTORY},
pairs AS (
    SELECT series_id, intensity_actual AS y, intensity_forecast AS x,
        row_number() OVER (PARTITION BY series_id ORDER BY slot)
            <= count(*) OVER (PARTITION BY series_id) * 4 // 5 AS trains
    FROM slots WHERE y BETWEEN 0 AND 1000 AND x BETWEEN 0 AND 1000),
lines AS (
    SELECT series_id, count(*) AS train_count, regr_intercept(y, x) AS intercept,
        regr_slope(y, x) AS slope
    FROM pairs WHERE trains GROUP BY ALL HAVING count(*) >= 24 AND min(x) < max(x))
SELECT series_id, train_count, count(*) AS test_count, intercept, slope, avg(abs(x - y)) AS raw_mae,
    avg(abs(intercept + slope * x - y)) AS calibrated_mae
FROM pairs JOIN lines USING (series_id) WHERE NOT trains GROUP BY ALL
"""

SLOT_VALUES = f"""
WITH {HISTORY}
SELECT series_id, slot, intensity_actual, intensity_forecast, intensity_value
FROM slots ORDER BY series_id, slot
"""

COMPLETE_DAYS = f"""
WITH {HISTORY}
SELECT series_id, from_ts::DATE AS date, list(intensity_value ORDER BY slot) AS vector
FROM slots GROUP BY ALL HAVING count(intensity_value) = 48 ORDER BY series_id, date
"""
