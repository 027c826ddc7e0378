"""Schemas, keys and ordering columns for landed feeds and stored tables."""

SERIES_KEY = ("series_id",)
INTERVAL_KEY = ("series_id", "from_ts", "to_ts")
DAY_AND_INTERVAL_KEY = ("date_part", *INTERVAL_KEY)
MEASURES = ("intensity_actual", "intensity_forecast")

# Spark rows have no inherent order, so these columns define the arrival order.
READING_ORDER = ("received_at", "reading_id")
RECORD_ORDER = ("fetched_at", "response_id", "record_pos")
SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")

# In a wide-format catalogue, every column other than these is a fuel.
CATALOGUE_IDS = ("sheet_id", "series_id", "snapshot_id")
AUDIT_COLUMNS = ("ingestion_ts", "processed_ts")
NON_FUEL_COLUMNS = (
    *CATALOGUE_IDS,
    *AUDIT_COLUMNS,
    "record_pos",
    "factor_level",
    "position",
)

FEED_SCHEMAS = {
    "grid_series": "series_id bigint, series_name string, area string, time_zone string",
    "bronze_intervals": """
        row_id bigint, series_id bigint, from_ts timestamp, to_ts timestamp,
        intensity_actual double, intensity_forecast double, ingestion_ts string""",
    "interval_readings": """
        reading_id bigint, series_id bigint, received_at timestamp,
        from_text string, to_text string,
        intensity struct<actual: string, forecast: string, basis: string>""",
    "interval_responses": """
        response_id bigint, series_id bigint, requested_from timestamp, requested_to timestamp,
        attempt int, fetched_at timestamp, http_status int, body string""",
    "factor_responses": """
        snapshot_id bigint, series_id bigint, fetched_at timestamp, http_status int, body string""",
}

# One response record. Numbers are read as strings so an invalid value does not affect the others.
INTERVAL_RECORD = """
    struct<`from`: string, `to`: string, intensity: struct<actual: string, forecast: string>>"""
INTERVAL_RECORD_WITH_BASIS = """
    struct<`from`: string, `to`: string,
        intensity: struct<actual: string, forecast: string, basis: variant>>"""

# row_id is the row's position in imported history. Loads insert each key once, with a null row_id.
BRONZE_INTENSITY = f"{FEED_SCHEMAS['bronze_intervals']}, date_part string"

SILVER_INTENSITY = """
    series_id bigint, from_ts timestamp, to_ts timestamp,
    intensity_actual double, intensity_forecast double, ingestion_ts string,
    date string, year int, month int, day int, hour int, weekday string,
    intensity_value double, intensity_level string, processed_ts string"""

SILVER_DAILY = """
    series_id bigint, date string, intensity_mean double, intensity_max double,
    interval_count bigint, year int, month int, processed_ts string"""
