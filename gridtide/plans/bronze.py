"""Transform source data into bronze rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtide.functions.times import (
    HALF_HOUR,
    audit_timestamp,
    day_key,
    slot_number,
    slot_of_day,
    utc_date,
)
from gridtide.operators.columns import (
    clean_column_names,
    coerce_numbers,
    columns_containing,
    columns_starting_with,
)
from gridtide.operators.ranges import keep_first_in_ranges
from gridtide.operators.reshape import (
    collect_column_names,
    unpivot_columns,
    map_to_columns,
)
from gridtide.schemas import (
    BRONZE_INTENSITY,
    INTERVAL_KEY,
    MEASURES,
    NON_FUEL_COLUMNS,
    SILVER_INTENSITY,
)
from gridtide.sources.fields import undeclared_columns
from gridtide.sources.readings import (
    NUMERIC_PREFIX,
    validate_readings,
    parse_numbers,
    parse_times,
)
from gridtide.sources.verdicts import BAD_TIME
from gridtide.storage.lake import Lake
from gridtide.storage.merge import insert_new
from gridtide.storage.scratch import scratch_scope
from gridtide.storage.tables import Table, build_isin_filter

# Catalogue columns whose names contain this substring are numeric.
NUMERIC_NAME_PART = "gco2"

_SERIES_PER_DAY = 2**32

# Internal column names that jobs use while processing bronze rows.
_RESERVED_COLUMNS = (
    *(f"_right_{key}" for key in INTERVAL_KEY),
    *("_latest", "_metadata", "_files", "_place", "_stored", "_winner", "merge_action"),
    "_lead",
)


def with_day_key(intervals: DataFrame) -> DataFrame:
    """Add the bronze partition column, ``date_part``."""
    return intervals.withColumn("date_part", day_key(F.col("from_ts")))


def deduplicate_by_day(intervals: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the first row per interval with ``date_part``, in sorted ranges of day and key.

    Spark sorts much faster on a leading numeric column than on a string. The shuffle therefore
    uses a numeric sort key that is monotonic in day and series, and the day key is added afterwards.
    """
    day = F.unix_date(utc_date(F.col("from_ts"))).cast("long")
    series = F.least(
        F.greatest(F.col("series_id"), F.lit(0)), F.lit(_SERIES_PER_DAY - 1)
    )
    keyed = intervals.drop("date_part").withColumn(
        "_lead", day * _SERIES_PER_DAY + series
    )
    return with_day_key(
        keep_first_in_ranges(keyed, ["_lead", *INTERVAL_KEY], order).drop("_lead")
    )


def duplicate_days_filter(intervals: DataFrame) -> Column:
    """Build a literal filter for the UTC days, including null, that contain duplicate keys.

    Intervals that differ only in their half-hour slot share one bitmask, so about one row per
    series and day is shuffled. A group has duplicates exactly when it has more rows than set bits.
    """
    start = F.col("from_ts")
    day = F.unix_date(utc_date(F.col("from_ts")))
    offset = F.pmod(F.unix_micros(start), F.lit(HALF_HOUR))
    duration = F.try_subtract(
        F.unix_micros("to_ts"), F.coalesce(F.unix_micros(start), F.lit(0))
    )
    slot = F.coalesce(slot_of_day(slot_number(start)), F.lit(0)).cast("int")
    slot_bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot)
    groups = intervals.groupBy("series_id", day, offset, duration).agg(
        F.min(start).alias("from_ts"),
        (F.count("*") > F.bit_count(F.bit_or(slot_bit))).alias("repeats"),
    )
    return F.coalesce(build_isin_filter(groups.filter("repeats"), day), F.lit(False))


def intervals_to_bronze(intervals: DataFrame, now: datetime) -> DataFrame:
    """Convert typed intervals to bronze rows with ``now`` as the ingestion timestamp."""
    df = with_day_key(intervals.select(*INTERVAL_KEY, *MEASURES))
    return df.withColumn("ingestion_ts", audit_timestamp(now))


def records_to_bronze(
    records: DataFrame,
    ingestion_ts: Column,
    origin: DataFrame,
    passthrough: Sequence[Column] = (),
) -> DataFrame:
    """Convert records to bronze rows, adding a column for each undeclared payload field.

    Fields are inferred from ``origin``, which must be cheap to read and cover every payload schema
    in ``records``. Fields under ``intensity`` become numeric and all others become strings. The
    ``passthrough`` columns are included in the output and must use reserved internal names.
    """
    declared = (
        StructType.fromDDL(BRONZE_INTENSITY).names
        + StructType.fromDDL(SILVER_INTENSITY).names
    )
    undeclared = undeclared_columns(origin, [*declared, *_RESERVED_COLUMNS])
    wide = records.select(
        *INTERVAL_KEY,
        *MEASURES,
        ingestion_ts.alias("ingestion_ts"),
        *undeclared,
        *passthrough,
    )
    return with_day_key(
        coerce_numbers(wide, columns_starting_with(wide, NUMERIC_PREFIX))
    )


def import_history(lake: Lake, history: DataFrame) -> None:
    """Import externally stored intervals, inserting the first row of each key not yet in bronze."""
    bronze = lake.bronze_intensity
    with scratch_scope(lake.spark):
        deduplicated = deduplicate_by_day(history, ["row_id"])
        # Comparing against existing keys loses the range partitioning.
        table = bronze if bronze.exists() else bronze.keeping_ranges()
        insert_new(table, coerce_numbers(deduplicated, MEASURES))


def type_readings(
    readings: DataFrame,
    now: datetime,
    quarantine: Table | None = None,
    keep_text: Collection[str] = (),
) -> DataFrame:
    """Parse and deduplicate readings, adding the day key and ingestion timestamp.

    A reading with an unparseable timestamp goes to ``quarantine``, or fails the job if none is set.
    """
    if quarantine is None:
        typed = parse_numbers(parse_times(readings, strict=True), keep_text)
    else:
        typed = validate_readings(readings, quarantine, [BAD_TIME], keep_text)
    df = typed.select(
        "reading_id", *INTERVAL_KEY, *columns_starting_with(typed, NUMERIC_PREFIX)
    )
    deduplicated = with_day_key(df.dropDuplicates(["reading_id"]))
    return deduplicated.withColumn("ingestion_ts", audit_timestamp(now))


def type_catalogue(catalogue: DataFrame, now: datetime) -> DataFrame:
    """Clean a wide or long catalogue's column names, cast gCO2 columns and add ``ingestion_ts``."""
    renamed = clean_column_names(catalogue)
    typed = coerce_numbers(renamed, columns_containing(renamed, NUMERIC_NAME_PART))
    return typed.withColumn("ingestion_ts", audit_timestamp(now))


def pivot_catalogue(snapshots: DataFrame) -> DataFrame:
    """Pivot parsed snapshots to one row per record and one column per fuel.

    A column is text if any of its values is a JSON string and its name does not mark it as numeric.
    Fuels with unusable column names are kept in the maps ``other_factors`` and ``other_fuels``.
    """
    records = snapshots.select(
        "series_id",
        "snapshot_id",
        F.posexplode("records").alias("record_pos", "record"),
    )
    is_text = F.bool_or("is_string") & ~F.col("fuel").contains(NUMERIC_NAME_PART)
    fuels = collect_column_names(
        records.select(F.inline("record")).groupBy("fuel").agg(is_text)
    )
    numeric_fuels, text_fuels = (
        [fuel for fuel, text_flag in fuels if text_flag == expected]
        for expected in (False, True)
    )

    def build_fuel_map(fuel_names: list[str], value_field: str) -> Column:
        entries = F.filter("record", lambda entry: entry["fuel"].isin(fuel_names))
        return F.map_from_arrays(entries["fuel"], entries[value_field])

    maps = {
        "other_factors": build_fuel_map(numeric_fuels, "gco2_value"),
        "other_fuels": build_fuel_map(text_fuels, "text"),
    }
    df = records.withColumns(maps).drop("record")
    reserved = (*NON_FUEL_COLUMNS, *maps)
    df = map_to_columns(df, "other_factors", numeric_fuels, reserved)
    return map_to_columns(df, "other_fuels", text_fuels, reserved)


def profile_catalogue(catalogue: DataFrame) -> DataFrame:
    """Profile each fuel in a loaded catalogue: stored type, number/text/null counts and range."""
    text_columns = [
        name
        for name, dtype in catalogue.dtypes
        if dtype in ("string", "map<string,string>")
    ]
    numeric_columns = [name for name in catalogue.columns if name not in text_columns]

    def unpivot_by_type(stored_type: str, excluded_columns: list[str]) -> DataFrame:
        unpivoted = unpivot_columns(
            catalogue.drop(*excluded_columns, *NON_FUEL_COLUMNS), []
        )
        return unpivoted.withColumn("stored_type", F.lit(stored_type))

    is_fuel = ~F.col("name").isin(
        "", "series_id", "snapshot_id", "record_pos", "ingestion_ts"
    )
    return (
        unpivot_by_type("number", text_columns)
        .unionByName(unpivot_by_type("text", numeric_columns))
        .filter(is_fuel)
        .groupBy(F.col("name").alias("column_name"), "stored_type")
        .agg(
            F.count("number").alias("number_count"),
            (F.count("text") - F.count("number")).alias("text_count"),
            (catalogue.count() - F.count("text")).alias("null_count"),
            F.min("number").alias("factor_min"),
            F.max("number").alias("factor_max"),
        )
    )


def unpivot_catalogue(catalogue: DataFrame) -> DataFrame:
    """Unpivot a loaded catalogue's non-null fuel values as numbers, falling back to text."""
    return (
        unpivot_columns(catalogue, NON_FUEL_COLUMNS)
        .filter(F.col("text").isNotNull())
        .select(
            "series_id",
            "snapshot_id",
            "record_pos",
            F.col("name").alias("column_name"),
            F.col("number").alias("number_value"),
            F.when(F.col("number").isNull(), F.col("text")).alias("text_value"),
            "ingestion_ts",
        )
    )
