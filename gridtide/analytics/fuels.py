"""Compare fuel emission factors across series, over time and against grid intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.analytics.profiles import compute_daily_means
from gridtide.functions.levels import FACTOR_LEVELS, UNKNOWN
from gridtide.functions.names import clean_name
from gridtide.functions.times import epoch_day_to_date, utc_date
from gridtide.operators.columns import number_column
from gridtide.operators.dedup import keep_last
from gridtide.operators.positions import with_position
from gridtide.operators.quantiles import (
    describe_histogram,
    frequency_where,
    build_histogram,
)
from gridtide.operators.reshape import collect_column_names, map_to_columns
from gridtide.operators.versions import build_versions_by_position, with_validity
from gridtide.schemas import SERIES_KEY, SNAPSHOT_ORDER
from gridtide.sources.snapshots import inspect_snapshots, extract_fuel_lists
from gridtide.storage.lake import Lake
from gridtide.storage.scratch import materialize, scratch_scope


def get_latest_factors(entries: DataFrame) -> DataFrame:
    """Return the latest ``factor`` per series and normalized fuel name from long-format entries."""
    normalized = entries.select(
        *SERIES_KEY,
        clean_name(F.col("fuel")).alias("fuel"),
        "entry_id",
        number_column(entries, "gco2perkwh").alias("factor"),
    ).filter(F.col("fuel") != "")
    return keep_last(normalized, [*SERIES_KEY, "fuel"], ["entry_id"]).drop("entry_id")


def store_wide_catalogue(lake: Lake, entries: DataFrame) -> DataFrame:
    """Pivot the catalogue to one row per series and one column per fuel, write it and read it back.

    Fuels whose names collide with another column stay in the ``other_fuels`` map.
    """
    wide_table = lake.table("summaries", "factors_wide")
    factor_map = F.map_from_entries(F.collect_list(F.struct("fuel", "factor"))).alias(
        "other_fuels"
    )
    with scratch_scope(lake.spark):
        factors = materialize(get_latest_factors(entries))
        fuel_names = [
            row.fuel for row in collect_column_names(factors.select("fuel").distinct())
        ]
        series_factors = factors.groupBy(*SERIES_KEY).agg(
            F.count("*").alias("fuel_count"), factor_map
        )
        wide_table.replace(map_to_columns(series_factors, "other_fuels", fuel_names))
    return wide_table.read()


def spread(entries: DataFrame) -> DataFrame:
    """Compute each fuel's min, median and max factor across series, and series counts per level."""
    level = FACTOR_LEVELS.classify(F.col("value"))
    level_conditions = {
        f"{label}_count": level == label for label in (*FACTOR_LEVELS.labels, UNKNOWN)
    }
    statistics = describe_histogram(
        build_histogram(get_latest_factors(entries), ["fuel"], F.col("factor")),
        ["fuel"],
        {"factor_median": 0.5},
        [
            frequency_where(condition).alias(name)
            for name, condition in level_conditions.items()
        ],
    )
    return statistics.select(
        "fuel",
        F.col("value_min").alias("factor_min"),
        "factor_median",
        F.col("value_max").alias("factor_max"),
        *level_conditions,
    )


def build_factor_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each fuel's factor from landed snapshots.

    A validity period also ends when the fuel is missing from a snapshot.
    """
    fuel_lists = materialize(extract_fuel_lists(inspect_snapshots(snapshots)))
    periods = with_validity(
        with_position(fuel_lists, SERIES_KEY, SNAPSHOT_ORDER), SERIES_KEY, "fetched_at"
    )
    factors = periods.select(
        *SERIES_KEY, "position", "valid_from", "valid_to", F.inline("fuels")
    )
    versions = build_versions_by_position(
        factors, [*SERIES_KEY, "fuel"], ["gco2_value"]
    )
    return versions.withColumnRenamed("observation_count", "snapshot_count")


def count_fuels_cleaner_than_grid(detail: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count fuels with a factor below the daily mean intensity, using the catalogue as of that day.

    Both inputs are reduced to one row per series and day and then unioned, so the as-of join is a
    single pass over at most 732 rows per series and year, regardless of polling frequency.
    """
    snapshot_factors = extract_fuel_lists(inspect_snapshots(snapshots)).select(
        *SERIES_KEY,
        F.unix_date(utc_date(F.col("fetched_at"))).alias("day"),
        *SNAPSHOT_ORDER,
        F.col("fuels.gco2_value").alias("factors"),
    )
    end_of_day_snapshots = keep_last(
        snapshot_factors, [*SERIES_KEY, "day"], SNAPSHOT_ORDER
    ).select(*SERIES_KEY, "day", F.struct("snapshot_id", "factors").alias("catalogue"))
    mean = F.col("intensity_mean")
    factors = F.col("catalogue.factors")
    as_of_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    effective_catalogue = F.last("catalogue", ignorenulls=True).over(as_of_window)
    return (
        compute_daily_means(detail)
        .unionByName(end_of_day_snapshots, allowMissingColumns=True)
        .withColumn("catalogue", effective_catalogue)
        .filter(mean.isNotNull())
        .select(
            *SERIES_KEY,
            epoch_day_to_date(F.col("day")).alias("date"),
            mean,
            "catalogue.snapshot_id",
            F.array_size(factors).cast("long").alias("fuel_count"),
            F.array_size(F.filter(factors, lambda f: f < mean))
            .cast("long")
            .alias("cleaner_count"),
        )
    )
