"""Datasets for the standard report: a preview, summary statistics and three charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.levels import FACTOR_LEVELS
from gridtide.functions.names import quoted_col
from gridtide.operators.quantiles import QUARTILES, describe_histogram, build_histogram
from gridtide.operators.reshape import unpivot_columns
from gridtide.plans.silver import find_measure_column
from gridtide.schemas import CATALOGUE_IDS, INTERVAL_KEY, NON_FUEL_COLUMNS, SERIES_KEY


def preview(detail: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the earliest ``num_rows`` intervals, numbered in a deterministic order."""
    sort_cols = ("from_ts", "to_ts", "series_id")
    output_cols = [*INTERVAL_KEY, "intensity_value", "intensity_level"]
    earliest = (
        detail.select(*output_cols)
        .orderBy(*map(F.asc_nulls_last, sort_cols))
        .limit(num_rows)
    )
    nulls_last_keys = (F.struct(F.isnull(name), name) for name in sort_cols)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*nulls_last_keys, F.struct(*output_cols).alias("row")))
    )
    return (
        earliest.agg(sorted_rows["row"].alias("rows"))
        .select(F.posexplode("rows"))
        .select((F.col("pos") + 1).cast("long").alias("position"), "col.*")
    )


def describe_values(detail: DataFrame) -> DataFrame:
    """Return a single row of exact statistics over all intensity values."""
    histogram = build_histogram(detail, [], F.col("intensity_value"))
    return describe_histogram(_pool_histograms(histogram), SERIES_KEY, QUARTILES).drop(
        *SERIES_KEY
    )


def describe_series(detail: DataFrame) -> DataFrame:
    """Compute exact statistics per series, plus an overall row with a null ``series_id``."""
    histograms = build_histogram(detail, SERIES_KEY, F.col("intensity_value"))
    return describe_histogram(
        histograms.unionByName(_pool_histograms(histograms)), SERIES_KEY, QUARTILES
    )


def describe_series_approx(detail: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Like :func:`describe_series`, with approximate quartiles (rank error 1 / ``accuracy``)."""
    value = F.col("intensity_value")
    quartiles = F.percentile_approx(value, list(QUARTILES.values()), accuracy)
    aggregates = [
        F.count(value).alias("value_count"),
        F.avg(value).alias("value_mean"),
        F.stddev_samp(value).alias("value_std"),
        F.min(value).alias("value_min"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max(value).alias("value_max"),
    ]
    per_series = detail.groupBy(*SERIES_KEY).agg(*aggregates)
    return per_series.unionByName(detail.agg(*aggregates), allowMissingColumns=True)


def daily_series(daily: DataFrame) -> DataFrame:
    """Return the daily means per series, numbered in date order, nulls last."""
    daily_means = daily.select(
        *SERIES_KEY, F.col("date").cast("date"), "intensity_mean"
    )
    return daily_means.select("*", _row_number(SERIES_KEY, [F.asc_nulls_last("date")]))


def level_distribution(detail: DataFrame) -> DataFrame:
    """Count intervals per series and level, numbering each series' levels alphabetically."""
    counts = detail.groupBy(*SERIES_KEY, "intensity_level").agg(
        F.count("*").alias("interval_count")
    )
    return counts.select("*", _row_number(SERIES_KEY, ["intensity_level"]))


def factor_ranking(catalogue: DataFrame, long_form: bool | None = None) -> DataFrame:
    """Rank the fuels in each sheet or snapshot by ascending emission factor, nulls last.

    A ``long_form`` silver catalogue is already ranked, so its factor column is just renamed. By
    default, long format is inferred when the catalogue has fuel and factor columns and was not
    loaded from snapshots, where any single series could send fields with those names.
    """
    id_cols = [name for name in catalogue.columns if name in CATALOGUE_IDS]
    measure_col = find_measure_column(catalogue)
    if long_form is None:
        long_form = (
            bool(measure_col)
            and "fuel" in catalogue.columns
            and "snapshot_id" not in id_cols
        )
    if long_form:
        factor = quoted_col(measure_col).alias("gco2_value")
        return catalogue.select(*id_cols, "fuel", factor, "factor_level", "position")
    return unpivot_columns(catalogue, NON_FUEL_COLUMNS).select(
        *id_cols,
        F.col("name").alias("fuel"),
        F.col("number").alias("gco2_value"),
        FACTOR_LEVELS.classify(F.col("number")).alias("factor_level"),
        _row_number(id_cols, [F.asc_nulls_last("number"), "name"]),
    )


def _pool_histograms(histograms: DataFrame) -> DataFrame:
    """Merge histograms under a null series. A placeholder row keeps the group on empty input."""
    totals = histograms.groupBy("value").agg(F.sum("frequency").alias("frequency"))
    placeholder = histograms.sparkSession.sql(
        "SELECT CAST(NULL AS BIGINT) AS series_id, 0 AS frequency"
    )
    return totals.unionByName(placeholder, allowMissingColumns=True)


def _row_number(keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Number rows per window partition. Intended for small groups: days, levels or sheet cells."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return F.row_number().over(window).cast("long").alias("position")
