"""Similarity search and shape clustering over days represented as 48-value vectors.

``n_rows`` is a rough upper bound on the input row count, used to keep partitions small when
grouping by day.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.arrays import bind, sum_over
from gridtide.functions.times import SLOTS_PER_DAY, slot_date
from gridtide.operators.blocks import repartition_for_sort
from gridtide.operators.dedup import keep_last
from gridtide.operators.neighbours import find_nearest_earlier
from gridtide.plans.silver import select_slot_values
from gridtide.schemas import SERIES_KEY
from gridtide.storage.lake import Lake
from gridtide.storage.scratch import materialize
from gridtide.storage.tables import Table


def build_complete_day_vectors(
    detail_df: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Build a time-ordered ``vector`` for each series and UTC day with values in all 48 slots."""
    sorted_slots = F.sort_array(F.collect_list(F.struct("slot", "intensity_value")))
    slots_df = select_slot_values(detail_df).withColumn(
        "date", slot_date(F.col("slot"))
    )
    # collect_list gains nothing from map-side aggregation, so shuffle the raw rows (at most 48 per key).
    return (
        repartition_for_sort(slots_df, [*SERIES_KEY, "date"], n_rows)
        .groupBy(*SERIES_KEY, "date")
        .agg(sorted_slots["intensity_value"].alias("vector"))
        .filter(F.size("vector") == SLOTS_PER_DAY)
    )


def find_similar_days(
    detail_df: DataFrame, count: int = 5, n_rows: int | None = None, **search_options
) -> DataFrame:
    """Find the earlier days, from any series, most similar to each series' latest complete day.

    ``search_options`` are forwarded to :func:`gridtide.operators.neighbours.find_nearest_earlier`.
    """
    days_df = materialize(build_complete_day_vectors(detail_df, n_rows))
    point_cols = (
        F.struct(*SERIES_KEY, "date").alias("key"),
        F.unix_date("date").alias("time"),
        "vector",
    )
    latest_df = materialize(
        keep_last(days_df, SERIES_KEY, ["date"]).select(*point_cols)
    )
    return find_nearest_earlier(
        latest_df, days_df.select(*point_cols), count, **search_options
    ).select(
        "key.*",
        F.col("position").cast("long"),
        F.col("match_key.series_id").alias("match_series_id"),
        F.col("match_key.date").alias("match_date"),
        "distance",
    )


def centroid_table(lake: Lake) -> Table:
    """Return the table that stores the centroid of each day-shape cluster."""
    schema = "cluster_id int, day_count bigint, centre array<double>"
    return lake.table("models", "day_shape_centres", schema, keys=("cluster_id",))


def cluster_day_shapes(
    detail_df: DataFrame,
    model_table: Table,
    n_clusters: int = 4,
    n_init: int = 3,
    n_rows: int | None = None,
) -> DataFrame:
    """Cluster complete days by shape, save the centroids, and return each day's centroid distance.

    A shape is the z-scores of a day's values, so constant days are excluded. K-means can converge
    to a poor local optimum, so the best of ``n_init`` runs is used.
    """
    vector = F.col("vector")
    non_constant_df = build_complete_day_vectors(detail_df, n_rows).filter(
        F.array_min(vector) < F.array_max(vector)
    )
    shapes_df = materialize(
        non_constant_df.select(*SERIES_KEY, "date", _standardize(vector).alias("shape"))
    )
    features_df = shapes_df.withColumn("features", array_to_vector(F.col("shape")))
    min_hash, max_hash = shapes_df.agg(
        F.min(F.xxhash64("shape")), F.max(F.xxhash64("shape"))
    ).first()
    if min_hash == max_hash:
        # K-means needs at least two distinct points.
        clustered_df = features_df.withColumn("cluster_id", F.lit(0))
    else:
        k_means = KMeans(
            k=n_clusters, maxIter=100, tol=1e-2, predictionCol="cluster_id"
        )
        models = (k_means.setSeed(seed).fit(features_df) for seed in range(n_init))
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    centroid = vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    model_table.replace(
        clustered_df.groupBy("cluster_id").agg(
            F.count("*").alias("day_count"), centroid
        )
    )
    diffs = F.zip_with("shape", "centre", lambda x, y: x - y)
    # One row per cluster, so the broadcast does not grow with the data.
    return clustered_df.join(F.broadcast(model_table.read()), "cluster_id").select(
        *SERIES_KEY,
        "date",
        "cluster_id",
        F.sqrt(_sum_of_squares(diffs)).alias("distance"),
    )


def _standardize(vector: Column) -> Column:
    mean = sum_over(vector, lambda value: value) / SLOTS_PER_DAY

    def scale_to_unit_variance(deviations: Column) -> Column:
        stddev = F.sqrt(_sum_of_squares(deviations) / SLOTS_PER_DAY)
        return bind(stddev, lambda std: F.transform(deviations, lambda x: x / std))

    return bind(
        bind(mean, lambda m: F.transform(vector, lambda value: value - m)),
        scale_to_unit_variance,
    )


def _sum_of_squares(values: Column) -> Column:
    return sum_over(values, lambda value: value * value)
