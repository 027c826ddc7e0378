"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.analytics import queries as analytics
from gridtide.functions.times import EPOCH
from gridtide.operators.joins import null_safe_join
from gridtide.plans import queries as plans
from gridtide.plans.bronze import intervals_to_bronze, import_history
from gridtide.quality import queries as quality
from gridtide.storage.merge import find_new_rows, read_matching_partitions
from gridtide.storage.tables import NULL_PARTITION
from tests.builders import NOW, make_dataframe, stored


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        plans.daily_intensity,
        plans.describe_intensity,
        plans.silver_from_text,
        quality.irregular_intervals,
        quality.request_retry_outcomes,
        analytics.area_correlation,
        analytics.fuels_cleaner_than_grid,
        analytics.smoothed_intensity,
    ],
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, odd_data, plan, query
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", plan(query(spark, odd_data))
    )


def test_daily_intensity_prunes_columns_and_deduplicates_before_shuffle(
    spark, odd_data, plan
):
    plan_text = plan(plans.daily_intensity(spark, odd_data))
    assert "ingestion_ts" not in plan_text
    assert "partial_min_by" in plan_text and "SortAggregate" not in plan_text


def test_peak_intervals_applies_limit_before_shuffle(spark, odd_data, plan):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan(analytics.peak_intervals(spark, odd_data), "simple"),
    )


def test_merge_reads_only_key_columns_of_matching_partitions(spark, lake, plan):
    df = make_dataframe(
        spark, "bronze_intervals", [stored(1, 1, NOW), stored(2, 1, None)]
    )
    import_history(
        lake, df.union(make_dataframe(spark, "bronze_intervals", [stored(3, 1, EPOCH)]))
    )
    batch_df = intervals_to_bronze(df, NOW)
    input_files = read_matching_partitions(lake.bronze_intensity, batch_df).inputFiles()
    partitions = {re.search("date_part=(.*)/", path)[1] for path in input_files}
    assert partitions == {"2024-04-08", NULL_PARTITION}
    plan_text = plan(find_new_rows(lake.bronze_intensity, batch_df))
    assert (
        "ReadSchema: struct<series_id:bigint,from_ts:timestamp,to_ts:timestamp>"
        in plan_text
    )
    assert "Broadcast" not in plan_text


def test_join_with_own_aggregate_splits_skewed_partition(spark, plan, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, F.col("id") % 500).otherwise(0)
    df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "SortMergeJoin(skew=true)" in plan(joined_df, "simple")
