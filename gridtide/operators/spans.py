"""Merge adjacent or overlapping spans (gaps and islands) for runs, episodes, coverage and alerts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.numbers import floor_div
from gridtide.operators.blocks import BLOCK_SIZE

Measures = Mapping[str, Callable[[str], Column]]


def merge_spans(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    measures: Measures | None = None,
    block_size: int = BLOCK_SIZE,
    min_length: int = 1,
) -> DataFrame:
    """Merge adjacent or overlapping integer spans ``[start, end)`` per key.

    Returns the keys, ``span_from``, ``span_to`` and the measures. Each measure maps a column to an
    aggregate that can be reapplied to partial results, such as ``F.sum`` or ``F.max``. Every span
    must end after it starts. Merged spans shorter than ``min_length`` are dropped.

    Spans are first merged within fixed-size blocks. Only those that touch a block boundary, at
    most two per block, are then merged in a single task per key.
    """
    measures = measures or {}
    block = F.col("_block")
    span_from = F.col("span_from")
    span_to = F.col("span_to")
    block_from = block * block_size
    block_to = (block + 1) * block_size
    blocks = F.sequence(
        floor_div(span_from, block_size), floor_div(span_to - 1, block_size)
    )
    clipped_spans = (
        df.select(*keys, start.alias("span_from"), end.alias("span_to"), *measures)
        .withColumn("_block", F.explode(blocks))
        .select(
            *keys,
            "_block",
            F.greatest(span_from, block_from).alias("span_from"),
            F.least(span_to, block_to).alias("span_to"),
            *(
                F.when(span_from >= block_from, F.col(name)).alias(name)
                for name in measures
            ),
        )
    )
    block_spans = _merge_spans_in_group(clipped_spans, [*keys, "_block"], measures)
    is_interior = (span_from > block_from) & (span_to < block_to)
    meets_min_length = span_to - span_from >= min_length
    candidates = block_spans.filter(meets_min_length | ~is_interior).withColumn(
        "_block", F.when(is_interior, block)
    )
    return (
        _merge_spans_in_group(candidates, [*keys, "_block"], measures)
        .filter(meets_min_length)
        .drop("_block")
    )


def _merge_spans_in_group(
    spans: DataFrame, group_keys: Sequence[str], measures: Measures
) -> DataFrame:
    window = Window.partitionBy(*group_keys).orderBy("span_from")
    max_prior_end = F.max("span_to").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_after_gap", F.col("span_from") > max_prior_end)
        .withColumn("_stretch", F.count_if("_after_gap").over(window))
        .groupBy(*group_keys, "_stretch")
        .agg(
            F.min("span_from").alias("span_from"),
            F.max("span_to").alias("span_to"),
            *(aggregate(name).alias(name) for name, aggregate in measures.items()),
        )
        .drop("_stretch")
    )
