"""Import flattened interval records stored by a single-series tool."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.names import quoted_col
from gridtide.operators.columns import (
    coerce_numbers,
    coerce_times,
    columns_starting_with,
)
from gridtide.operators.positions import with_position_by_ranges
from gridtide.sources.readings import NUMERIC_PREFIX
from gridtide.storage.scratch import materialize


def records_to_history(records_df: DataFrame, series_id: int = 0) -> DataFrame:
    """Convert rows with ``from``, ``to`` and ``parent.child`` columns to importable history.

    Rows are numbered by file path, then position in the file, which determines the first of any
    duplicate intervals. Rows not read directly from files keep their existing order.
    """
    rename_map = {name: name.replace(".", "_") for name in records_df.columns}
    keyed_df = materialize(records_df.withColumn("_place", _file_order_key(records_df)))
    packed_df = keyed_df.select(
        "_place", F.struct(*map(quoted_col, records_df.columns)).alias("row")
    )
    numbered_df = with_position_by_ranges(packed_df, [], ["_place"])
    renamed_df = numbered_df.select(
        "row.*", F.col("position").alias("row_id")
    ).withColumnsRenamed(rename_map | {"from": "from_ts", "to": "to_ts"})
    typed_df = coerce_numbers(
        renamed_df, columns_starting_with(renamed_df, NUMERIC_PREFIX)
    )
    series_id_col = F.lit(series_id).cast("long")
    return coerce_times(typed_df, ["from_ts", "to_ts"]).withColumn(
        "series_id", series_id_col
    )


def _file_order_key(records_df: DataFrame) -> Column:
    order_in_split = F.monotonically_increasing_id()
    try:
        metadata = records_df.metadataColumn("_metadata")
    except AnalysisException:
        return order_in_split
    return F.struct(metadata["file_path"], metadata["file_block_start"], order_in_split)
