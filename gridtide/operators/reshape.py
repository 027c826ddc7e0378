"""Pivot and unpivot between long format and wide tables with data-driven column names."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from gridtide.functions.names import quoted_col
from gridtide.functions.numbers import to_number
from gridtide.operators.columns import filter_available_names

# Spark cannot plan or write a table anywhere near this wide.
MAX_PIVOT_COLUMNS = 100_000


def collect_column_names(names_df: DataFrame) -> list[Row]:
    """Collect one row per pivot column, raising instead of truncating if there are too many."""
    rows = names_df.orderBy(names_df.columns[0]).take(MAX_PIVOT_COLUMNS)
    if len(rows) == MAX_PIVOT_COLUMNS:
        raise ValueError(
            f"The data has {MAX_PIVOT_COLUMNS} or more names; keep it in long form"
        )
    return rows


def map_to_columns(
    df: DataFrame, map_col: str, keys: Collection[str], reserved: Collection[str] = ()
) -> DataFrame:
    """Expand the ``keys`` of a map column into separate columns.

    The map is retained only for keys that are unusable as column names: empty, already in use or
    ``reserved``.
    """
    names = filter_available_names(sorted(keys), [*df.columns, *reserved])
    expanded = [F.try_element_at(map_col, F.lit(name)).alias(name) for name in names]
    if remaining_keys := sorted(set(keys).difference(names)):
        expanded.append(
            F.map_filter(map_col, lambda key, _: key.isin(remaining_keys)).alias(
                map_col
            )
        )
    return df.select(
        *(quoted_col(name) for name in df.columns if name != map_col), *expanded
    )


def unpivot_columns(df: DataFrame, id_columns: Collection[str]) -> DataFrame:
    """Unpivot all columns except ``id_columns`` into rows of ``name``, ``number`` and ``text``.

    Each entry of a map column also becomes a row, which makes this the inverse of
    :func:`map_to_columns`.
    """

    def build_cell(name: Column, value: Column, data_type: DataType) -> Column:
        number = to_number(value, data_type).alias("number")
        return F.struct(name.alias("name"), number, value.cast("string").alias("text"))

    def build_map_cells(name: str, map_type: MapType) -> Column:
        entries = F.map_entries(
            F.coalesce(quoted_col(name), F.create_map().cast(map_type))
        )
        return F.transform(
            entries,
            lambda entry: build_cell(entry["key"], entry["value"], map_type.valueType),
        )

    fields = [field for field in df.schema if field.name not in id_columns]
    map_fields = [field for field in fields if isinstance(field.dataType, MapType)]
    non_map_cells = F.array(
        *(
            build_cell(F.lit(f.name), quoted_col(f.name), f.dataType)
            for f in fields
            if f not in map_fields
        )
    )
    cells = F.concat(
        non_map_cells.cast("array<struct<name: string, number: double, text: string>>"),
        *(build_map_cells(field.name, field.dataType) for field in map_fields),
    )
    return df.select(
        *(name for name in df.columns if name in id_columns), F.inline(cells)
    )
