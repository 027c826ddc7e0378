"""Helpers for selecting and transforming columns by name."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructType

from gridtide.functions.names import clean_column_name, quoted_col
from gridtide.functions.numbers import to_number
from gridtide.functions.times import parse_time


def _require_distinct(names: list[str]) -> list[str]:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Column names collide: {duplicates}")
    return names


def clean_column_names(df: DataFrame) -> DataFrame:
    """Lowercase and trim all column names, raising ``ValueError`` if this leaves duplicates."""
    return df.toDF(*_require_distinct([clean_column_name(name) for name in df.columns]))


def flatten_structs(df: DataFrame, keep: bool = False) -> DataFrame:
    """Recursively flatten structs into columns named ``parent_child``.

    With ``keep``, the original struct columns are retained after all other columns.
    """

    def iter_leaf_fields(
        name: str, column: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaf_fields(
                    f"{name}_{field.name}", column[field.name], field.dataType
                )
        else:
            yield name, column

    output_cols = [
        leaf
        for f in df.schema
        for leaf in iter_leaf_fields(f.name, quoted_col(f.name), f.dataType)
    ]
    if keep:
        struct_cols = (f.name for f in df.schema if isinstance(f.dataType, StructType))
        output_cols += [(name, quoted_col(name)) for name in struct_cols]
    _require_distinct([name for name, _ in output_cols])
    return df.select(*(column.alias(name) for name, column in output_cols))


def columns_starting_with(
    df: DataFrame, prefix: str, exclude: Collection[str] = ()
) -> list[str]:
    """Return the column names that start with ``prefix``, in schema order."""
    return [
        name for name in df.columns if name.startswith(prefix) and name not in exclude
    ]


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain ``substring``, in schema order."""
    return [name for name in df.columns if substring in name]


def number_column(df: DataFrame, name: str) -> Column:
    """Cast the named column to double. Non-numeric values and missing columns yield null."""
    if name not in df.columns:
        return F.lit(None).cast("double")
    return to_number(quoted_col(name), df.schema[name].dataType)


def coerce_numbers(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Apply :func:`number_column` to each of the named columns."""
    return df.withColumns({name: number_column(df, name) for name in names})


def coerce_times(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Parse the string columns in ``names`` as timestamps. Unparseable values become null."""
    string_cols = [
        f.name for f in df.schema if f.name in names and f.dataType == StringType()
    ]
    return df.withColumns({name: parse_time(quoted_col(name)) for name in string_cols})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, preserving its type."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {
            name: F.when(~F.isnan(quoted_col(name)), quoted_col(name))
            for name in float_cols
        }
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown for later filters on them.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would parse every string twice. It cannot push such a filter through a generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def filter_available_names(
    candidates: Iterable[str], existing: Iterable[str]
) -> list[str]:
    """Return the candidates usable as new column names: non-empty and case-insensitively unique."""
    seen = {name.upper().lower() for name in existing} | {""}
    available = []
    for name in candidates:
        normalized = name.upper().lower()
        if normalized not in seen:
            seen.add(normalized)
            available.append(name)
    return available
