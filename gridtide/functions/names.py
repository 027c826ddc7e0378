"""Normalization and quoting of payload field names, which may contain any character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode has no whitespace above the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def clean_name(name: Column) -> Column:
    """Lowercase a name and trim surrounding whitespace without removing inner characters."""
    return F.lower(F.btrim(name, F.lit(WHITE_SPACE)))


def clean_column_name(name: str) -> str:
    """Normalize a column name using the same rules as :func:`clean_name`."""
    return name.strip(WHITE_SPACE).lower()


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
