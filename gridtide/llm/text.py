"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.names import quoted_col

# Matches runs of any characters except ASCII whitespace.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
PLAIN_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def words(text: Column, pattern: str = PLAIN_WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern`` after :func:`ascii_lower`. Null gives an empty array."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0
    )


def sliding_windows(items: Column, width: int) -> Column:
    """Return the window starting at each element, as a struct with fields ``0`` to ``width - 1``.

    Fields past the end are null. Exploding the result, unlike exploding positions, avoids copying
    the whole array into every row.
    """
    return F.arrays_zip(
        *(F.slice(items, shift + 1, F.size(items)) for shift in range(width))
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite key: a struct of ``id`` and a digest of the text.

    The key distinguishes documents with duplicate or null ids, and sorts by id, nulls first.
    """
    return F.struct(
        quoted_col(id_column).alias("id"),
        F.xxhash64(quoted_col(text_column)).alias("digest"),
    )


def key_documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Key each document by ``doc`` and nest its columns in ``row`` to avoid name clashes in joins."""
    key = document_key(id_column, text_column)
    return docs.select(
        key.alias("doc"), F.struct(*map(quoted_col, docs.columns)).alias("row")
    )
