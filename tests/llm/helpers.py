"""Shared helpers for the corpus operator tests. All test texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame with constant extra columns to test name collisions."""
    docs_df = make_dataframe(spark, "doc_id bigint, text string", rows)
    return docs_df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_random_text(seed: int, n_words: int) -> str:
    """Generate reproducible random words that are unlikely to overlap across seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n_words))


def split_on_whitespace(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def split_on_punctuation_and_whitespace(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII punctuation and whitespace."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
