"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gridtide.session import is_local
from gridtide.storage.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured in ``spark.checkpoint.dir`` or on the SparkContext.

    Only a local session may leave it unset; it then uses a temporary directory deleted at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="gridtide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    parent = _scope.get() or f"{get_checkpoint_dir(spark).rstrip('/')}/gridtide"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data written inside the block when it exits.

    Intended for jobs that write their results to tables. DataFrames created in the block must not
    be used after it.
    """
    scratch_dir = OwnedFolder(spark, new_scratch_path(spark, "job"))
    token = _scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch directory once and read it back.

    This truncates its lineage and gives Spark accurate size statistics. ``spark`` is the session
    used to read it back, and defaults to the DataFrame's own.
    """
    if df in _materialized:
        return df
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column, spark: SparkSession | None = None
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate computed in the same pass."""
    if df in _materialized:
        return df, df.agg(aggregate).first()[0]
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, aggregate.alias("value")), spark
    )
    return materialized_df, observation.get["value"]
