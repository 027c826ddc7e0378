"""Spark session setup and tuning for these jobs.

The settings never affect results: every job also runs on a caller-provided session.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Successive loads and micro-batches rerun many of the same short plans, so cache their code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Without watermarks, state is unbounded and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, files are cheap to list and open, and inputs are too small to use all cores.
LOCAL_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

SCAN_LIMIT_SETTING = "spark.sql.files.maxPartitionBytes"
SCAN_TASK_BYTES = 16 * 2**20

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32

MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 1_000_000


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Limit scan partitions to 16 MB unless the session already sets a limit.

    An interval takes about six bytes on disk, so with Spark's default a single task would group
    or sort twenty million rows. Spark only exposes this limit at the session level.
    """
    if spark.conf.get(SCAN_LIMIT_SETTING, None) is None:
        spark.conf.set(SCAN_LIMIT_SETTING, SCAN_TASK_BYTES)


def estimate_sort_partitions(
    spark: SparkSession, n_rows: float, max_task_rows: int = MAX_TASK_ROWS
) -> int:
    """Estimate the partition count from rows, as sizing by compressed bytes overloads sort tasks."""
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(max(n_rows / max_task_rows, min(n_rows / MIN_TASK_ROWS, cores), 1))


@contextmanager
def concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let write tasks keep one file open per partition instead of sorting their rows.

    Spark only exposes this setting at the session level. An existing value is left unchanged.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


def codec(spark: SparkSession, file_format: str = "parquet") -> str | None:
    """Return the session's Parquet codec (Zstandard if unset), or ``None`` for other formats."""
    if file_format != "parquet":
        return None
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    app_name: str = "gridtide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()

    defaults = dict(DEFAULTS)
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        defaults |= {**LOCAL_DEFAULTS, "spark.sql.shuffle.partitions": str(cores)}
    configured_keys = {*dict(spark.sparkContext.getConf().getAll()), *(settings or ())}
    for key in defaults.keys() - configured_keys:
        spark.conf.set(key, defaults[key])
    return spark
