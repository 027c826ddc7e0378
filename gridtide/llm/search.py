"""Exact top-k search by inner product over integer vectors.

Candidates are partitioned into shards and queries into blocks, both of bounded size, and each task
searches one shard's ball tree for one block. Every query first searches a single home shard. Its
kth score there is a lower bound for all other shards, which prune the nodes that cannot beat it
and return only the few hits that do. Nothing is broadcast or collected.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridtide.functions.names import quoted_col
from gridtide.llm import ball_tree
from gridtide.llm.batches import configure_workers
from gridtide.storage.scratch import materialize

SHARD_COMPONENTS = 2**20
LEAF_SIZE = 64

_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query", "query_id", "id", "score")]
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null, NaN or infinite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(scale * x)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_components: int = SHARD_COMPONENTS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return up to ``k`` top candidates per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ids and components are integers. Ties go to the smaller id, and ``exclude_self`` skips the
    candidates that have the query's id. Shorter vectors are zero-padded, and scores are clamped to
    the range of a long. Rows with a null id, vector or component are dropped. Queries are
    deduplicated, while each duplicate candidate counts as a separate hit. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    query_df = _filter_valid_vectors(queries, id_column, vector_column).distinct()
    query_df = materialize(
        query_df.withColumn("query", F.monotonically_increasing_id())
    )
    points = _filter_valid_vectors(candidates, id_column, vector_column)
    n_blocks, n_shards = (
        _estimate_num_partitions(df, shard_components) for df in (query_df, points)
    )
    points = materialize(points.withColumn("shard", F.floor(F.rand(0) * n_shards)))
    query_df = query_df.withColumns(
        {
            "block": F.pmod(F.xxhash64("query"), F.lit(n_blocks)),
            "home": F.pmod(F.xxhash64("query"), F.lit(max(n_blocks, n_shards))),
        }
    )

    def search_shards(routed_queries: DataFrame, block_ids: Column) -> DataFrame:
        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_tile(block, shard, k, exclude_self, leaf_size)

        tiles = points.withColumn("block", F.explode(block_ids)).groupBy(
            "shard", "block"
        )
        cogrouped = routed_queries.groupBy("shard", "block").cogroup(tiles)
        return cogrouped.applyInArrow(search_tile, from_arrow_schema(_HITS_SCHEMA))

    configure_workers(queries.sparkSession)
    home_shard = F.col("home") % n_shards
    null_bounds = dict.fromkeys(("floor_score", "floor_id"), F.lit(None).cast("long"))
    home_queries = query_df.withColumns(
        {"shard": home_shard, "block": F.col("home"), **null_bounds}
    )
    home_blocks = F.sequence(
        "shard", F.lit(max(n_blocks, n_shards) - 1), F.lit(n_shards)
    )
    home_hits = materialize(_rank_hits(search_shards(home_queries, home_blocks), k))

    kth_hits = home_hits.where(F.col("rank") == k)
    bounds = kth_hits.select(
        "query", F.col("score").alias("floor_score"), F.col("id").alias("floor_id")
    )
    fanout_queries = (
        query_df.join(bounds, "query", "left")
        .withColumn("shard", F.explode(_index_range(n_shards)))
        .where(F.col("shard") != home_shard)
    )
    hits = home_hits.drop("rank").unionByName(
        search_shards(fanout_queries, _index_range(n_blocks))
    )
    return _rank_hits(hits, k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = df.select(
        quoted_col(id_column).cast("long").alias("id"),
        quoted_col(vector_column).cast("array<long>").alias("vector"),
    )
    return typed_df.where(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))


def _estimate_num_partitions(df: DataFrame, components_per_partition: int) -> int:
    n_rows, max_dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, ceil(n_rows * (max_dim or 1) / components_per_partition))


def _index_range(limit: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(limit - 1))


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool, leaf_size: int
) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return _HITS_SCHEMA.empty_table()
    vectors = pa.concat_arrays([*block["vector"].chunks, *shard["vector"].chunks])
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    queries, points = np.split(matrix, [block.num_rows])

    query_ids = block["id"].to_numpy()
    top_hits = ball_tree.TopKHits(
        block["floor_score"].fill_null(ball_tree.LOWEST).to_numpy(),
        block["floor_id"].fill_null(ball_tree.HIGHEST).to_numpy(),
        k,
    )
    excluded_ids = query_ids if exclude_self else None
    ball_tree.search(
        shard["id"].to_numpy(), points, queries, excluded_ids, top_hits, leaf_size
    )
    rows, slots = np.nonzero(top_hits.is_hit)
    hits = top_hits.ids[rows, slots], top_hits.scores[rows, slots]
    return pa.table(
        [block["query"].to_numpy()[rows], query_ids[rows], *hits], schema=_HITS_SCHEMA
    )
