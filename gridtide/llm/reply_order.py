"""Depth-first ordering of the messages in reply trees of any depth or width."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.operators.blocks import with_next_values
from gridtide.storage.scratch import materialize

JUMPS_PER_STEP = 3


def order_depth_first(edges: DataFrame) -> DataFrame:
    """Return each ``message`` with its ``root`` and 0-based ``depth`` and depth-first ``position``.

    ``edges`` holds each message's id and its ``parent`` id (null for roots), and is read more than
    once. Sibling replies are ordered by id.

    An Euler tour enters and exits each message once. Every move points to its successor, and
    pointer jumping counts the remaining moves in a number of joins logarithmic in the size of the
    largest tree. No move has two predecessors, so the joins have no hot key.
    """
    moves = materialize(_build_euler_tour(edges))
    finished = moves.filter(F.col("next").isNull())
    while not (pending := moves.filter(F.col("next").isNotNull())).isEmpty():
        successors = pending.unionByName(finished)
        for _ in range(JUMPS_PER_STEP):
            pending = _jump_pointers(pending, successors)
        moves = materialize(pending)
        finished = finished.unionByName(moves.filter(F.col("next").isNull()))

    entry_moves = finished.filter(F.col("move") > 0).withColumn("root", -F.col("last"))
    tree_sizes = entry_moves.filter(F.col("move") == F.col("root")).select(
        "root", "entries"
    )
    return entry_moves.join(tree_sizes.toDF("root", "size"), "root").select(
        F.col("move").alias("message"),
        "root",
        (F.col("exits") - F.col("entries")).alias("depth"),
        (F.col("size") - F.col("entries")).alias("position"),
    )


def _build_euler_tour(edges: DataFrame) -> DataFrame:
    """Build the tour's moves: ``id`` enters a message and ``-id`` exits it. Ids must be positive."""
    message = F.col("message")
    parent = F.col("parent")
    replies = edges.filter(parent.isNotNull()).select("message", "parent")
    first_replies = (
        replies.groupBy("parent").agg(F.min("message")).toDF("message", "first_reply")
    )
    roots = edges.filter(parent.isNull()).select("message", "parent")

    def build_move(move: Column, next_move: Column) -> Column:
        counts = (move > 0).cast("long").alias("entries"), (move < 0).cast(
            "long"
        ).alias("exits")
        return F.struct(
            move.alias("move"), next_move.alias("next"), move.alias("last"), *counts
        )

    entry_move = build_move(message, F.coalesce("first_reply", -message))
    exit_move = build_move(-message, F.coalesce("next_message", -parent))
    return (
        with_next_values(replies, ["parent"], "message", ["message"])
        .unionByName(roots, allowMissingColumns=True)
        .join(first_replies, "message", "left")
        .select(F.inline(F.array(entry_move, exit_move)))
    )


def _jump_pointers(moves: DataFrame, successors: DataFrame) -> DataFrame:
    """Run one pointer jump, extending each move's tour segment with its successor's segment."""
    left = moves.alias("own")
    right = successors.alias("other")
    # To avoid skew on the null key, finished moves use their own id as join key but never match.
    join_key = F.coalesce("own.next", "own.move")
    join_condition = (join_key == F.col("other.move")) & F.col("own.next").isNotNull()
    totals = [
        (F.col(f"own.{name}") + F.coalesce(f"other.{name}", F.lit(0))).alias(name)
        for name in ("entries", "exits")
    ]
    last = F.coalesce("other.last", "own.last").alias("last")
    return left.join(right, join_condition, "left").select(
        "own.move", "other.next", last, *totals
    )
