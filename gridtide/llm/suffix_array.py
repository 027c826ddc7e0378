"""Distributed suffix array construction and repeated substring detection over symbol sequences.

The input has one row per symbol: its sequence ``doc``, its position ``place`` in that sequence,
the ``symbol`` itself, and ``rest``, the number of symbols from it to the end of its contiguous
segment. Suffixes end at the segment boundary. A suffix is *earlier* than another if its
``(doc, place)`` is smaller. Only built-in functions are used, and no group exceeds a document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.operators.positions import with_position_by_ranges
from gridtide.storage.scratch import materialize

SEED_SYMBOLS = 8
BLOCK_SIZE = 256


@dataclass(frozen=True)
class DoublingLevel:
    """One iteration of prefix doubling.

    ``names`` maps each distinct prefix to its lexicographic ``rank``. A prefix's ``parts`` are the
    previous-level ranks of its consecutive chunks of ``part_width`` symbols, or null past the end.
    """

    names: DataFrame
    part_width: int


def rank_suffixes(
    symbols: DataFrame, seed: int = SEED_SYMBOLS
) -> tuple[DataFrame, list[DoublingLevel]]:
    """Add a ``rank`` column that orders the suffixes and ties only for identical ones.

    The first sort compares ``seed`` symbols and each later one doubles the prefix length, until
    the number of distinct ranks stops growing. Only distinct prefixes are sorted, so duplicates
    add no sorting cost or extra iterations.
    """
    doc_window = Window.partitionBy("doc").orderBy("place")
    ranked = symbols.withColumn("rank", F.col("symbol"))
    levels, width, n_parts, n_ranks = [], 1, seed, -1
    while True:
        parts = [
            F.when(F.col("rest") > offset, F.lead("rank", offset).over(doc_window))
            for offset in range(0, n_parts * width, width)
        ]
        prefixes = materialize(ranked.withColumn("parts", F.array(*parts)))
        prefix_ranks = materialize(
            prefixes.select("parts")
            .distinct()
            .orderBy("parts")
            .withColumn("rank", F.monotonically_increasing_id())
        )
        prev_n_ranks = n_ranks
        n_ranks = prefix_ranks.count()
        if n_ranks == prev_n_ranks:
            return prefixes.drop("parts"), levels
        levels.append(DoublingLevel(prefix_ranks, width))
        ranked = prefixes.drop("rank").join(prefix_ranks, "parts").drop("parts")
        width, n_parts = width * n_parts, 2


def find_longest_earlier_matches(
    suffixes: DataFrame, levels: list[DoublingLevel], block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each ranked suffix's longest common prefix with an earlier suffix in ``suffixes``.

    The result has the suffix's ``start`` and the earlier one's ``source``, both structs of ``doc``
    and ``place``, and the match ``length``. Suffixes without a match are omitted.
    """
    start = F.struct("doc", "place")
    first_occurrences = materialize(
        suffixes.groupBy("rank", "symbol").agg(F.min(start).alias("start"))
    )
    exact_duplicates = (
        suffixes.join(
            first_occurrences.select("rank", F.col("start").alias("source")), "rank"
        )
        .filter(start != F.col("source"))
        .select(start.alias("start"), "source", F.col("rest").alias("length"))
    )
    entries = _add_lcp_lengths(
        materialize(with_position_by_ranges(first_occurrences, [], ["rank"])), levels
    )

    match_dfs = [exact_duplicates]
    span = 1
    n_distinct = first_occurrences.count()
    while span <= n_distinct:
        span *= block_size
        entries = materialize(_match_lcp_intervals(entries, span))
        matched = entries.filter(F.col("settled") & (F.col("length") > 0))
        match_dfs.append(matched.select("start", "source", "length"))
        entries = entries.filter(~F.col("settled"))
    return reduce(DataFrame.unionByName, match_dfs)


def _add_lcp_lengths(suffix_array: DataFrame, levels: list[DoublingLevel]) -> DataFrame:
    """Compute each entry's LCP length with its ``left`` and ``right`` neighbours.

    Neighbours are compared from the top level down: equal parts count in full, and the first
    mismatched parts are expanded at the next level. Entries with no common prefix are omitted.
    """

    def select_side(name: str, shift: int) -> DataFrame:
        return suffix_array.select(
            (F.col("position") - shift).alias("position"),
            "symbol",
            F.col("rank").alias(name),
            F.col("start").alias(f"{name}_start"),
        )

    pairs = (
        select_side("a", 0)
        .join(select_side("b", 1), ["position", "symbol"])
        .withColumn("shared", F.lit(0))
    )
    parts_equal = F.zip_with(
        "a_parts", "b_parts", lambda a, b: F.coalesce(a == b, F.lit(False))
    )
    n_equal = F.coalesce(F.array_position(parts_equal, False).cast("int") - 1, F.lit(0))
    for level in reversed(levels):
        for name in ("a", "b"):
            parts_lookup = level.names.withColumnsRenamed(
                {"rank": name, "parts": f"{name}_parts"}
            )
            pairs = pairs.join(parts_lookup, name, "left")
        pairs = pairs.withColumn("n_equal", n_equal).select(
            "position",
            "a_start",
            "b_start",
            (F.col("shared") + F.col("n_equal") * level.part_width).alias("shared"),
            *(F.get(f"{name}_parts", "n_equal").alias(name) for name in ("a", "b")),
        )

    def build_entry(
        shift: int, start_column: str, left: Column, right: Column
    ) -> Column:
        position = (F.col("position") + shift).alias("position")
        lcp_lengths = left.alias("left"), right.alias("right")
        return F.struct(position, F.col(start_column).alias("start"), *lcp_lengths)

    lcp, zero = F.col("shared"), F.lit(0)
    entry_pair = F.array(
        build_entry(0, "a_start", zero, lcp), build_entry(1, "b_start", lcp, zero)
    )
    entries = pairs.select(F.inline(entry_pair)).groupBy("position", "start")
    return entries.agg(F.max("left").alias("left"), F.max("right").alias("right"))


def _match_lcp_intervals(entries: DataFrame, span: int) -> DataFrame:
    """Match each entry within its block of ``span`` positions of the suffix array.

    An entry's best match is in the deepest enclosing LCP interval that contains an earlier suffix,
    which extends to the nearest earlier suffix on the left or right. The entry is ``settled``
    unless a deeper interval crosses the block boundary. Settled entries can be dropped, because
    their source matches every other suffix at least as well. Only the earliest member of each open
    interval moves on to the larger blocks, with ``left`` and ``right`` spanning the dropped entries.
    """
    entry = F.struct("position", "start", "left", "right")
    padding = F.array(F.lit(None))
    right_lcps = F.concat(padding, "block.right")
    left_lcps = F.concat("block.left", padding)
    index = F.col("index")
    left_dist = F.col("before")
    right_dist = F.col("after")
    is_earlier = F.transform(
        "ages", lambda start_rank: start_rank < F.get("ages", index)
    )

    def argsort(items: Column) -> Column:
        indexed = F.transform(
            items, lambda item, i: F.struct(item.alias("item"), i.alias("at"))
        )
        return F.sort_array(indexed)["at"]

    def find_first_true(flags: Column) -> Column:
        return F.nullif(F.array_position(flags, True), F.lit(0)).cast("int")

    def build_match(length_column: str, idx: Column) -> Column:
        match = F.struct(
            F.col(length_column).alias("length"), F.get("starts", idx).alias("source")
        )
        return F.when(idx.isNotNull(), match)

    n_left = F.coalesce(left_dist, index + 1)
    n_right = F.coalesce(right_dist, F.size("gaps"))
    best = F.greatest(
        build_match("left", index - left_dist), build_match("right", index + right_dist)
    )
    length = F.coalesce("best.length", F.lit(0))
    return (
        entries.groupBy(F.floor(F.col("position") / span))
        .agg(F.sort_array(F.collect_list(entry)).alias("block"))
        .select(
            "block",
            F.zip_with(right_lcps, left_lcps, lambda a, b: F.least(a, b)).alias("gaps"),
        )
        .withColumn("starts", F.col("block.start"))
        .withColumn("ages", argsort(argsort(F.col("starts"))))
        .select("gaps", "starts", "ages", F.posexplode("block").alias("index", "entry"))
        .select("gaps", "starts", "ages", "index", "entry.position", "entry.start")
        .withColumn("earlier", is_earlier)
        .withColumn("before", find_first_true(F.reverse(F.slice("earlier", 1, index))))
        .withColumn(
            "after", find_first_true(F.slice("earlier", index + 2, F.size("earlier")))
        )
        .withColumn("left", F.array_min(F.slice("gaps", index + 2 - n_left, n_left)))
        .withColumn("right", F.array_min(F.slice("gaps", index + 2, n_right)))
        .withColumn("best", best)
        .select(
            "position",
            "start",
            "left",
            "right",
            "best.source",
            length.alias("length"),
            (length >= F.greatest("left", "right")).alias("settled"),
        )
    )
