"""Finding benchmark passages in a corpus with a prefix-filtered set join.

A *window* is ``window_words`` consecutive words of a benchmark item, or the whole of a shorter
item. Seen as the set of its word shingles, each at its offset, a window occurs in a document where
the document contains the whole set.

1. One pass over the corpus keeps the places of the shingles that the benchmark has.
2. Their counts order the shingles from rare to common. A window that may miss ``m`` shingles must
   show one of its ``m + 1`` rarest, so only that prefix is joined to the places.
3. Length and positional bounds discard the alignments that do not fit into the document.
4. The remaining alignments are verified shingle by shingle.

Shingles are compared as text, so the result is exact. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.names import quoted_col
from gridtide.llm.text import document_key, key_documents, sliding_windows, words
from gridtide.storage.scratch import materialize

BYTES_PER_BROADCAST_ROW = 64


@dataclass(frozen=True)
class ContaminationRule:
    """What counts as an occurrence of a window, and how many hit words are too many.

    ``max_missing`` shingles of a window may differ, though never all of them. A document is
    contaminated once one word in ``one_in`` is hit. The benchmark's shingles are broadcast if
    they take at most ``broadcast_bytes``, and are joined by a shuffle otherwise.
    """

    window_words: int = 13
    shingle_words: int = 4
    max_missing: int = 0
    one_in: int = 20
    broadcast_bytes: int = 128 * 2**20


def measure_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: how much of it stands in ``items`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurring window),
    ``spans`` (the maximal runs of such words, ``start`` from 0 and ``stop`` exclusive), the sorted
    distinct ``item_ids`` of the occurring windows, and ``contaminated``.

    Null and empty texts have no words and are clean, as is everything if there are no items. An
    item with a null id hits words but is not listed. Repeated rows each get the same result,
    rows that only share an id are measured apart, and other columns are ignored.
    """
    findings = _compute_contamination(docs, items, rule, id_column, text_column)
    return findings.select(
        F.col("doc.id").alias("doc_id"), *findings.drop("doc").columns
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs``, unchanged, that :func:`measure_contamination` finds clean."""
    findings = _compute_contamination(docs, items, rule, id_column, text_column)
    rejected = materialize(findings.filter("contaminated").select("doc").distinct())
    return (
        key_documents(docs, id_column, text_column)
        .join(rejected, "doc", "left_anti")
        .select("row.*")
    )


def _compute_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule,
    id_column: str,
    text_column: str,
) -> DataFrame:
    sources, members, shingles = _index_items(items, rule)
    texts = docs.select(
        document_key(id_column, text_column).alias("doc"),
        words(quoted_col(text_column)).alias("words"),
    )
    scanned = materialize(_scan_shingles(texts, shingles, rule))
    places = scanned.filter(F.col("shingle").isNotNull()).drop("opens")
    found = materialize(_find_window_matches(places, members, rule.max_missing))

    named = found.select("doc", "window").join(sources, "window").groupBy("doc")
    item_ids = named.agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    spans = F.coalesce("spans", F.array())
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]
    )
    enough = (F.col("n_hit") > 0) & (rule.one_in * F.col("n_hit") >= F.col("n_words"))
    return (
        scanned.filter("opens")
        .join(materialize(_merge_hit_spans(found).join(item_ids, "doc")), "doc", "left")
        .select(
            "doc",
            F.col("n_words").cast("long"),
            n_hit.alias("n_hit"),
            spans.alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
        .withColumn("contaminated", enough)
    )


def _runs(items: Column, width: int) -> Column:
    """Every ``width`` consecutive elements, or all elements of a shorter array."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items) - width + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.slice(items, start, width))


def _distinct_with_ids(rows: DataFrame, name: str) -> DataFrame:
    return materialize(
        rows.distinct().withColumn(name, F.monotonically_increasing_id())
    )


def _index_items(items: DataFrame, rule: ContaminationRule) -> tuple[DataFrame, ...]:
    """The items of each distinct window, the shingles of each, and the words of each shingle."""
    in_items = (
        items.select("item_id", words(F.col("text")).alias("all_words"))
        .filter(F.size("all_words") > 0)
        .select(
            "item_id",
            F.explode(_runs(F.col("all_words"), rule.window_words)).alias("words"),
        )
    )
    windows = _distinct_with_ids(in_items.select("words"), "window")
    parts = _runs(F.col("words"), rule.shingle_words)
    in_windows = windows.select(
        "window",
        F.size("words").alias("length"),
        F.size(parts).alias("n_shingles"),
        F.posexplode(parts).alias("offset", "part"),
    )
    shingles = _distinct_with_ids(in_windows.select("part"), "shingle")
    return (
        materialize(
            in_items.join(windows, "words").select("window", "item_id").distinct()
        ),
        materialize(in_windows.join(shingles, "part").drop("part")),
        shingles,
    )


def _scan_shingles(
    texts: DataFrame, shingles: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """The places of the benchmark's shingles, and one row per text that is marked ``opens``."""
    wording = F.array_join("part", " ")
    widths, size = shingles.agg(
        F.array_sort(F.collect_set(F.size("part"))),
        F.sum(F.octet_length(wording) + BYTES_PER_BROADCAST_ROW),
    ).first()
    widths = widths or [1]
    wanted = shingles.select(wording.alias("wording"), "shingle")
    if (size or 0) <= rule.broadcast_bytes:
        wanted = F.broadcast(wanted)

    ahead = [F.col("ahead")[str(shift)] for shift in range(widths[-1])]
    starting_here = [
        F.when(ahead[n - 1].isNotNull(), F.concat_ws(" ", *ahead[:n])) for n in widths
    ]
    return (
        texts.select("doc", "words", F.size("words").alias("n_words"))
        .select(
            "doc",
            "n_words",
            F.posexplode_outer(sliding_windows(F.col("words"), len(ahead))).alias(
                "place", "ahead"
            ),
        )
        .select(
            "*", F.posexplode_outer(F.array(*starting_here)).alias("variant", "wording")
        )
        .join(wanted, "wording", "left")
        .withColumn(
            "opens", (F.coalesce("place", F.lit(0)) == 0) & (F.col("variant") == 0)
        )
        .filter(F.col("opens") | F.col("shingle").isNotNull())
        .select("doc", "n_words", "opens", "place", "shingle")
    )


def _find_window_matches(
    places: DataFrame, members: DataFrame, max_missing: int
) -> DataFrame:
    """The ``start`` and ``stop`` of every occurrence of a window in a document."""
    counts = places.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        "frequency", "shingle", "offset"
    )
    prefixes = (
        members.join(counts, "shingle", "left")
        .withColumn("rarity", F.row_number().over(rarest_first))
        .filter((F.col("rarity") <= max_missing + 1) & F.col("frequency").isNotNull())
    )
    start = F.col("place") - F.col("offset")
    stop = start + F.col("length")
    candidates = (
        places.join(materialize(prefixes), "shingle")
        .filter(
            (F.col("length") <= F.col("n_words"))
            & (start >= 0)
            & (stop <= F.col("n_words"))
        )
        .select("doc", "window", start.alias("start"), stop.alias("stop"))
        .distinct()
    )
    return (
        candidates.join(members, "window")
        .withColumn("place", F.col("start") + F.col("offset"))
        .join(
            places.select("doc", "place", "shingle").distinct(),
            ["doc", "place", "shingle"],
        )
        .groupBy(*candidates.columns, "n_shingles")
        .agg(F.count("*").alias("contained"))
        .filter(F.col("contained") >= F.col("n_shingles") - max_missing)
        .select(*candidates.columns)
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Per document, the union of its occurrences as maximal spans."""
    in_order = Window.partitionBy("doc").orderBy("start")
    reach = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        occurrences.groupBy("doc", "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("opens", F.coalesce(F.col("start") > reach, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(in_order))
        .groupBy("doc", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "extent"
            )
        )
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list("extent")).alias("spans"))
    )
