"""Deleting the later copies of runs of lines that repeat within or across documents.

Each document becomes a sequence of line ids. A suffix array over the sequences gives, for every
line, the longest run from there that also starts somewhere earlier. Such a run is deleted if it

- has ``MIN_WORDS`` words,
- has ``min_chars`` characters, counting one line end per line, since not all text has spaces,
- holds a line, not blank, that occurs ``MIN_COPIES`` times, or
- is a whole document that is not blank.

So only blank lines and a word or two that recur by chance stay, and even they go along with a
repeated passage that they are part of.

*Earlier* means in a document with a smaller id, or higher up in the same one. Null ids come first,
and documents that share an id are ordered by a digest of their text. Rows with equal id and text
are one document. Lines are equal if their 128-bit hashes are, without surrounding blanks.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.arrays import bind
from gridtide.functions.names import quoted_col
from gridtide.llm.suffix_array import find_longest_earlier_matches, rank_suffixes
from gridtide.llm.text import WHITESPACE_WORD_PATTERN, document_key, key_documents
from gridtide.storage.scratch import materialize

MIN_WORDS = 3
MIN_CHARS = 30
MIN_COPIES = 10


def find_repeated_runs(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The maximal runs of lines that repeat an earlier run, and where that one starts.

    The columns are ``doc_id``, ``first_line``, ``n_lines``, ``source_id`` and ``source_line``.
    Lines count from 0. A run may overlap other runs and its own source.
    """
    return _find_maximal_runs(docs, min_chars, id_column, text_column).select(
        F.col("doc.id").alias("doc_id"),
        F.col("start").alias("first_line"),
        (F.col("stop") - F.col("start")).alias("n_lines"),
        F.col("source.doc.id").alias("source_id"),
        F.col("source.place").alias("source_line"),
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every row of ``docs``, with the lines of its :func:`repeated_runs` deleted from the text.

    ``n_lines_removed`` is added, in place of any column of that name; all other columns stay. Null
    and empty texts stay as they are, and a copy of a whole earlier document becomes empty.
    Repeated rows all get the same text, and an empty table stays empty.
    """
    runs = _find_maximal_runs(docs, min_chars, id_column, text_column).groupBy("doc")
    cuts = runs.agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cuts")
    )
    text = F.col("row")[text_column]
    shortened = bind(
        F.split(text, "\n"), lambda lines: _remove_line_ranges(lines, F.col("cuts"))
    )
    untouched = F.struct(text.alias("text"), F.lit(0).alias("n_removed"))
    outputs = {name: F.col("row")[name] for name in docs.columns} | {
        text_column: F.col("result.text"),
        "n_lines_removed": F.col("result.n_removed").cast("long"),
    }
    # The cuts grow with the corpus, so they are never broadcast.
    return (
        key_documents(docs, id_column, text_column)
        .join(materialize(cuts).hint("merge"), "doc", "left")
        .withColumn(
            "result", F.when(F.col("cuts").isNull(), untouched).otherwise(shortened)
        )
        .select(*(value.alias(name) for name, value in outputs.items()))
    )


def _find_maximal_runs(
    docs: DataFrame, min_chars: int, id_column: str, text_column: str
) -> DataFrame:
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    suffixes, levels = rank_suffixes(
        _build_line_sequences(docs, min_chars, id_column, text_column)
    )
    matches = find_longest_earlier_matches(suffixes, levels).select(
        "start.*", "source", "length"
    )
    return (
        matches.join(suffixes, ["doc", "place"])
        .filter(F.col("length") >= F.col("lines_needed"))
        .groupBy("doc", (F.col("place") + F.col("length")).alias("stop"))
        .agg(F.min("place").alias("start"), F.min_by("source", "place").alias("source"))
    )


def _build_line_sequences(
    docs: DataFrame, min_chars: int, id_column: str, text_column: str
) -> DataFrame:
    """The stretches of repeated lines, but for short blank ones, with a row for each line.

    A line that occurs once is in no repeated run, so it only ends a stretch. ``lines_needed`` is
    the length of the shortest run from a line that goes if it repeats, or null if there is none.
    """
    content = F.btrim("content", F.lit(" \t\r"))
    # Words past the first MIN_WORDS change nothing, so they are not counted.
    n_words = F.size(F.split("content", WHITESPACE_WORD_PATTERN, MIN_WORDS + 1)) - 1
    lines = materialize(
        docs.select(
            document_key(id_column, text_column), F.split(quoted_col(text_column), "\n")
        )
        .toDF("doc", "lines")
        .withColumn("n_lines", F.size("lines"))
        .select("doc", "n_lines", F.posexplode_outer("lines").alias("place", "content"))
        .filter(F.col("place").isNotNull())
        .select(
            "doc",
            "n_lines",
            "place",
            F.xxhash64(content).alias("high"),
            F.xxhash64(F.lit("low"), content).alias("low"),
            (F.length(content) + 1).alias("chars"),
            n_words.alias("words"),
        )
    )
    short_copy = F.when(
        F.col("words").between(1, MIN_WORDS - 1), F.struct("doc", "place")
    )
    is_common = F.count_distinct(short_copy) >= MIN_COPIES
    line_ids = materialize(
        lines.groupBy("high", "low")
        .agg(F.count("*").alias("count"), is_common.alias("is_common"))
        .filter(F.col("count") > 1)
        .select(
            "high", "low", "is_common", F.monotonically_increasing_id().alias("symbol")
        )
    )

    in_document = Window.partitionBy("doc").orderBy("place")
    stretch = Window.partitionBy("doc", "stretch")

    def before(size: str) -> Column:
        return F.sum(size).over(stretch.orderBy("place")) - F.col(size)

    def lines_to_reach(size: str, least: int) -> Column:
        until_enough = stretch.orderBy(f"{size}_before").rangeBetween(
            Window.unboundedPreceding, least - 1
        )
        has_enough = F.col(f"stretch_{size}") - F.col(f"{size}_before") >= least
        return F.when(
            has_enough, F.max("place").over(until_enough) - F.col("place") + 1
        )

    words = F.when(F.col("is_common"), MIN_WORDS).otherwise(F.col("words"))
    has_words = F.col("stretch_words") > 0
    lines_needed = F.least(
        lines_to_reach("words", MIN_WORDS),
        lines_to_reach("chars", min_chars),
        F.when(has_words & (F.col("rest") == F.col("n_lines")), F.col("rest")),
    )
    return (
        lines.join(line_ids, ["high", "low"])
        .select("doc", "n_lines", "place", "symbol", "chars", words.alias("words"))
        .distinct()
        .withColumn("stretch", F.col("place") - F.row_number().over(in_document))
        .withColumns(
            {
                "rest": F.max("place").over(stretch) - F.col("place") + 1,
                "stretch_chars": F.sum("chars").over(stretch),
                "stretch_words": F.sum("words").over(stretch),
            }
        )
        .filter(has_words | (F.col("stretch_chars") >= min_chars))
        .withColumns({"chars_before": before("chars"), "words_before": before("words")})
        .select("doc", "place", "symbol", "rest", lines_needed.alias("lines_needed"))
    )


def _remove_line_ranges(lines: Column, cuts: Column) -> Column:
    """The text of the lines outside the cuts, whose starts and stops both rise."""
    resumes = F.concat(F.array(F.lit(0)), cuts["stop"])
    breaks = F.concat(cuts["start"], F.array(F.size(lines)))

    def between(first: Column, stop: Column) -> Column:
        return F.slice(lines, first + 1, F.greatest(stop - first, F.lit(0)))

    def result(kept: Column) -> Column:
        n_removed = F.size(lines) - F.size(kept)
        return F.struct(
            F.concat_ws("\n", kept).alias("text"), n_removed.alias("n_removed")
        )

    return bind(F.flatten(F.zip_with(resumes, breaks, between)), result)
