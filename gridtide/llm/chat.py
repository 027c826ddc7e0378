"""Convert messages that quote each other, such as emails and forum posts, into chat conversations.

A line's quote level is its number of leading ``>`` marks, except inside a fenced code block.
Consecutive lines at the same level form a paragraph, whose sentences are the *passages*. These are
hashed ignoring case, whitespace and punctuation, so a quote still matches if it was shortened or
rewrapped. Each quoted passage is joined to its source, the latest earlier message in the thread
that contains it unquoted. A message's parent is the one it quotes most at the lowest matched level.
Only built-in functions are used, and no thread, passage or message forces its rows into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.arrays import bind
from gridtide.functions.names import quoted_col
from gridtide.llm.reply_order import order_depth_first
from gridtide.operators.blocks import BLOCK_SIZE
from gridtide.operators.positions import with_position_by_ranges
from gridtide.storage.scratch import materialize

TURNS_PER_PART = 256
# The ChatML markers that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_QUOTE_MARKS = r"^[ \t]*>[> \t]*"
_FENCE = r"^ {0,3}```[^`]*$"
_ATTRIBUTION = r"(?i)\b(wrote|writes|schrieb|a écrit|escribió) ?:\s*$"
_SENTENCE_END = r"[.!?]\s|[。！？]"


def link_replies(
    messages: DataFrame,
    follow_unquoted: bool = True,
    thread_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Deduplicate messages, strip their quotes and link each to the message it replies to.

    The output columns are ``thread``, ``turn``, ``role``, ``body``, ``n_quoted_lines``,
    ``replies_to`` (the parent's turn), ``by_quote`` (whether a quote identified the parent), the
    ``conversation`` id, and the zero-based ``depth`` and depth-first ``position`` within it.
    Attribution lines like "Sam wrote:" are stripped with the quote below them. A message with no
    matched quote replies to the previous one in its thread or, if ``follow_unquoted`` is false,
    starts a conversation. Ties between equally quoted messages resolve to the latest.

    Rows are deduplicated on the four input columns, and other columns are ignored. Null thread ids
    form a single thread. Null turns sort first, and ties are ordered by role and a hash of the
    text. A null text produces an empty body, and an empty input produces no rows.
    """
    input_columns = thread_column, order_column, role_column, text_column
    df = messages.select(*map(quoted_col, input_columns)).toDF(
        "thread", "turn", "role", "text"
    )
    parsed = materialize(
        df.withColumn("parts", bind(_parse_lines(F.col("text")), _parts)).select(
            F.monotonically_increasing_id().alias("row"),
            F.struct("thread").alias("scope"),
            "turn",
            "role",
            F.xxhash64("text").alias("content"),
            "parts.*",
        )
    )
    dedup_keys = ["scope", "turn", "role", "content"]
    deduped = parsed.groupBy(*dedup_keys).agg(F.min("row").alias("row"))
    numbered = materialize(
        with_position_by_ranges(deduped, [], dedup_keys).withColumnRenamed(
            "position", "message"
        )
    )

    predecessors = numbered.select("scope", F.col("message") + 1, "message")
    fallback = F.col("previous") if follow_unquoted else F.lit(None)
    paragraphs = numbered.join(parsed.select("row", "paragraphs"), "row")
    links = materialize(
        numbered.join(_find_quoted_parents(paragraphs, block_size), "message", "left")
        .join(
            predecessors.toDF("scope", "message", "previous"),
            ["scope", "message"],
            "left",
        )
        .select(
            "message",
            F.coalesce("quoted", fallback).alias("parent"),
            F.col("quoted").isNotNull().alias("by_quote"),
        )
    )
    turns = numbered.select(
        F.col("message").alias("parent"), F.col("turn").alias("replies_to")
    )
    return (
        numbered.join(order_depth_first(links), "message")
        .join(links.join(turns, "parent"), "message", "left")
        .join(parsed.select("row", "body", "n_quoted_lines"), "row")
        .select(
            "scope.thread",
            "turn",
            "role",
            "body",
            "n_quoted_lines",
            "replies_to",
            F.coalesce("by_quote", F.lit(False)).alias("by_quote"),
            F.col("root").alias("conversation"),
            "depth",
            "position",
        )
    )


def format_conversations(
    linked: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render the result of :func:`link_replies` as ChatML, in reply order.

    A long conversation is split across rows, numbered by ``part`` from 0. Each row has ``thread``,
    ``conversation``, ``turns``, ``reply_to`` (their parent turns), ``n_quote_links`` (how many
    parents were identified by quotes) and ``text``. A null role is rendered as ``unknown``. Turn
    markers inside a message are escaped with a space after their first character, so they cannot
    be mistaken for real delimiters.
    """
    content = F.concat(F.coalesce("role", F.lit("unknown")), F.lit("\n"), "body")
    for marker in (TURN_START, TURN_END):
        content = F.replace(content, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    rendered = F.concat(F.lit(TURN_START), content, F.lit(f"{TURN_END}\n")).alias(
        "rendered"
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "turn", "replies_to", rendered))
    )
    part = F.floor(F.col("position") / turns_per_part).alias("part")
    return (
        linked.groupBy("thread", "conversation", part)
        .agg(
            sorted_turns.alias("messages"),
            F.count_if("by_quote").alias("n_quote_links"),
        )
        .select(
            "thread",
            "conversation",
            "part",
            F.col("messages.turn").alias("turns"),
            F.col("messages.replies_to").alias("reply_to"),
            "n_quote_links",
            F.array_join("messages.rendered", "").alias("text"),
        )
    )


def _find_indices(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the indices where ``predicate(item, index)`` is true."""
    return F.array_compact(
        F.transform(items, lambda item, i: F.when(predicate(item, i), i))
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into its ``text``, quote ``level`` and ``is_blank``, ignoring quote marks."""

    def annotate_lines(lines: Column, fences: Column) -> Column:
        def annotate_line(line: Column, i: Column) -> Column:
            in_code = F.size(F.filter(fences, lambda fence: fence < i)) % 2 == 1
            n_marks = F.regexp_count(
                F.regexp_extract(line, _QUOTE_MARKS, 0), F.lit(">")
            )
            return F.struct(
                line.alias("text"),
                F.when(line.contains(">") & ~in_code, n_marks)
                .otherwise(0)
                .alias("level"),
                (F.btrim(line, F.lit("> \t\r")) == "").alias("is_blank"),
            )

        return F.transform(lines, annotate_line)

    def parse_with_fences(lines: Column) -> Column:
        fences = _find_indices(
            lines, lambda line, _: line.contains("```") & line.rlike(_FENCE)
        )
        return bind(fences, lambda bound_fences: annotate_lines(lines, bound_fences))

    return bind(F.split(F.coalesce(text, F.lit("")), "\n"), parse_with_fences)


def _parts(lines: Column) -> Column:
    """Extract a message's ``body``, ``n_quoted_lines`` and ``paragraphs`` at all quote levels."""

    def is_content(line: Column, i: Column) -> Column:
        next_line = F.get(lines, i + 1)
        after_next = F.get(lines, i + 2)
        next_level = F.when(next_line["is_blank"], after_next["level"]).otherwise(
            next_line["level"]
        )
        precedes_quote = F.coalesce(next_level, F.lit(0)) > line["level"]
        return ~(precedes_quote & line["text"].rlike(_ATTRIBUTION))

    def build_parts(content_lines: Column) -> Column:
        unquoted_lines = F.filter(content_lines, lambda line: line["level"] == 0)
        return F.struct(
            F.btrim(F.array_join(unquoted_lines["text"], "\n"), F.lit("\r\n")).alias(
                "body"
            ),
            (F.size(content_lines) - F.size(unquoted_lines)).alias("n_quoted_lines"),
            _split_paragraphs(content_lines).alias("paragraphs"),
        )

    return bind(F.filter(lines, is_content), build_parts)


def _split_paragraphs(lines: Column) -> Column:
    """Split at blank lines and level changes into paragraphs with ``level`` and ``passages``."""

    def is_paragraph_start(line: Column, i: Column) -> Column:
        return line["is_blank"] | ~line["level"].eqNullSafe(
            F.get(lines, i - 1)["level"]
        )

    def build_paragraph(start: Column, stop: Column) -> Column:
        paragraph_lines = F.slice(
            lines, start + 1, F.coalesce(stop, F.size(lines)) - start
        )
        passages = _split_passages(F.array_join(paragraph_lines["text"], "\n")).alias(
            "passages"
        )
        return F.struct(F.get(lines, start)["level"].alias("level"), passages)

    def split_at(starts: Column) -> Column:
        return F.zip_with(starts, F.slice(starts, 2, F.size(starts)), build_paragraph)

    return bind(_find_indices(lines, is_paragraph_start), split_at)


def _split_passages(paragraph: Column) -> Column:
    def normalize(sentence: Column) -> Column:
        return F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", "")

    def hash_passage(passage: Column) -> Column:
        return F.struct(
            F.xxhash64(passage).alias("digest"), F.length(passage).alias("chars")
        )

    passages = F.transform(F.split(F.lower(paragraph), _SENTENCE_END), normalize)
    return F.transform(F.array_remove(passages, ""), hash_passage)


def _find_quoted_parents(parsed: DataFrame, block_size: int) -> DataFrame:
    """Return the parent, ``quoted``, of each message that has a matched quote.

    A passage's latest source is looked up within a block of messages, falling back to the latest
    source in earlier blocks. This avoids skew when a passage repeats throughout a thread.
    """
    passage_keys = ["scope", "digest"]
    occurrences = (
        parsed.select("scope", "message", F.inline("paragraphs"))
        .select("scope", "message", "level", F.inline("passages"))
        .withColumn("block", F.floor(F.col("message") / block_size))
        .withColumn("writer", F.when(F.col("level") == 0, F.col("message")))
    )

    def get_latest_source(partition_keys: list[str], order_column: str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(order_column)
        return F.max("writer").over(window.rangeBetween(Window.unboundedPreceding, -1))

    prior_block_sources = (
        occurrences.groupBy(*passage_keys, "block")
        .agg(F.max("writer").alias("writer"))
        .select(
            *passage_keys,
            "block",
            get_latest_source(passage_keys, "block").alias("far"),
        )
        .filter(F.col("far").isNotNull())
    )
    return (
        occurrences.withColumn(
            "near", get_latest_source([*passage_keys, "block"], "message")
        )
        .filter(F.col("level") > 0)
        .join(prior_block_sources, [*passage_keys, "block"], "left")
        .withColumn("quoted", F.coalesce("near", "far"))
        .filter(F.col("quoted").isNotNull())
        .groupBy("message", "level", "quoted")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("message")
        .agg(
            F.max(F.struct(-F.col("level"), "chars", "quoted"))["quoted"].alias(
                "quoted"
            )
        )
    )
