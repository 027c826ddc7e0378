"""Detect license notices using an exact set-containment join of text blocks and templates.

A *token* is a word bigram, so token sets retain some word order. A *block* is ``block_words``
consecutive words of a text. Blocks overlap by half, so any template-length passage is fully
contained in one block, regardless of line wrapping. A block matches a template if it contains at
least a ``threshold`` fraction of the template's tokens.

Tokens are sorted by ascending corpus frequency. Two sets with an overlap of ``needed`` tokens must
share one among the first ``size - needed + 1`` of each, so only a template's prefix is joined.
Length and positional filters then prune blocks with too few remaining tokens, and the other
candidates are verified. Filtering causes no false negatives. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.names import quoted_col
from gridtide.llm.license_templates import TEMPLATES, Template
from gridtide.llm.text import document_key, sliding_windows, words
from gridtide.storage.scratch import materialize

MAX_TEMPLATE_CHARS = 2**22


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    block_words: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each document's full text for license templates, returning one row per input row.

    The output columns are ``doc_id``, ``n_words``, ``matches`` (the ``first_word`` of each matching
    block, the template's ``label`` and the ``containment``), ``phrases`` (``first_word`` and
    ``label`` of each exact phrase match), the sorted distinct ``labels``, and ``score`` (the
    maximum containment). Word positions are zero-based. Tied templates are all reported.

    Null and empty texts have no words, no matches and a score of 0. Duplicate rows get the same
    result, rows with the same id but different text are scanned independently, and other columns
    are ignored. Templates are broadcast, so their total length is capped at ``MAX_TEMPLATE_CHARS``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    stride = block_words // 2
    template_df = _tokenize_templates(docs.sparkSession, templates, stride)
    tokenized_docs = docs.select(
        document_key(id_column, text_column).alias("doc"),
        words(quoted_col(text_column)).alias("words"),
    )
    scanned = materialize(_scan_template_tokens(tokenized_docs, template_df))
    positions = scanned.filter(F.col("token").isNotNull())
    counts = F.broadcast(
        materialize(positions.groupBy("token").agg(F.count("*").alias("frequency")))
    )
    matches = _match_blocks_to_templates(
        _build_block_sets(positions.join(counts, "token"), stride),
        _build_template_sets(template_df, counts, threshold),
    )
    return (
        scanned.filter("opens")
        .join(materialize(_aggregate_document_matches(matches)), "doc", "left")
        .select(
            F.col("doc.id").alias("doc_id"),
            F.col("n_words").cast("long"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("matches", "phrases")
            ),
        )
        .withColumn("labels", F.array_sort(F.array_distinct("matches.label")))
        .withColumn("score", F.coalesce(F.array_max("matches.containment"), F.lit(0.0)))
    )


def _bigram_token(pair: Column) -> Column:
    return F.concat(pair["0"], F.lit(" "), pair["1"])


def _collect_tokens_by_rarity() -> Column:
    """Aggregate a group's distinct tokens into an array sorted by ascending corpus frequency."""
    return F.sort_array(F.collect_set(F.struct("frequency", "token")))["token"]


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template], max_words: int
) -> DataFrame:
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    literals = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in template._asdict().items())
        )
        for template in dict.fromkeys(templates)
    ]
    tokens = F.array_compact(
        F.transform(sliding_windows(words(F.col("text")), 2), _bigram_token)
    )
    template_df = spark.range(0, 1, 1, 1).select(F.inline(F.array(*literals)))
    template_df = template_df.select("label", "phrase", "text", tokens.alias("wording"))
    if invalid_template := template_df.filter(
        ~F.size("wording").between(1, max_words - 1)
    ).first():
        raise ValueError(
            f"A template needs 2 to {max_words} words: {invalid_template.text!r}"
        )
    return template_df.drop("text")


def _scan_template_tokens(
    tokenized_docs: DataFrame, template_df: DataFrame
) -> DataFrame:
    """Return the positions of template tokens, with one row per text flagged ``opens``."""
    vocabulary = template_df.select(F.explode("wording").alias("token")).distinct()
    bigrams = F.posexplode_outer(sliding_windows(F.col("words"), 2)).alias(
        "place", "pair"
    )
    return (
        tokenized_docs.select("doc", "words", F.size("words").alias("n_words"))
        .select("doc", "n_words", bigrams)
        .join(
            F.broadcast(vocabulary),
            _bigram_token(F.col("pair")) == F.col("token"),
            "left",
        )
        .withColumn("opens", F.coalesce("place", F.lit(0)) == 0)
        .filter(F.col("opens") | F.col("token").isNotNull())
        .drop("pair")
    )


def _build_block_sets(positions: DataFrame, stride: int) -> DataFrame:
    block_start = F.col("place") - F.col("place") % stride
    block_starts = F.array_distinct(
        F.array(F.greatest(block_start - stride, F.lit(0)), block_start)
    )
    return (
        positions.withColumn("first_word", F.explode(block_starts))
        .groupBy("doc", "first_word")
        .agg(
            _collect_tokens_by_rarity().alias("block_set"),
            F.map_from_entries(F.collect_set(F.struct("place", "token"))).alias(
                "token_at"
            ),
        )
    )


def _build_template_sets(
    template_df: DataFrame, counts: DataFrame, threshold: float
) -> DataFrame:
    min_containment = F.when(F.col("phrase"), 1).otherwise(
        F.lit(threshold).cast("decimal(10, 9)")
    )
    return (
        template_df.withColumn("token", F.explode("wording"))
        .join(counts, "token", "left")
        .groupBy(*template_df.columns)
        .agg(_collect_tokens_by_rarity().alias("template_set"))
        .withColumn(
            "needed", F.ceil(min_containment * F.size("template_set")).cast("int")
        )
    )


def _match_blocks_to_templates(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return one row per (block, template) pair that meets the minimum token overlap."""
    min_overlap = F.col("needed")
    set_size = F.size("block_set")
    prefix = F.slice("template_set", 1, F.size("template_set") - min_overlap + 1)
    prefixes = templates.withColumn("token", F.explode(prefix))
    overlap = F.array_intersect("template_set", "block_set")
    return (
        blocks.select("*", F.posexplode("block_set").alias("position", "token"))
        .join(F.broadcast(prefixes), "token")
        .filter(
            (set_size >= min_overlap) & (set_size - F.col("position") >= min_overlap)
        )
        # A pair can join on several tokens; deduplicate by keeping the row for the rarest one.
        .filter(
            (F.size(overlap) >= min_overlap) & (F.get(overlap, 0) == F.col("token"))
        )
        .withColumn("containment", F.size(overlap) / F.size("template_set"))
    )


def _aggregate_document_matches(matches: DataFrame) -> DataFrame:
    """Aggregate matches per document, after verifying that each phrase's words are consecutive."""

    def phrase_matches_at(start: Column) -> Column:
        doc_tokens = F.transform(
            "wording", lambda _, offset: F.try_element_at("token_at", start + offset)
        )
        return F.col("phrase") & (doc_tokens == F.col("wording"))

    def to_phrase_match(start: Column) -> Column:
        return F.struct(start.alias("first_word"), "label", "wording")

    block_phrases = F.transform(
        F.filter(F.map_keys("token_at"), phrase_matches_at), to_phrase_match
    )
    doc_phrases = F.sort_array(F.array_distinct(F.flatten(F.collect_list("places"))))
    match = F.struct("first_word", "label", "containment")
    return (
        matches.withColumn("places", block_phrases)
        .filter(~F.col("phrase") | (F.size("places") > 0))
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set(match)).alias("matches"),
            F.transform(doc_phrases, lambda phrase: phrase.dropFields("wording")).alias(
                "phrases"
            ),
        )
    )
