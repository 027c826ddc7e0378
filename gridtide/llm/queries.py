"""Queries that run the corpus operators on a data directory's tables with production parameters."""

from __future__ import annotations

import os
import string
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.llm import bpe
from gridtide.llm.decontamination import measure_contamination
from gridtide.llm.language_model import score_texts, train_language_model
from gridtide.llm.licenses import scan_licenses
from gridtide.llm.line_dedup import remove_repeated_lines
from gridtide.llm.search import quantize, top_k
from gridtide.llm.simhash import find_simhash_groups
from gridtide.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from gridtide.llm.warc_reader import read_index, read_records
from gridtide.llm.warc_writer import PAGE_ID_FIELD, write_packages
from gridtide.sources.landing import Landing
from gridtide.storage.scratch import materialize, new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
QUERY_STRIDE = 50
TOXICITY_THRESHOLD = 0.5
N_FOLDS, HELD_OUT_FOLD = 7, 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return Landing(spark, data_dir).read_spread("documents")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must not leak into the corpus: ``item_id`` and ``text``."""
    return Landing(spark, data_dir).read("benchmark")


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and the decoded bytes.

    The BPE ranks are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.Vocabulary.read(os.path.join(vocab_dir, RANK_FILE))
    token_ids = F.col("token_ids")
    return bpe.round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        token_ids,
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a classifier chain on the labels table: first ``junk`` (low quality), then ``toxic``."""
    labels = (
        Landing(spark, data_dir).read("labels").withColumn("junk", 1 - F.col("quality"))
    )
    return fit_toxicity(documents(spark, data_dir), labels, ["junk", "toxic"])


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and return each document's text and removal count."""
    return remove_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return tokenize(documents(spark, data_dir)).drop("token_ids")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC and return their record type, payload size and digest."""
    pages = Landing(spark, data_dir).read("pages")
    packages = write_packages(
        pages, new_scratch_path(spark, "archive"), datetime.now(timezone.utc)
    )
    fields = F.col("fields")
    records = materialize(
        read_records(read_index(packages)).select(
            fields[PAGE_ID_FIELD.lower()]
            .cast(pages.schema["page_id"].dataType)
            .alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            _base32_sha1(F.col("payload")).alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses = records.filter(F.col("record_type") == "response")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter(F.col("record_type") == "revisit")
    resolved = revisits.select("page_id", "record_type", "response").join(
        originals, "response"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five others with the highest quantized inner product."""
    embeddings = Landing(spark, data_dir).read("embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions a common (base) license, and all licenses detected."""
    phrase_starts = F.col("phrases.first_word").cast("array<long>")
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(phrase_starts).alias("first_word"),
        F.array_max(phrase_starts).alias("last_word"),
        _join_sorted_distinct(F.col("phrases.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("labels")).alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark word overlap, matched items and contamination flag."""
    return measure_contamination(
        documents(spark, data_dir), benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_join_sorted_distinct(F.col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the classifier chain's label probabilities."""
    scored = score_toxicity(
        documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        (F.col("toxicity.toxic") > TOXICITY_THRESHOLD).alias("toxic"),
        F.col("toxicity.toxic").alias("toxic_probability"),
        F.col("toxicity.junk").alias("junk_probability"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained without the held-out fold."""
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    docs = documents(spark, data_dir).select("doc_id", held_out, "text")
    model = train_language_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_simhash_groups(documents(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def _base32_sha1(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest of ``payload``.

    Every ten hex digits convert to eight base-32 digits. Spark's ``conv`` uses a different
    alphabet, so the result is translated to the standard one.
    """
    hex_chunks = (F.substring(F.sha1(payload), start, 10) for start in range(1, 40, 10))
    digits = F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    letters = string.ascii_uppercase
    return F.translate(digits, string.digits + letters[:22], letters + "234567")


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(
        F.array_sort(F.array_distinct(values.cast("array<string>"))), ","
    )
