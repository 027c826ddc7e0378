"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the Spark session, the previous stage's output and the data directory containing
its auxiliary tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.names import quoted_col
from gridtide.llm import queries
from gridtide.llm.decontamination import drop_contaminated
from gridtide.llm.line_dedup import remove_repeated_lines
from gridtide.llm.simhash import drop_near_duplicates
from gridtide.llm.toxicity import drop_toxic
from gridtide.storage.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labels in ``sf_dir``.

    Null and empty texts count as non-toxic. Duplicate rows get the same result.
    """
    model = queries.train_toxicity_model(spark, sf_dir)
    return drop_toxic(docs, model, "toxic", queries.TOXICITY_THRESHOLD)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first occurrence, and update ``n_chars``.

    All rows are preserved, even if their text is null or becomes empty.
    """
    packed = docs.select(
        "doc_id", "text", F.struct(*map(quoted_col, docs.columns)).alias("row")
    )
    outputs = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in outputs:
        is_shorter = F.col("n_lines_removed") > 0
        outputs["n_chars"] = F.when(is_shorter, F.length("text")).otherwise(
            outputs["n_chars"]
        )
    return remove_repeated_lines(packed).select(
        *(col.alias(name) for name, col in outputs.items())
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest ID in each SimHash cluster.

    Duplicate rows share a cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, queries.benchmark(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and token IDs, with digests of the tokens and decoded text.

    Null and empty texts produce no tokens. All other columns are dropped.
    """
    return queries.tokenize(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
