"""Pipeline that turns raw documents into training token IDs: four filters, then tokenization.

Each stage takes a Spark session, the output of the previous stage, and the input data directory.
Filters return retained rows unchanged. Null text is treated as an empty string, all texts with no
words are duplicates of each other, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from touchline.llm.bpe import encode_documents, load_tokenizer
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.exact_duplicates import drop_duplicates
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.llm.tables import read_corpus_table
from touchline.llm.toxicity import drop_toxic, fit_toxicity
from touchline.operators.lineage import new_workspace_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    If there are no labels, no rows are dropped.
    """
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(training_docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest ID."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, ``n_tokens`` and SHA-256 of the decoded text."""
    return encode_documents(docs, load_tokenizer(spark), round_trip=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the session's shared workspace."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_workspace_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
