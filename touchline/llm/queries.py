"""Queries that run the corpus operators with production settings on a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    length,
    sha2,
    size,
    sort_array,
)

from touchline.llm import bpe, main_text, quality, toxicity
from touchline.llm.decontamination import find_contamination
from touchline.llm.documents import is_in_fold, text
from touchline.llm.exact_duplicates import mark_duplicates, remove_whitespace
from touchline.llm.language_model import score_documents
from touchline.llm.licences import scan_licences
from touchline.llm.near_duplicates import cluster_near_duplicates
from touchline.llm.tables import read_corpus_table, read_documents, read_pages
from touchline.llm.url_filter import UrlRule, classify_urls

QUALITY_THRESHOLD = 0.7
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def _hash_array(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on 80% of the corpus."""
    return score_documents(read_documents(spark, data_dir), held_out=is_in_fold(5, 1))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    training_pages = main_text.generate_synthetic_pages(
        read_corpus_table(spark, data_dir, "pages")
    )
    model = main_text.fit_extractor(training_pages)
    texts_df = main_text.extract_main_text(read_pages(spark, data_dir), model)
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is toxic."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(docs_df, labels_df)
    return toxicity.score_toxicity(read_documents(spark, data_dir), model)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    digest = sha2(remove_whitespace(text()), 256).alias("text_sha256")
    return mark_duplicates(read_corpus_table(spark, data_dir, "documents"), digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with 25% of the labels held out."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_in_fold(4, 2)
    model = quality.fit_quality(docs_df, labels_df.where(~held_out))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return quality.score_quality(read_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "weakest",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by ``URL_RULES``."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs_df = read_documents(spark, data_dir)
    return bpe.encode_documents(
        docs_df, bpe.load_tokenizer(spark), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _hash_array(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document and their word positions."""
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("base_places").cast("bigint").alias("n_base"),
        array_min("base_places").alias("first_word"),
        array_max("base_places").alias("last_word"),
        array_join("base_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at an 85% similarity threshold on four-word shingles."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, percent=85
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matched items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _hash_array(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )
