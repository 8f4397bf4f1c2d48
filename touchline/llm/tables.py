"""Readers for the corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.lineage import repartition_if_few_splits
from touchline.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or ``benchmark`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few input splits to use all cores."""
    return repartition_if_few_splits(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web pages, repartitioning if there are too few input splits to use all cores."""
    return repartition_if_few_splits(
        read_corpus_table(spark, data_dir, "pages"), "page_id"
    )
