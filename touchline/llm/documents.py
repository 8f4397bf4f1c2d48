"""Helpers for keying, sampling and filtering DataFrames with ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from touchline.operators.joins import broadcast_if_small, lookup
from touchline.operators.lineage import checkpoint

# Ids may be null or duplicated, so the join key for decisions is the id plus a hash of the text.
ROW_KEY = ["doc_id", "text_key"]


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column as a string, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_with_row_key(docs_df: DataFrame, *columns: Column) -> DataFrame:
    """Select the ``ROW_KEY`` columns followed by ``columns``."""
    return docs_df.select(doc_id(), xxhash64(text()).alias("text_key"), *columns)


def row_sort_keys() -> list[Column]:
    """Return sort keys that order by ascending id, nulls last, and break ties by text hash."""
    return [col("doc_id").isNull().alias("anonymous"), *map(col, ROW_KEY)]


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the decimal ``doc_id`` mod ``n_folds`` is ``fold``; false for null."""
    return (crc32(doc_id().cast("string")) % n_folds).eqNullSafe(fold)


def join_decisions(keyed_df: DataFrame, decisions_df: DataFrame, how: str) -> DataFrame:
    """Join rows to checkpointed decisions on ``ROW_KEY``, broadcasting the decisions if small."""
    return lookup(
        keyed_df, broadcast_if_small(decisions_df), ROW_KEY, how, nulls_match=True
    )


def anti_join_by_key(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows whose key is in the checkpointed ``excluded_df``, preserving all columns."""
    keyed_df = select_with_row_key(docs_df, struct("*").alias("row"))
    return join_decisions(keyed_df, excluded_df.select(ROW_KEY), "left_anti").select(
        "row.*"
    )


def apply_dedup_decisions(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Deduplicate using ``kept`` and ``repeats``: keep one row per kept key and none for the rest.

    Rows without a decision are retained. Among rows sharing a key, the one whose JSON sorts first
    is kept.
    """
    affected_df = checkpoint(
        decisions_df.where("NOT kept OR repeats > 1").select(*ROW_KEY, "kept")
    )
    duplicate_keys_df = affected_df.where("kept")
    if duplicate_keys_df.isEmpty():
        return anti_join_by_key(docs_df, affected_df)
    duplicates_df = join_decisions(
        select_with_row_key(docs_df, struct("*").alias("row")),
        duplicate_keys_df,
        "left_semi",
    )
    deduplicated_df = duplicates_df.groupBy(ROW_KEY).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return anti_join_by_key(docs_df, affected_df).union(deduplicated_df.select("row.*"))


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by hash, returning ``doc_id``, ``label`` and ``text``.

    Null ids and labels are ignored. Duplicate ids are collapsed to their maximum label and text.
    """
    valid_labels_df = labels_df.select(
        doc_id(), col(label_col).cast("int").alias("label")
    ).dropna()
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    matched_df = lookup(
        docs_df.select(doc_id()).distinct(), valid_labels_df, ["doc_id"]
    )
    sampled_df = checkpoint(sample_by_hash(checkpoint(matched_df), max_rows, "doc_id"))
    joined_df = docs_df.select(doc_id(), text()).join(broadcast(sampled_df), "doc_id")
    return joined_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sample_by_hash(df: DataFrame, max_rows: int, *key: str) -> DataFrame:
    """Return a deterministic sample: the ``max_rows`` rows with the smallest hash of ``key``.

    A limit collects up to ``max_rows`` rows from every partition, so rows whose hash is almost
    certainly too large are filtered out first.
    """
    key_hash = shiftrightunsigned(xxhash64(*key), 1)
    is_candidate = key_hash / 2.0**63 <= (2 * max_rows + 100) / max(df.count(), 1)
    return df.where(is_candidate).orderBy(key_hash, *key).limit(max_rows)
