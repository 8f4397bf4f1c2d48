"""Exact document deduplication, ignoring whitespace, using composable polynomial fingerprints.

A fingerprint is the byte sequence evaluated as a polynomial at 256, modulo a prime (Rabin-Karp).
The fingerprint of a concatenation is ``left * 256 ** len(right) + right``, so the chunks of a large
text can be hashed in separate tasks. Texts with equal fingerprints are then compared chunk by chunk
and groups with a hash collision are split, so correctness does not depend on hash strength.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_set,
    count_if,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from touchline.llm.documents import (
    ROW_KEY,
    apply_dedup_decisions,
    select_with_row_key,
    row_sort_keys,
    text,
    join_decisions,
)
from touchline.llm.tasks import map_texts
from touchline.llm.words import WHITE_SPACE
from touchline.operators.joins import lookup
from touchline.operators.lineage import with_pushdown_barrier, checkpoint

CHUNK_BYTES = 1 << 16
# The largest safe prime below 2^62, so the product of two remainders fits in a DECIMAL(38).
MODULUS = (1 << 62) - 10565
_FINGERPRINT_KEY = ["n_bytes", "fingerprint"]
_CHUNK_KEY = [*_FINGERPRINT_KEY, "chunk_no"]


def remove_whitespace(value: Column) -> Column:
    """Remove spaces, tabs, line feeds, form feeds and carriage returns from a string column."""
    for character in WHITE_SPACE.decode():
        value = replace(value, lit(character))
    return value


def _split_into_chunks(df: DataFrame, size: int) -> DataFrame:
    """Explode ``text`` into one row of ``chunk_no`` and ``chunk`` per ``size`` bytes."""
    other_cols = [name for name in df.columns if name != "text"]
    binary_df = df.select(
        *other_cols, with_pushdown_barrier(col("text").cast("binary").alias("bytes"))
    )
    starts = sequence(lit(1), greatest(length("bytes"), lit(1)), lit(size))
    chunk_array = transform(starts, lambda start: substring("bytes", start, size))
    return binary_df.select(
        *other_cols, posexplode(chunk_array).alias("chunk_no", "chunk")
    )


def _hash_chunks(
    chunks: list[bytes], modulus: int
) -> tuple[list[int], list[int], list[int]]:
    stripped = [chunk.translate(None, WHITE_SPACE) for chunk in chunks]
    return (
        [len(chunk) for chunk in stripped],
        [int.from_bytes(chunk) % modulus for chunk in stripped],
        [pow(256, len(chunk), modulus) for chunk in stripped],
    )


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Return each distinct row's key, ``repeats``, ``n_chars``, ``n_bytes`` and ``fingerprint``.

    The last two are computed with whitespace removed and do not depend on ``chunk_bytes``.
    Single-chunk texts are hashed in their input partition; only longer texts are rebalanced.
    """
    texts = select_with_row_key(docs, length(text()).alias("n_chars"), text())
    is_multi_chunk = octet_length("text") > chunk_bytes
    rebalanced_chunks = _split_into_chunks(
        texts.where(is_multi_chunk), chunk_bytes
    ).hint("rebalance", *ROW_KEY, "chunk_no")
    hashed_chunks = map_texts(
        _split_into_chunks(texts.where(~is_multi_chunk), chunk_bytes).union(
            rebalanced_chunks
        ),
        partial(_hash_chunks, modulus=modulus),
        "length bigint, hash bigint, shift bigint",
        source="chunk",
    )

    def combine_hashes(acc: Column, chunk: Column) -> Column:
        shifted = acc.cast("decimal(19)") * chunk["shift"].cast("decimal(19)")
        return ((shifted + chunk["hash"]) % modulus).cast("bigint")

    sorted_chunks = array_sort(
        collect_set(struct("chunk_no", "length", "hash", "shift"))
    )
    zero = lit(0).cast("bigint")
    return hashed_chunks.groupBy(*ROW_KEY, "n_chars").agg(
        count_if(col("chunk_no") == 0).alias("repeats"),
        aggregate(sorted_chunks, zero, lambda acc, chunk: acc + chunk["length"]).alias(
            "n_bytes"
        ),
        aggregate(sorted_chunks, zero, combine_hashes).alias("fingerprint"),
    )


def _resolve_hash_collisions(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Add a ``variant`` column that distinguishes different texts with the same fingerprint.

    All chunks at a position are equal if their min and max are equal. This aggregation streams,
    buffers only two chunks and starts map-side, regardless of the number of duplicates.
    """
    texts = join_decisions(
        select_with_row_key(docs, text()),
        candidates.select(*ROW_KEY, *_FINGERPRINT_KEY),
        "inner",
    )
    chunks = _split_into_chunks(
        texts.withColumn("text", remove_whitespace(col("text"))), chunk_bytes
    )
    differs = (F.min("chunk") != F.max("chunk")).alias("differs")
    collision_keys = checkpoint(
        chunks.groupBy(_CHUNK_KEY).agg(differs).where("differs").select(_CHUNK_KEY)
    )
    if collision_keys.isEmpty():
        return candidates.withColumn("variant", lit(0))
    chunks = checkpoint(lookup(chunks, collision_keys, _CHUNK_KEY, "left_semi"))
    chunk_rank = row_number().over(Window.partitionBy(_CHUNK_KEY).orderBy("chunk"))
    distinct_chunks = (
        chunks.select(*_CHUNK_KEY, "chunk").distinct().withColumn("reading", chunk_rank)
    )
    variants = (
        lookup(chunks, distinct_chunks, [*_CHUNK_KEY, "chunk"])
        .groupBy(ROW_KEY)
        .agg(array_sort(collect_set(struct("chunk_no", "reading"))).alias("variant"))
    )
    return checkpoint(lookup(candidates, variants, ROW_KEY, "left", nulls_match=True))


def _verdicts(docs: DataFrame, chunk_bytes: int, modulus: int) -> DataFrame:
    """Compute ``keep_id``, ``group_size`` and ``kept`` for rows with a non-unique fingerprint."""
    fingerprints = checkpoint(compute_fingerprints(docs, chunk_bytes, modulus))
    duplicate_keys = (
        fingerprints.groupBy(_FINGERPRINT_KEY)
        .agg(F.sum("repeats").alias("n_rows"))
        .where("n_rows > 1")
    )
    candidates = _resolve_hash_collisions(
        docs,
        checkpoint(lookup(fingerprints, duplicate_keys, _FINGERPRINT_KEY, "left_semi")),
        chunk_bytes,
    )
    sort_key = struct((-col("n_chars")).alias("brevity"), *row_sort_keys())
    groups = candidates.groupBy(*_FINGERPRINT_KEY, "variant").agg(
        F.min(sort_key).alias("best"), F.sum("repeats").alias("group_size")
    )
    return lookup(
        candidates, groups, [*_FINGERPRINT_KEY, "variant"], nulls_match=True
    ).select(
        *ROW_KEY,
        "repeats",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (sort_key == col("best")).alias("kept"),
    )


def mark_duplicates(
    docs: DataFrame,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MODULUS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size`` and ``kept``, plus ``extra_cols``.

    Texts are duplicates if they are identical with whitespace removed, so null, empty and blank
    texts form one group. The row with the most characters is kept; ties go to the smallest id,
    nulls last. Rows with the same id and text each count towards ``group_size`` and get the same
    decision. ``extra_cols`` are evaluated before any shuffle; other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    decisions = checkpoint(_verdicts(docs, chunk_bytes, modulus).drop("repeats"))
    joined = join_decisions(
        select_with_row_key(docs, struct(*extra_cols).alias("carried")),
        decisions,
        "left",
    )
    is_unique = col("kept").isNull()
    return joined.select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | col("kept")).alias("kept"),
        "carried.*",
    )


def drop_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``mark_duplicates``."""
    return apply_dedup_decisions(docs, _verdicts(docs, chunk_bytes, MODULUS))
