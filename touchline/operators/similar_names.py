"""An exact edit-distance join that avoids comparing all pairs.

Each text gets a set of signatures (blocking keys) such that any two texts within two edits share
at least one. An equi-join on the signature yields candidate pairs, and only those are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from touchline.operators.lineage import with_pushdown_barrier

MAX_EDIT_DISTANCE = 2
# The number of deletion signatures is quadratic in length, so longer texts use segments instead.
LONG_TEXT_LENGTH = 128


def _delete_character(text: Column, position: Column) -> Column:
    """Delete the character at a 1-based position; a position past the end has no effect."""
    return overlay(text, lit(""), position, lit(1))


def _deletion_signatures(texts_df: DataFrame, max_deletions: int) -> DataFrame:
    """Generate a signature for every way to delete up to ``max_deletions`` (1 or 2) characters.

    Texts that share a signature differ by at most four edits, so a common word such as "Sporting"
    never makes unrelated names a candidate pair.
    """
    text = col("text")
    first_pos = col("first")
    second_pos = col("second")
    end = F.length(text) + 1
    second_positions = (
        sequence(least(first_pos + 1, end), end) if max_deletions > 1 else array(end)
    )
    variant = _delete_character(_delete_character(text, second_pos), first_pos)
    return (
        texts_df.where(F.length(text) <= LONG_TEXT_LENGTH + MAX_EDIT_DISTANCE)
        .withColumn("first", explode(sequence(lit(1), end)))
        .withColumn("second", explode(second_positions))
        .select("text", xxhash64(variant).alias("signature"))
    )


def _segment_signatures(texts_df: DataFrame, max_offset: int) -> DataFrame:
    """Generate a signature for each third of a long text; two edits leave at least one intact.

    Segments are also generated for lengths and start positions that differ by up to
    ``max_offset``, to match slightly longer, shorter or shifted texts.
    """
    offsets = sequence(lit(-max_offset), lit(max_offset))
    length = F.length("text") + col("stretch")
    segment_index = col("third")
    start, stop = (
        floor(length * n / 3).cast("int") for n in (segment_index, segment_index + 1)
    )
    segment = substring("text", start + col("shift") + 1, stop - start)
    return (
        texts_df.where(F.length("text") > LONG_TEXT_LENGTH)
        .withColumn("stretch", explode(offsets))
        .withColumn("shift", explode(offsets))
        .withColumn("third", explode(lit([0, 1, 2])))
        .select("text", xxhash64(length, segment_index, segment).alias("signature"))
    )


def find_similar_texts(
    query_df: DataFrame,
    reference_df: DataFrame,
    normalizers: Sequence[Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Return all query (``sought``) and reference (``known``) pairs with edit ``distance`` <= 2.

    Both DataFrames must have a single text column. Null and empty texts match nothing.

    With ``normalizers``, texts exactly two edits apart must also be equal under at least one of
    these column functions. Each text then needs only one signature per character and one per
    normalizer, rather than one per pair of characters.
    """

    def build_signatures(
        texts_df: DataFrame, output_col: str, max_offset: int
    ) -> DataFrame:
        # Rows are exploded after this shuffle, so it must not be coalesced based on its size.
        num_partitions = int(
            texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        distinct_df = texts_df.toDF("text").where(col("text") != "").distinct()
        repartitioned_df = distinct_df.repartition(num_partitions, xxhash64("text"))
        signatures_df = _deletion_signatures(
            repartitioned_df, MAX_EDIT_DISTANCE if normalizers is None else 1
        )
        signatures_df = signatures_df.union(
            _segment_signatures(repartitioned_df, max_offset)
        )
        if normalizers:
            hashes = array(
                *(
                    xxhash64(lit(i), normalize("text"))
                    for i, normalize in enumerate(normalizers)
                )
            )
            signatures_df = signatures_df.union(
                repartitioned_df.select("text", explode(hashes))
            )
        return signatures_df.withColumnRenamed("text", output_col)

    # Size estimates also ignore the exploded rows; the merge hint prevents a broadcast join.
    candidates_df = build_signatures(query_df, "sought", MAX_EDIT_DISTANCE).join(
        build_signatures(reference_df, "known", 0).hint("merge"), "signature"
    )
    distance = levenshtein("sought", "known", MAX_EDIT_DISTANCE).alias("distance")
    # Keep downstream equality filters from becoming join keys, which the sort would recompute
    # for every comparison of two signatures.
    pairs_df = candidates_df.select(
        with_pushdown_barrier("sought", "known", distance)
    ).where("distance >= 0")
    if normalizers is not None:
        is_match = col("distance") < MAX_EDIT_DISTANCE
        for normalize in normalizers:
            is_match |= normalize("sought") == normalize("known")
        pairs_df = pairs_df.where(is_match)
    return pairs_df.distinct()
