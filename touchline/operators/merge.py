"""Upserts by natural key, where null means "unknown" and never overwrites a value."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from touchline.operators.joins import (
    lookup,
    checkpoint_and_coalesce,
    build_bloom_filter,
)


def has_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(operator.or_, (col(name).isNull() for name in columns))


def latest_non_null(col_name: str, version: Column) -> Column:
    """Aggregate a column to its non-null value with the highest ``version``."""
    return max_by(col_name, when(col(col_name).isNotNull(), version)).alias(col_name)


def generate_id(after: int) -> Column:
    """Generate unique, non-consecutive ids greater than ``after`` without a shuffle.

    The ids depend on partitioning, so use this in the stage that writes or checkpoints the rows.
    """
    return lit(after + 1) + monotonically_increasing_id()


def assign_compact_ids(checkpointed_df: DataFrame, after: int) -> DataFrame:
    """Fill in each null ``id`` from a range about as large as the row count.

    A checkpointed DataFrame has fixed partitions, so ids can be interleaved across them.
    """
    row_index = monotonically_increasing_id() % (1 << 33)
    new_id = (
        after
        + 1
        + row_index * checkpointed_df.rdd.getNumPartitions()
        + spark_partition_id()
    )
    return checkpointed_df.withColumn("id", coalesce("id", new_id))


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Merge ``changes_df``, which must be checkpointed and unique by key, into ``target_df``.

    Every matching target row is updated with the non-null values. Unmatched changes are inserted
    with a null ``id``. As with a unique index, a key containing null matches nothing unless
    ``nulls_match`` is set. Each row's ``action`` is inserted, updated or unchanged.

    Updates use a left join, and inserts are found by probing only the target's key columns. A
    full outer join could neither broadcast a small batch nor split a skewed target key.
    """
    join = partial(lookup, on=key, nulls_match=nulls_match)
    changes_df = changes_df.select(*key, *value_cols)
    source_df = changes_df.toDF(*key, *(f"_new_{name}" for name in value_cols))
    merged_cols = [coalesce(f"_new_{name}", name).alias(name) for name in value_cols]
    action = when(struct(*merged_cols) == struct(*value_cols), "unchanged").otherwise(
        "updated"
    )
    existing_df = join(target_df, source_df, how="left").select(
        "id", *key, *merged_cols, action.alias("action")
    )
    matched_keys_df = join(
        target_df.select(*key), source_df, how="left_semi"
    ).distinct()
    inserted_df = join(changes_df, matched_keys_df, how="left_anti").withColumn(
        "action", lit("inserted")
    )
    return existing_df.unionByName(inserted_df, allowMissingColumns=True)


def preview_upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    *,
    nulls_match: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Compute the updates and inserts of ``upsert`` without shuffling unaffected target rows.

    Returns the target rows to update, with their current values and a ``merged`` struct of the
    new ones, and the changes to insert. Both are read from the same checkpoint.
    """
    source_df = changes_df.select(*key, struct(*value_cols).alias("_new"))
    candidates_df = build_bloom_filter(changes_df, key)(target_df).withColumn(
        "_stored", lit(True)
    )
    merged_values = struct(
        *(coalesce(f"_new.{name}", name).alias(name) for name in value_cols)
    )
    is_new = col("_stored").isNull()
    diff_df = checkpoint_and_coalesce(
        lookup(
            source_df, candidates_df.hint("merge"), key, "left", nulls_match=nulls_match
        )
        .select(*target_df.columns, "_stored", merged_values.alias("merged"))
        .where(is_new | (col("merged") != struct(*value_cols)))
    )
    return diff_df.where(~is_new).drop("_stored"), diff_df.where(is_new).select(
        *key, "merged.*"
    )
