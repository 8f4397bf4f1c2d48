"""Skew-resistant ranking and running aggregates over groups of any size.

A regular window sorts each group in a single task. This module range-partitions rows by group
key and sort order instead, which splits a large group into consecutive chunks. Each chunk is
aggregated independently and then combined with a one-row summary of the preceding chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from touchline.operators.joins import lookup
from touchline.operators.lineage import checkpoint

Order = Sequence[Column | str]

_CHUNK = "_chunk"
_POSITION = "_position"
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate from the start of a group to each row, ignoring nulls."""

    value: Column
    over_frame: Callable[[Column], Column]
    of_chunk: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = Window.currentRow

    def before_row(self) -> RunningAggregate:
        """Return this aggregate excluding the current row; it is null on a group's first row."""
        return replace(self, frame_end=-1)


def running_sum(value: Column) -> RunningAggregate:
    """Return a running aggregate for the cumulative sum."""
    return RunningAggregate(
        value, F.sum, F.sum, lambda local, carry: coalesce(local + carry, local, carry)
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a running aggregate for the cumulative maximum."""
    return RunningAggregate(value, F.max, F.max, greatest)


def running_last(value: Column) -> RunningAggregate:
    """Return a running aggregate for the last non-null value (forward fill)."""
    return RunningAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        lambda column: max_by(column, when(column.isNotNull(), col(_POSITION))),
        coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Sorted groups of rows that can be scanned repeatedly; see ``sort_within_groups``."""

    chunks: DataFrame
    keys: tuple[str, ...]
    n_chunks: int

    @property
    def rows(self) -> DataFrame:
        """The rows, including any columns added by ``scan``."""
        return self.chunks.drop(_CHUNK, _POSITION)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows, preserving their order."""
        return replace(self, chunks=self.chunks.where(condition))

    def scan(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column per running aggregate."""
        chunk_window = Window.partitionBy(_CHUNK, *self.keys).orderBy(_POSITION)
        local_cols = {
            name: agg.over_frame(agg.value).over(
                chunk_window.rowsBetween(Window.unboundedPreceding, agg.frame_end)
            )
            for name, agg in aggregates.items()
        }
        scanned_df = self.chunks.withColumns(local_cols)
        if self.n_chunks > 1:
            scanned_df = self._add_earlier_chunks(scanned_df, aggregates)
        return replace(self, chunks=scanned_df)

    def _add_earlier_chunks(
        self, scanned_df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        chunk_key = [_CHUNK, *self.keys]
        carry_names = {name: f"_carry_{name}" for name in aggregates}
        summaries_df = self.chunks.groupBy(*chunk_key).agg(
            *(
                agg.of_chunk(agg.value).alias(carry_names[name])
                for name, agg in aggregates.items()
            )
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_CHUNK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_cols = {
            carry_names[name]: agg.over_frame(col(carry_names[name])).over(
                preceding_window
            )
            for name, agg in aggregates.items()
        }
        carry_df = (
            summaries_df.withColumns(
                {**carry_cols, "_continues": count("*").over(preceding_window) > 0}
            )
            .where("_continues")
            .drop("_continues")
        )
        # Only a chunk's first group can start earlier, so at most one row per chunk is broadcast.
        joined_df = lookup(
            scanned_df, broadcast(carry_df), chunk_key, "left", nulls_match=True
        )
        combined_cols = {
            name: agg.combine(col(name), col(carry_names[name]))
            for name, agg in aggregates.items()
        }
        return joined_df.withColumns(combined_cols).drop(*carry_names.values())


def sort_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> OrderedGroups:
    """Sort each group of ``keys`` by ``order_by``, which must have no ties within a group.

    This triggers a job: range boundaries are sampled, so the chunks must be checkpointed.
    """
    chunks_df = checkpoint(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {_CHUNK: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )
    return OrderedGroups(chunks_df, tuple(keys), chunks_df.rdd.getNumPartitions())


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number per group, or over all rows if ``keys`` is empty."""
    return (
        sort_within_groups(df, keys, order_by)
        .scan(**{output_col: running_sum(lit(1))})
        .rows
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based bigint row number.

    For small ``n``, Spark applies a window group limit in each task before the shuffle, so no
    single task receives a whole large group and chunking is unnecessary.
    """
    if n >= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return with_row_number(df, keys, order_by, output_col).where(
            col(output_col) <= n
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn(output_col, row_number).where(col(output_col) <= n)
    return top_df.withColumn(output_col, col(output_col).cast("bigint"))


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")
