"""Streaming state and results, stored as merge-on-read tables of partial aggregates.

Without a watermark, Spark's state store would hold every key ever seen on the executors. In a
table, the state of past periods costs nothing until a late row needs it. A micro-batch appends
only its own rows. Compaction is size-tiered, so a row is rewritten only a logarithmic number of
times, and large state is not rewritten until a comparable amount of new data has arrived.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from touchline.operators.joins import lookup
from touchline.sources.warehouse import Transaction, Table

# A partition with more appends than this has its newest ones compacted.
MAX_APPENDS = 16


def _select_writes_to_compact(
    txn: Transaction, table: Table, partition: str
) -> list[str]:
    """Select the two newest writes, then older ones while each is under twice the running total."""
    writes = txn.folders(table)[partition]
    n_selected = 0
    total_size = 0
    for write in reversed(writes):
        size = txn.size(table, partition, write)
        if n_selected >= 2 and size >= 2 * total_size:
            break
        n_selected = n_selected + 1
        total_size = total_size + size
    return writes[-n_selected:]


def append_and_compact(
    txn: Transaction,
    table: Table,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    max_appends: int = MAX_APPENDS,
) -> list[str]:
    """Append ``df``, compact partitions over ``max_appends``, and return the affected partitions."""
    affected_partitions = list(txn.append(table, df, shuffle=True))
    partitions_to_compact = [
        name
        for name in affected_partitions
        if len(txn.folders(table)[name]) > max_appends
    ]
    if writes := {
        name: _select_writes_to_compact(txn, table, name)
        for name in partitions_to_compact
    }:
        compacted_df = merge_fn(txn.read_pieces(table, writes))
        txn.retire(table, writes)
        txn.append(table, compacted_df, shuffle=True)
    return affected_partitions


@dataclass(frozen=True)
class AggregateTable:
    """A table of partial aggregates that can be merged by key, in any order and at any time.

    ``aggregates`` maps each measure to the SQL aggregate that merges it; the table's other columns
    form the grouping key.
    """

    table: Table
    aggregates: Mapping[str, str]
    max_appends: int = MAX_APPENDS

    @classmethod
    def revised(cls, table: Table, value_columns: Sequence[str]) -> AggregateTable:
        """Create a table that takes ``value_columns`` from each key's latest ``revision``."""
        return cls(
            table,
            {
                name: f"max_by({name}, revision)"
                for name in (*value_columns, "revision")
            },
        )

    @property
    def columns(self) -> list[Column]:
        """The aggregate expressions, each aliased to its measure name."""
        return [
            expr(aggregate).alias(name) for name, aggregate in self.aggregates.items()
        ]

    def fold(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key."""
        key_columns = [
            name for name in self.table.columns if name not in self.aggregates
        ]
        return df.groupBy(*key_columns).agg(*self.columns)

    def add(self, txn: Transaction, aggregated_df: DataFrame) -> list[str]:
        """Append a micro-batch's aggregates, one row per key, and return the affected partitions."""
        return append_and_compact(
            txn, self.table, aggregated_df, self.fold, self.max_appends
        )

    def revise(self, txn: Transaction, df: DataFrame) -> None:
        """Upsert ``df`` by key into a table created with ``revised``."""
        self.add(txn, df.withColumn("revision", lit(txn.version)))

    def read(
        self, txn: Transaction, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read one row per key from all or some partitions, including this transaction's writes."""
        df = txn.read(self.table, partitions)
        writes_by_partition = txn.folders(self.table)
        is_compacted = all(
            len(writes_by_partition[name]) == 1
            for name in partitions or writes_by_partition
        )
        return df if is_compacted else self.fold(df)

    def published(
        self, txn: Transaction, partitions: Collection[str], keys_df: DataFrame
    ) -> DataFrame:
        """Return the committed aggregates matching ``keys_df``, without this transaction's writes."""
        return self.current(txn.warehouse.begin(), partitions, keys_df)

    def current(
        self, txn: Transaction, partitions: Collection[str], keys_df: DataFrame
    ) -> DataFrame:
        """Return the aggregates matching ``keys_df``, including this transaction's writes."""
        df = txn.read(self.table, partitions)
        return self.fold(lookup(df, keys_df, keys_df.columns, "left_semi"))
