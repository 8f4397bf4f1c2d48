"""Count text units across a corpus and sum per-unit weights for each text.

Units are 64-bit keys, such as hashed words or packed bytes. Their table grows with the corpus and
stays distributed. Only its most frequent keys are broadcast, which also keeps hot keys from
skewing the join used for the remaining keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from touchline.llm.tasks import list_array_from_offsets, map_texts, iter_sub_batches
from touchline.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts
from touchline.operators.joins import lookup
from touchline.operators.lineage import checkpoint

MAX_BROADCAST_KEYS = 1 << 19
# A task merges its buffered counts above this size, and flushes if over half this many keys remain.
_MAX_BUFFERED_COUNTS = 2_000_000

# Returns the keys for a batch of texts (at least one per text) and per-text offsets into them.
UnitExtractor = Callable[[TokenizedTexts], tuple[np.ndarray, np.ndarray]]
_KeyCounts = tuple[np.ndarray, np.ndarray]


def _merge_counts(partial_counts: list[_KeyCounts]) -> _KeyCounts:
    codes, keys = pd.factorize(
        np.concatenate([keys for keys, _ in partial_counts]), size_hint=1 << 16
    )
    counts = np.bincount(
        codes, np.concatenate([counts for _, counts in partial_counts])
    )
    return keys, counts.astype(np.int64)


def _count_partition_units(
    batches: Iterator[pa.RecordBatch], units: UnitExtractor
) -> Iterator[pa.RecordBatch]:
    buffer: list[_KeyCounts] = []
    for sub_batch, texts in iter_sub_batches(batches):
        keys, bounds = units(TokenizedTexts(texts, WHITESPACE_TRANSLATION))
        is_training = ~sub_batch["held_out"].to_numpy(zero_copy_only=False)
        buffer.append(_merge_counts([(keys, np.repeat(is_training, np.diff(bounds)))]))
        if sum(len(keys) for keys, _ in buffer) > _MAX_BUFFERED_COUNTS:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0][0]) > _MAX_BUFFERED_COUNTS // 2:
                yield pa.record_batch(list(buffer.pop()), ["key", "count"])
    if buffer:
        yield pa.record_batch(list(_merge_counts(buffer)), ["key", "count"])


def count_units(texts_df: DataFrame, units: UnitExtractor) -> DataFrame:
    """Return a checkpointed table of every ``key`` and its ``count`` in rows not ``held_out``."""
    partial_counts_df = texts_df.select("held_out", "text").mapInArrow(
        partial(_count_partition_units, units=units), "key bigint, count bigint"
    )
    return checkpoint(
        partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))
    )


def _select_most_frequent(table: DataFrame, max_keys: int) -> DataFrame:
    """Select at most ``max_keys`` top keys, using a histogram of counts to avoid a global sort."""
    bucket_col = floor(8 * log2(col("count") + 1))
    cumulative_keys = 0
    for bucket, n_keys in sorted(
        table.groupBy(bucket_col).count().collect(), reverse=True
    ):
        cumulative_keys += n_keys
        if cumulative_keys > max_keys:
            return table.where(bucket_col > bucket)
    return table


class _BroadcastWeights:
    """A broadcast lookup of the weights of a table's most frequent keys."""

    def __init__(self, units: UnitExtractor, table: DataFrame, max_keys: int) -> None:
        self.units = units
        self.names = [name for name in table.columns if name not in ("key", "count")]
        top_rows = (
            _select_most_frequent(table, max_keys).select("key", *self.names).toArrow()
        )
        keys, *weights = (column.to_numpy() for column in top_rows.columns)
        # Append a zero weight for missing keys, which get_indexer maps to -1.
        lookup_table = pd.Index(keys), [np.append(values, 0.0) for values in weights]
        self._content = table.sparkSession.sparkContext.broadcast(lookup_table)

    def columns(self, words: TokenizedTexts) -> list:
        """Return each text's unit count, weight sums over broadcast keys, and unmatched keys."""
        index, weights = self._content.value
        keys, bounds = self.units(words)
        positions = index.get_indexer(keys)
        missing = np.flatnonzero(positions < 0)
        sums = [np.add.reduceat(values[positions], bounds[:-1]) for values in weights]
        return [
            np.diff(bounds),
            *sums,
            list_array_from_offsets(keys[missing], np.searchsorted(missing, bounds)),
        ]


def sum_weights(
    texts_df: DataFrame,
    tables: dict[str, tuple[UnitExtractor, DataFrame]],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace ``text`` with the sums of each table's weights over the text's units.

    Each table has ``key``, ``count`` and weight columns. A text's unit count is returned in a
    column named after the table.
    """
    broadcasts = {
        name: _BroadcastWeights(*table, max_keys) for name, table in tables.items()
    }

    def sum_broadcast_weights(texts: list[bytes]) -> list:
        words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
        return [
            column
            for broadcast in broadcasts.values()
            for column in broadcast.columns(words)
        ]

    ddl_fields = []
    for name, broadcast in broadcasts.items():
        sum_fields = [f"{weight_col} double" for weight_col in broadcast.names]
        ddl_fields += [f"{name} bigint", *sum_fields, f"rare_{name} array<bigint>"]
    partial_sums_df = map_texts(texts_df, sum_broadcast_weights, ", ".join(ddl_fields))
    partial_sums_df = checkpoint(
        partial_sums_df.withColumn("row", monotonically_increasing_id())
    )

    rare_weights = [
        lookup(
            partial_sums_df.select("row", explode(f"rare_{name}").alias("key")),
            table,
            ["key"],
        )
        for name, (_, table) in tables.items()
    ]
    weight_cols = [
        weight_col
        for broadcast in broadcasts.values()
        for weight_col in broadcast.names
    ]
    rare_weights = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rare_weights
    )
    rare_sums_df = rare_weights.groupBy("row").agg(
        *(F.sum(name).alias(f"rest_{name}") for name in weight_cols)
    )
    totals = {name: col(name) + zeroifnull(f"rest_{name}") for name in weight_cols}
    temp_cols = ["row", *(f"rare_{name}" for name in tables), *rare_sums_df.columns]
    return (
        partial_sums_df.join(rare_sums_df, "row", "left")
        .withColumns(totals)
        .drop(*temp_cols)
    )
