"""Many-to-one joins that stay parallel when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from touchline.operators.lineage import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Per-value overhead in a broadcast table, including the hash table but not variable-length data.
_BYTES_PER_VALUE = 24
_BYTES_PER_TASK = 8 * 1024 * 1024
# Number of 64-bit words, chosen so that the words and their indices fit the broadcast limit.
_BLOOM_FILTER_WORDS = 1 << 19


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    broadcast: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Set ``broadcast`` if the table
    passes ``fits_broadcast``. Otherwise Spark splits skewed partitions across several tasks.
    It can only do so when the join has its own shuffles, and it would normally share them with an
    upstream or downstream aggregation on the same key. Adding the key's hash to the join condition
    prevents that reuse, and gives the join a cheap leading sort key.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    left_keys, right_keys = (
        [f"`{name}`" for name in names] for names in (key_aliases, key_aliases.values())
    )
    conditions = [
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    ]
    conditions += [
        f"{a} {'<=>' if nulls_match else '='} {b}"
        for a, b in zip(left_keys, right_keys)
    ]
    table = (F.broadcast(table) if broadcast else table).withColumnsRenamed(key_aliases)
    return rows.join(table, expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def _value_size_sql(name: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_size_sql(f"{name}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"{_BYTES_PER_VALUE}L + 8L * zeroifnull(array_size({name}))"
    if isinstance(data_type, StringType | BinaryType):
        return f"{_BYTES_PER_VALUE}L + zeroifnull(octet_length({name}))"
    return f"{_BYTES_PER_VALUE}L"


def _estimate_broadcast_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression estimating in-memory size. Array elements must be numeric."""
    sizes = (
        _value_size_sql(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return expr(f"zeroifnull(sum({' + '.join(sizes)}))")


def _is_broadcast_enabled(table: DataFrame) -> bool:
    return table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"


def fits_broadcast(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether broadcasts are enabled and the checkpointed ``table`` fits in ``max_bytes``."""
    return (
        _is_broadcast_enabled(table)
        and table.agg(_estimate_broadcast_bytes(table)).first()[0] <= max_bytes
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if it passes ``fits_broadcast``.

    Spark has no size statistics for checkpointed DataFrames. By the time it learns the size, it is
    already shuffling the other side of the join, which dominates the cost when that side is large.
    """
    return F.broadcast(table) if fits_broadcast(table) else table


def _checkpoint_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    checkpointed, (size_bytes,) = checkpoint_with_metrics(
        table, _estimate_broadcast_bytes(table)
    )
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed.coalesce(max(size_bytes // _BYTES_PER_TASK, parallelism, 2)),
        size_bytes,
    )


def checkpoint_and_coalesce(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that may be far smaller than its source, and coalesce it by size."""
    return _checkpoint_with_size(table)[0]


def checkpoint_for_lookup(table: DataFrame) -> DataFrame:
    """Like ``checkpoint_and_coalesce``, but add a broadcast hint if the observed size is small."""
    checkpointed, size_bytes = _checkpoint_with_size(table)
    return (
        F.broadcast(checkpointed)
        if _is_broadcast_enabled(table) and size_bytes <= MAX_BROADCAST_BYTES
        else checkpointed
    )


def build_bloom_filter(
    keys: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free Bloom filter that keeps all rows matching ``keys``, and few others.

    Apply it before a join whose keys are too large to broadcast, to avoid shuffling unmatched rows.
    Each key sets two bits in a bounded-size table, so more keys only raise the false positive rate.
    """
    if not _is_broadcast_enabled(keys):
        return lambda rows: rows
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    word_index = expr(f"pmod({hash_sql} >> 12, {_BLOOM_FILTER_WORDS})")
    bit_mask = expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(({hash_sql} >> 6) & 63))"
    )
    bitset = checkpoint_for_lookup(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) == bit_mask
    )
    return lambda rows: rows.join(bitset, might_contain, "left_semi")
