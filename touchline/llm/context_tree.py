"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is coded as eight binary decisions. Every bit prefix has its own context tree, whose
nodes are the previous 0 to ``depth`` bytes. A node's weighted probability for its training bits is
the mean of their Krichevsky-Trofimov (KT) probability and the product of its children's weighted
probabilities, which mixes all prunings of the tree. Predictions combine the estimates from all
depths using those weights.

The tree is sharded by the last two bytes of context, and the subtrees are weighted in parallel.
The alphabet size limits each subtree to ``256 ** (depth - 1)`` n-grams, and the shared top levels
(``crown``) to 257 * 255 nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from touchline.llm.words import LOW_BYTE_MASKS, TokenizedTexts, sliding_uint64_view
from touchline.operators.arrow_batches import per_group
from touchline.operators.lineage import checkpoint

# This byte never occurs in UTF-8. It terminates a text and pads the context before the first byte.
END_BYTE = 0xFF
_SHARD_DEPTH = 2
_GRAMS_PER_SHARD = 50_000
_LOG_GAMMA_TABLE = np.array([math.inf, *(math.lgamma(n / 2) for n in range(1, 256))])


def byte_grams(words: TokenizedTexts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and the ``depth`` bytes before it into an int64, with the oldest byte lowest.

    Each text is its words joined by single spaces and terminated by ``END_BYTE``. Returns the
    packed n-grams and the offsets of each text within them.
    """
    if not _SHARD_DEPTH <= depth <= 6:
        raise ValueError(f"the depth must be {_SHARD_DEPTH} to 6 bytes")
    data, word_offsets = words.spaced()
    text_offsets = word_offsets[words.bounds]
    is_empty = words.counts == 0
    data[text_offsets[1:][~is_empty] - 1] = END_BYTE
    pad_positions = np.repeat(text_offsets, np.append(depth + is_empty, 8))
    data = np.insert(data, pad_positions, END_BYTE)

    lengths = np.diff(text_offsets) + is_empty
    run_lengths = np.column_stack([lengths, np.full_like(lengths, depth)]).ravel()
    is_coded = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    grams = (sliding_uint64_view(data)[: len(is_coded)] & LOW_BYTE_MASKS[depth + 1])[
        is_coded
    ]
    return grams.view(np.int64), np.append(0, np.cumsum(lengths))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma of positive multiples of 0.5 by lookup, or Stirling's series if large."""
    result = _LOG_GAMMA_TABLE.take((2 * x).astype(np.int64), mode="clip")
    is_large = 2 * x >= len(_LOG_GAMMA_TABLE)
    x = x[is_large]
    series = 1 / (12 * x) - 1 / (360 * x**3)
    result[is_large] = (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2 + series
    return result


def _get_parent_nodes(nodes: np.ndarray) -> np.ndarray:
    """Drop the oldest context byte from each node key (context bytes, then a bit-prefix byte)."""
    return nodes >> 16 << 8 | nodes & 255


class _TreeLevel:
    """The nodes at one depth, aggregated from input rows. ``place`` maps each row to its node.

    Each row has counts of zeros and ones and, except at the leaf level, a child log probability.
    """

    def __init__(
        self,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        child_log_probs: np.ndarray | None,
    ) -> None:
        self.nodes, self.place = np.unique(nodes, return_inverse=True)
        self.zeros, self.ones = np.bincount(self.place, zeros), np.bincount(
            self.place, ones
        )
        totals = self.zeros + self.ones
        log_kt = (
            _log_gamma(self.zeros + 0.5)
            + _log_gamma(self.ones + 0.5)
            - _log_gamma(totals + 1.0)
        )
        log_kt -= math.log(math.pi)
        log_children = (
            log_kt
            if child_log_probs is None
            else np.bincount(self.place, child_log_probs)
        )
        self.log_weighted = np.logaddexp(log_kt, log_children) - math.log(2)
        self._own_share = np.exp(log_kt - np.logaddexp(log_kt, log_children))
        self._estimates = (np.column_stack([self.zeros, self.ones]) + 0.5) / (
            totals + 1
        )[:, None]

    def contributions(self) -> tuple[np.ndarray, ...]:
        """Return the parent keys, bit counts and log probabilities that feed the parent level."""
        return _get_parent_nodes(self.nodes), self.zeros, self.ones, self.log_weighted

    def predict(
        self, node_indices: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | None
    ) -> np.ndarray:
        """Return the probability of ``bits`` at the given nodes, mixed with ``child_probs``."""
        kt_probs = self._estimates[node_indices, bits]
        return (
            kt_probs
            if child_probs is None
            else child_probs + self._own_share[node_indices] * (kt_probs - child_probs)
        )


def _build_subtrees(
    grams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, list[_TreeLevel]]]:
    """For each of the eight bit positions, yield the n-grams' bits and the levels, leaves first."""
    keys = grams["key"].to_numpy()
    counts = grams["count"].to_numpy()
    symbols, contexts = np.divmod(keys, 1 << 8 * depth)
    for bit_position in range(8):
        bits = symbols >> bit_position & 1
        bit_prefixes = (256 | symbols) >> bit_position + 1
        levels = [
            _TreeLevel(
                contexts << 8 | bit_prefixes, counts * (1 - bits), counts * bits, None
            )
        ]
        for _ in range(depth - _SHARD_DEPTH):
            levels.append(_TreeLevel(*levels[-1].contributions()))
        yield bits, levels


def _compute_subtree_roots(grams: pa.Table, depth: int) -> pa.Table:
    column_names = ["node", "zeros", "ones", "below"]
    roots = (levels[-1].contributions() for _, levels in _build_subtrees(grams, depth))
    return pa.concat_tables(pa.table(list(columns), column_names) for columns in roots)


def _compute_shard_code_lengths(
    grams: pa.Table, depth: int, crown: list[_TreeLevel]
) -> pa.Table:
    code_lengths = np.zeros(len(grams))
    for bits, levels in _build_subtrees(grams, depth):
        node_indices, probs = np.arange(len(grams)), None
        for level in levels:
            node_indices = level.place[node_indices]
            probs = level.predict(node_indices, bits, probs)
        for child_level, level in zip([levels[-1], *crown], crown):
            node_indices = np.searchsorted(
                level.nodes, _get_parent_nodes(child_level.nodes)
            )[node_indices]
            probs = level.predict(node_indices, bits, probs)
        code_lengths -= np.log2(probs)
    return grams.select(["key", "count"]).append_column("bits", pa.array(code_lengths))


def compute_code_lengths(grams: DataFrame, depth: int) -> DataFrame:
    """Add a ``bits`` column with the code length of each n-gram's last byte.

    ``grams`` must hold checkpointed counts of ``byte_grams``. The result is also checkpointed.
    """
    parallelism = grams.sparkSession.sparkContext.defaultParallelism
    n_shards = max(grams.count() // _GRAMS_PER_SHARD, 4 * parallelism)
    subtree_key = shiftright("key", 8 * (depth - _SHARD_DEPTH)) % 256**_SHARD_DEPTH
    sharded_df = grams.withColumn("shard", pmod(xxhash64(subtree_key), lit(n_shards)))
    sharded_df = sharded_df.repartition("shard").sortWithinPartitions("shard")

    compute_roots = partial(
        per_group, solve=partial(_compute_subtree_roots, depth=depth), key="shard"
    )
    roots_df = sharded_df.mapInArrow(
        compute_roots, "node bigint, zeros double, ones double, below double"
    )
    node_totals = roots_df.groupBy("node").sum("zeros", "ones", "below").toArrow()
    depth_one_level = _TreeLevel(*(column.to_numpy() for column in node_totals.columns))
    top_levels = [depth_one_level, _TreeLevel(*depth_one_level.contributions())]

    compute_lengths = partial(
        per_group,
        solve=partial(_compute_shard_code_lengths, depth=depth, crown=top_levels),
        key="shard",
    )
    return checkpoint(
        sharded_df.mapInArrow(compute_lengths, "key bigint, count bigint, bits double")
    )
