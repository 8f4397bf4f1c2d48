"""Word shingling and prefix filtering for set similarity joins."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.tasks import to_list_array, iter_sub_batches, from_list_array
from touchline.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    distinct,
    hash_ngrams,
    offsets,
)

# Shingles are hashed into this many counters, which are split into _NUM_SLICES slices for merging.
NUM_COUNTERS = 1 << 21
_NUM_SLICES = 1 << 10
_LENGTH_BITS = 6
# Similar sets must share one prefix shingle, plus one more per this many shingles of required overlap.
_OVERLAP_PER_EXTRA_MATCH = 16


def compute_shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles.

    A non-empty text with fewer words yields one shingle. The high bits of a hash hold the inverted
    byte length, so long shingles, which unrelated texts rarely share, sort first.
    """
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    pad_positions = np.repeat(words.bounds[1:], size)
    hashes = hash_ngrams(np.insert(words.hashes(), pad_positions, 0), size)[:-size]
    cum_lengths = offsets(np.insert(words.lengths, pad_positions, 0))[:-1]
    inverted_lengths = np.maximum(
        (1 << _LENGTH_BITS) - 1 - (cum_lengths[size:] - cum_lengths[:-size]), 0
    )
    shingles = inverted_lengths << 63 - _LENGTH_BITS | (
        hashes >> _LENGTH_BITS + 1
    ).view(np.int64)
    starts = words.bounds[:-1] + size * np.arange(len(texts))
    stops = starts + np.maximum(words.counts - size + 1, words.counts > 0)
    return [
        distinct(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _count_shingles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's shingles, serializing each nonzero slice in the smallest dtype that fits."""
    counters = np.zeros(NUM_COUNTERS, np.int32)
    for _, texts in iter_sub_batches(batches):
        np.add.at(
            counters,
            np.concatenate(compute_shingle_sets(texts, size)) % NUM_COUNTERS,
            np.int32(1),
        )
    slices = counters.reshape(_NUM_SLICES, -1)
    if len(nonzero_slice_ids := np.flatnonzero(slices.any(axis=1))):
        packed_counts = [
            row.astype(np.min_scalar_type(row.max())).tobytes()
            for row in slices[nonzero_slice_ids]
        ]
        yield pa.record_batch({"slice": nonzero_slice_ids, "counts": packed_counts})


def _merge_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, packed_counts in zip(
            batch["slice"].to_pylist(), batch["counts"].to_pylist()
        ):
            counts = np.frombuffer(
                packed_counts, f"u{len(packed_counts) * _NUM_SLICES // NUM_COUNTERS}"
            )
            totals[slice_id] = totals.get(slice_id, 0) + counts.astype(np.int64)
    if totals:
        yield pa.record_batch(
            {"slice": list(totals), "counts": to_list_array(list(totals.values()))}
        )


def compute_frequency_levels(texts_df: DataFrame, size: int) -> np.ndarray:
    """Return each counter's log-scaled document frequency in excess of the 75th percentile.

    All texts are counted. At least 75% of the counters get level 0, while boilerplate ranks higher.
    Levels only order shingles, so errors affect run time but never cause a missed match.
    """
    count_partition = partial(_count_shingles, size=size)
    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "slice bigint, counts binary"
    )
    totals = partial_counts_df.repartition("slice").mapInArrow(
        _merge_counters, "slice bigint, counts array<bigint>"
    )
    totals = totals.toArrow()
    counters = np.zeros((_NUM_SLICES, NUM_COUNTERS // _NUM_SLICES), np.int64)
    for slice_id, counts in zip(
        totals["slice"].to_pylist(), from_list_array(totals["counts"])
    ):
        counters[slice_id] = counts
    excess = np.maximum(counters.ravel() - np.quantile(counters, 0.75), 0)
    return np.ceil(np.log2(1 + excess)).astype(np.uint8)


def _required_prefix_matches(n_shingles: int, percent: int) -> int:
    return 1 + n_shingles * percent // 100 // _OVERLAP_PER_EXTRA_MATCH


def select_prefix_shingles(
    shingles: np.ndarray, frequency_levels: np.ndarray, percent: int
) -> np.ndarray:
    """Return a set's least frequent shingles, for use in prefix filtering.

    The prefix length is the number of shingles a similar set can lack, plus the required matches.
    All sets use one global order, so the first shingles that similar sets share are in both prefixes.
    """
    prefix_length = len(shingles) * (100 - percent) // 100 + _required_prefix_matches(
        len(shingles), percent
    )
    return shingles[
        np.argsort(frequency_levels[shingles % NUM_COUNTERS], kind="stable")[
            :prefix_length
        ]
    ]


def min_prefix_overlap(n_shingles: int, percent: int) -> int:
    """Return how many prefix shingles a set must share with even the smallest similar set."""
    return _required_prefix_matches(n_shingles * percent // 100, percent)
