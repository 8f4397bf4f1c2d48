"""Detect benchmark contamination in documents using winnowing fingerprints.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the k-gram with the minimum hash in each
window of words. The selection depends only on the window, so a document and a benchmark item that
share a window select the same k-gram. The two sides are joined on these fingerprints, and each
seed match is extended word by word in both directions to check that it covers a full window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from touchline.llm.documents import ROW_KEY, select_with_row_key, text, anti_join_by_key
from touchline.llm.tasks import map_texts
from touchline.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    distinct,
    hash_ngrams,
    bounds_to_segment_ids,
)
from touchline.operators.joins import lookup
from touchline.operators.lineage import checkpoint

WINDOW_WORDS = 10
GRAM_WORDS = 6
# Document fingerprints are pre-filtered with a bitmap of benchmark fingerprints before the shuffle.
# Its size is fixed, so more false positives reach the join as it fills up.
_BITMAP_BITS = 1 << 27
_SEEDS_SCHEMA = (
    "n_words bigint, seeds array<struct<window int, fingerprint bigint, position bigint,"
    " before array<binary>, gram array<binary>, after array<binary>>>"
)


def winnow(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each window.

    Each window covers ``width`` hashes and begins at one of ``starts``.
    """
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int32)
    for step in range(1, min(width, len(hashes))):
        np.maximum(
            min_offsets[:-step],
            (hashes[step:] <= min_hashes[:-step]) * step,
            out=min_offsets[:-step],
        )
        np.minimum(min_hashes[:-step], hashes[step:], out=min_hashes[:-step])
    return distinct(starts + min_offsets[starts])


class _Winnower:
    """Collects seeds for a batch of texts: fingerprints with the context needed to extend them."""

    def __init__(self, texts: list[bytes]) -> None:
        self.words = TokenizedTexts(texts, PUNCTUATION_TRANSLATION)
        self.owner, self._hashes = (
            bounds_to_segment_ids(self.words.bounds),
            self.words.hashes(),
        )
        self.words_left = self.words.bounds[1:][self.owner] - np.arange(len(self.owner))
        self.seeds: list[list[tuple]] = [[] for _ in texts]

    def add(
        self, window: int, start_mask: np.ndarray, bitmap: np.ndarray | None = None
    ) -> None:
        """Add seeds for the windows starting at ``start_mask``, filtered by ``bitmap`` if given."""
        gram_size = min(GRAM_WORDS, window)
        gram_hashes = hash_ngrams(self._hashes, gram_size).view(np.int64)
        positions = winnow(
            gram_hashes, np.flatnonzero(start_mask), window - gram_size + 1
        )
        if bitmap is not None:
            bit_indices = gram_hashes[positions] % _BITMAP_BITS
            positions = positions[
                bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            ]
        slice_words = self.words.between
        bounds = self.words.bounds.tolist()
        for pos, row, fingerprint in zip(
            positions.tolist(),
            self.owner[positions].tolist(),
            gram_hashes[positions].tolist(),
        ):
            before = slice_words(max(pos + gram_size - window, bounds[row]), pos)[::-1]
            after = slice_words(pos + gram_size, min(pos + window, bounds[row + 1]))
            seed = (
                window,
                fingerprint,
                pos - bounds[row],
                before,
                slice_words(pos, pos + gram_size),
                after,
            )
            self.seeds[row].append(seed)


def _extract_benchmark_seeds(texts: list[bytes], window: int) -> tuple:
    winnower = _Winnower(texts)
    effective_window = np.minimum(winnower.words.counts, window)[winnower.owner]
    for size in distinct(effective_window).tolist():
        winnower.add(size, (effective_window == size) & (winnower.words_left >= size))
    return winnower.words.counts, winnower.seeds


def _extract_document_seeds(
    texts: list[bytes], window_sizes: Sequence[int], bitmap: np.ndarray
) -> tuple:
    winnower = _Winnower(texts)
    for size in window_sizes:
        winnower.add(size, winnower.words_left >= size, bitmap)
    return winnower.words.counts, winnower.seeds


def _build_fingerprint_bitmap(item_seeds_df: DataFrame) -> np.ndarray:
    bits_df = item_seeds_df.select(
        pmod("fingerprint", lit(_BITMAP_BITS)).cast("int").alias("bit")
    )
    bitmap_words = (
        bits_df.groupBy(expr("bit >> 6"))
        .agg(expr("bit_or(1L << (bit & 63))"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_BITS >> 6, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bitmap


def _match_extension_length(side: str) -> Column:
    """Count the consecutive words that the document and item share on one side of a seed match."""
    is_equal = zip_with(
        side, f"item_{side}", lambda doc_word, item_word: doc_word.eqNullSafe(item_word)
    )
    return array_position(array_append(is_equal, False), False) - 1


def _positions_to_ranges(positions: Column) -> Column:
    """Collapse sorted positions into half-open ``[start, stop)`` ranges."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("stop")),
    )


def _find_matching_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and ``n_words``, and the matching spans by row key and ``item_id``."""
    if window < 1:
        raise ValueError("a window needs a word")
    item_seeds_df = map_texts(
        benchmark_df.select("item_id", text()),
        lambda texts: _extract_benchmark_seeds(texts, window),
        _SEEDS_SCHEMA,
    )
    item_seeds_df = checkpoint(
        item_seeds_df.select("item_id", inline("seeds")).drop("position").distinct()
    )
    window_sizes = [
        row.window for row in item_seeds_df.select("window").distinct().collect()
    ]
    bitmap = docs_df.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(item_seeds_df)
    )
    doc_seeds_df = map_texts(
        select_with_row_key(docs_df, text()),
        lambda texts: _extract_document_seeds(texts, window_sizes, bitmap.value),
        _SEEDS_SCHEMA,
    )
    doc_seeds_df = checkpoint(doc_seeds_df)

    item_seeds_df = item_seeds_df.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    joined_df = doc_seeds_df.select(*ROW_KEY, inline("seeds")).join(
        item_seeds_df, ["fingerprint", "window", "gram"]
    )
    start = col("position") - _match_extension_length("before")
    stop = col("position") + F.size("gram") + _match_extension_length("after")
    spans_df = joined_df.select(
        *ROW_KEY, "item_id", "window", start.alias("start"), stop.alias("stop")
    )
    return doc_seeds_df.drop("seeds"), spans_df.where("stop - start >= window")


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and sorted ``item_ids``.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lower-cased. A window is ``window_words`` consecutive words
    of an item, or the whole item if it is shorter. Every word inside an occurrence of a window
    counts as a hit, and ``spans`` gives their zero-based positions. Null and empty texts have no
    words. Duplicate items are listed once, and items with a null id produce hits but are not
    listed. Duplicate documents are preserved, other columns are ignored, and an empty benchmark
    produces no hits.
    """
    word_counts_df, spans_df = _find_matching_spans(docs_df, benchmark_df, window_words)
    span_positions = transform(
        collect_set(struct("start", "stop")),
        lambda span: sequence(span.start, span.stop - 1),
    )
    hits_df = spans_df.groupBy(ROW_KEY).agg(
        sort_array(array_distinct(flatten(span_positions))).alias("hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = coalesce("hit", array())
    return lookup(word_counts_df, hits_df, ROW_KEY, "left", nulls_match=True).select(
        "doc_id",
        "n_words",
        F.size(hit_positions).cast("bigint").alias("n_hit"),
        _positions_to_ranges(hit_positions).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds any hit, preserving all columns."""
    # Use a constant item id so that a passage shared by many items is joined only once.
    _, spans_df = _find_matching_spans(
        docs_df, benchmark_df.withColumn("item_id", lit(0)), window_words
    )
    return anti_join_by_key(docs_df, checkpoint(spans_df.select(ROW_KEY).distinct()))
