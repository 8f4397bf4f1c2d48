"""Vectorized tokenization and hashing of text batches, using NumPy arrays of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return bytes.maketrans(
        separators + ascii_uppercase.encode(),
        b" " * len(separators) + ascii_lowercase.encode(),
    )


WHITESPACE_TRANSLATION = _build_translation_table(WHITE_SPACE)
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of uint64 values with full avalanche."""
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` items starting at each position, zero-padding at the end."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    ngrams = hashes.copy()
    for shift in range(1, size):
        ngrams *= _GOLDEN
        ngrams += padded[shift : shift + len(hashes)]
    return mix_hash64(ngrams)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class TokenizedTexts:
    """A batch of texts split into lowercase words using one of the ``*_TRANSLATION`` tables.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``text_starts[t]`` and
    contains the words from ``bounds[t]`` up to, but not including, ``bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], rule: bytes) -> None:
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(rule), np.uint8
        )
        is_word_byte = self.data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.text_starts = offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally truncated to its first ``max_bytes``."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        block_offsets = offsets(lengths + 7 >> 3)
        word_ids = bounds_to_segment_ids(block_offsets)
        byte_offsets = np.arange(len(word_ids)) - block_offsets[word_ids] << 3
        remaining = lengths[word_ids] - byte_offsets
        blocks = sliding_uint64_view(self.data)[self.starts[word_ids] + byte_offsets]
        blocks &= LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return np.add.reduceat(
            mix_hash64(blocks + remaining.view(np.uint64) * _GOLDEN), block_offsets[:-1]
        )

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and the word offsets."""
        keep_mask = self.data != SPACE
        keep_mask[self.ends] = True
        return self.data[keep_mask], offsets(self.lengths + 1)

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words with indices in ``[start, stop)``."""
        if start >= stop:
            return []
        span = self.data[self.starts[start] : self.ends[stop - 1]].tobytes()
        return [word for word in span.split(b" ") if word]
