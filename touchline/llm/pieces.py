r"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

This is a vectorized equivalent of the standard regex, computed from character classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from touchline.llm.words import SPACE, offsets

# The tokenizers library does not recognize letters or numbers added after this Unicode version.
UNICODE_VERSION = "16.0"
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def load_character_classes(spark: SparkSession) -> np.ndarray:
    """Build a lookup table from code point to character class, using Spark's bundled ICU data."""
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, property_name in (
        (_LETTER, "L"),
        (_NUMBER, "N"),
        (_BLANK, "White_Space"),
    ):
        unicode_set = spark._jvm.com.ibm.icu.text.UnicodeSet(
            f"[[:{property_name}:]&[:Age={UNICODE_VERSION}:]]"
        )
        for i in range(unicode_set.getRangeCount()):
            class_table[
                unicode_set.getRangeStart(i) : unicode_set.getRangeEnd(i) + 1
            ] = char_class
    return class_table


def _find_special_token_spans(
    texts: list[bytes], text_offsets: np.ndarray, special_tokens: Iterable[bytes]
) -> np.ndarray:
    """Return the byte spans of special tokens, using leftmost-longest matching."""
    pattern = b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    spans = [
        (offset + match.start(), offset + match.end())
        for text, offset in zip(texts if pattern else [], text_offsets.tolist())
        for match in re.finditer(pattern, text)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _mark_piece_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a piece. No rule crosses ``is_boundary``."""
    is_start = is_boundary.copy()
    is_whitespace = char_classes == _BLANK
    is_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != SPACE
    )
    is_start[:-1] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def pre_tokenize(
    texts: list[bytes], class_table: np.ndarray, special_tokens: Iterable[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all texts, including special tokens, and per-text offsets into them."""
    data = b"".join([*texts, b"\0"])
    text_offsets = offsets([len(text) for text in texts])
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10)
    special_spans = np.searchsorted(
        char_offsets, _find_special_token_spans(texts, text_offsets, special_tokens)
    )

    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[np.searchsorted(char_offsets, text_offsets)] = is_boundary[
        special_spans
    ] = True
    is_start = _mark_piece_starts(code_points, class_table[code_points], is_boundary)
    for start, stop in special_spans:
        is_start[start + 1 : stop] = False
    piece_offsets = char_offsets[is_start]
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_offsets) - 1, buffers)
    return pieces, np.searchsorted(piece_offsets, text_offsets)
