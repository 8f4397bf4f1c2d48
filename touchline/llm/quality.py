"""Estimate the probability that a document is high quality, using an additive model of text statistics."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.additive import AdditiveModel, fit_additive
from touchline.llm.documents import doc_id, sample_labelled_documents, text
from touchline.llm.ordinal import sigmoid
from touchline.llm.tasks import to_list_array, map_texts
from touchline.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    hash_ngrams,
    offsets,
    bounds_to_segment_ids,
)

MAX_TRAINING_ROWS = 20_000
# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}


def _compute_repetition_stats(
    hashes: np.ndarray, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate hashes and the count of its most frequent hash."""
    packed_keys, counts = np.unique(
        bounds_to_segment_ids(words.bounds) << 40 | (hashes >> 24).view(np.int64),
        return_counts=True,
    )
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, packed_keys >> 40, counts)
    return (
        words.counts - np.bincount(packed_keys >> 40, minlength=len(max_counts)),
        max_counts,
    )


def _compute_line_stats(value: bytes) -> tuple[float, float, float]:
    """Return bytes per line, duplicate-line byte fraction and fraction of lines with end punctuation."""
    lines = [line for line in map(bytes.strip, value.splitlines()) if line] or [b" "]
    total_bytes = sum(map(len, lines))
    n_punctuated = sum(line[-1] in b'.!?"' for line in lines)
    return (
        total_bytes / len(lines),
        1 - sum(map(len, set(lines))) / total_bytes,
        n_punctuated / len(lines),
    )


def extract_features(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute document-level features, keyed by name. None depends on a language or a word list."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    byte_fractions = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(offsets(values)[words.bounds]) / n_words

    def is_valid_ngram_start(size: int) -> np.ndarray:
        return np.arange(len(hashes)) + size <= words.bounds[1:].repeat(words.counts)

    n_repeated_words, top_word_counts = _compute_repetition_stats(hashes, words)
    unique_placeholders = words.starts.astype(np.uint64) << 24
    ngram_hashes = np.where(
        is_valid_ngram_start(4), hash_ngrams(hashes, 4), unique_placeholders
    )
    line_length, repeated_lines, punctuated_lines = np.array(
        list(map(_compute_line_stats, texts))
    ).T
    return {
        **{
            name: byte_fractions[:, list(byte_class)].sum(axis=1)
            for name, byte_class in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_fractions * np.log2(np.maximum(byte_fractions, 1e-300))
        ).sum(axis=1),
        "n_words": words.counts,
        "word_length": average_over_words(words.lengths),
        "short_words": average_over_words(words.lengths <= 3),
        "long_words": average_over_words(words.lengths >= 15),
        "repeated_words": n_repeated_words / n_words,
        "commonest_word": top_word_counts / n_words,
        "stutter": average_over_words(
            (hashes == np.roll(hashes, -1)) & is_valid_ngram_start(2)
        ),
        "repeated_phrases": _compute_repetition_stats(ngram_hashes, words)[0] / n_words,
        "line_length": line_length,
        "repeated_lines": repeated_lines,
        "finished_lines": punctuated_lines,
    }


FEATURE_NAMES = list(extract_features([b""]))


def _build_feature_matrix(texts: list[bytes]) -> np.ndarray:
    return np.column_stack(list(extract_features(texts).values()))


def fit_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> AdditiveModel:
    """Fit on at most ``max_rows`` documents labelled 1 (high quality) or 0 in ``label_col``.

    Executors extract the features, so no text is collected. Without labels all scores are 0.5.
    """
    sample_df = sample_labelled_documents(docs_df, labels_df, label_col, max_rows)
    rows = map_texts(
        sample_df,
        lambda texts: [to_list_array(_build_feature_matrix(texts))],
        "features array<double>",
    )
    rows = rows.toArrow().sort_by("doc_id")
    features = (
        pc.list_flatten(rows["features"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    return fit_additive(features, rows["label"].to_numpy() > 0)


def score_quality(docs_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and ``weakest`` term.

    ``weakest`` names the feature or feature pair with the lowest contribution. The score depends
    only on the text; null and empty texts are treated as having no words. Duplicate rows are each
    scored, other columns are ignored, and empty input gives an empty result.
    """
    term_names = np.array(
        [" & ".join(FEATURE_NAMES[index] for index in term) for term in model.tables]
    )

    def score_batch(texts: list[bytes]) -> tuple:
        contributions = model.contributions(_build_feature_matrix(texts))
        return (
            sigmoid(sum(contributions, model.intercept)),
            term_names[contributions.argmin(axis=0)],
        )

    return map_texts(
        docs_df.select(doc_id(), text()), score_batch, "score double, weakest string"
    )
