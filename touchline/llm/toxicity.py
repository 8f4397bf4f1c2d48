"""Toxicity severity scoring using ordinal regression on hashed words and word stems.

Weights are non-negative and are not normalized by text length, so adding benign text cannot
dilute the score of an abusive passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, desc, ln, try_divide, zeroifnull

from touchline.llm.documents import doc_id, sample_labelled_documents, text
from touchline.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from touchline.llm.tasks import (
    filter_texts,
    list_array_from_offsets,
    map_texts,
    iter_sub_batches,
)
from touchline.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    distinct,
    bounds_to_segment_ids,
)
from touchline.operators.lineage import checkpoint

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 1_000
SEVERITY_GRADES = 3
TOXICITY_THRESHOLD = 0.5
_STEM_BYTES = 5
_L1_PENALTY = 10.0


def _hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of every word and its stem, and the term offsets of each text."""
    words = TokenizedTexts(texts, PUNCTUATION_TRANSLATION)
    terms = np.column_stack([words.hashes(), ~words.hashes(_STEM_BYTES)])
    return terms.ravel().view(np.int64), 2 * words.bounds


def _build_term_features(texts: list[bytes], vocabulary: pd.Index) -> SparseMatrix:
    """Build a sparse matrix of sublinear term frequencies, 1 + log(tf), over the vocabulary."""
    terms, bounds = _hash_terms(texts)
    term_ids = vocabulary.get_indexer(terms)
    in_vocab = np.flatnonzero(term_ids >= 0)
    rows = np.searchsorted(bounds, in_vocab, side="right") - 1
    flat_indices, counts = np.unique(
        rows * len(vocabulary) + term_ids[in_vocab], return_counts=True
    )
    shape = len(texts), len(vocabulary)
    return SparseMatrix(
        shape, *np.divmod(flat_indices, len(vocabulary)), 1 + np.log(counts)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression model over a ``vocabulary`` of hashed terms. Grade 0 is non-toxic."""

    vocabulary: pd.Index
    ordinal: OrdinalModel

    def assess(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's expected grade, probability of a grade above 0, and median grade."""
        probs = self.ordinal.chances(_build_term_features(texts, self.vocabulary))
        grades = self.ordinal.grades
        median = grades[(probs.cumsum(axis=1) > 0.5).argmax(axis=1)]
        return probs @ grades, probs @ (grades > 0), median


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for sub_batch, texts in iter_sub_batches(batches):
        terms, bounds = _hash_terms(texts)
        codes, terms = pd.factorize(terms)
        rows, codes = np.divmod(
            distinct(bounds_to_segment_ids(bounds) * len(terms) + codes), len(terms)
        )
        is_toxic = sub_batch["label"].to_numpy()[rows] > 0
        counts = [
            np.bincount(codes[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([terms, *counts], ["term", "toxic", "clean"])


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> pa.Table:
    """Select the terms most overrepresented in toxic texts by log-likelihood ratio (``evidence``)."""
    toxic_rate = sample.agg(avg((col("label") > 0).cast("int"))).first()[0] or 1.0
    partial_counts = sample.mapInArrow(
        _count_document_frequencies, "term bigint, toxic bigint, clean bigint"
    )
    counts = (
        partial_counts.groupBy("term")
        .sum("toxic", "clean")
        .toDF(*partial_counts.columns)
    )
    doc_freq = col("toxic") + col("clean")

    def llr_term(count_col: str, prior: float) -> Column:
        return zeroifnull(col(count_col) * ln(try_divide(count_col, doc_freq * prior)))

    llr = (llr_term("toxic", toxic_rate) + llr_term("clean", 1 - toxic_rate)).alias(
        "evidence"
    )
    candidates = counts.where(col("toxic") > doc_freq * toxic_rate).select("term", llr)
    return candidates.orderBy(desc("evidence"), "term").limit(max_terms).toArrow()


def _collect_training_data(
    sample: DataFrame, vocabulary: pd.Index
) -> tuple[SparseMatrix, np.ndarray]:
    def featurize(texts: list[bytes]) -> tuple:
        features = _build_term_features(texts, vocabulary)
        bounds = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        return list_array_from_offsets(
            features.columns, bounds
        ), list_array_from_offsets(features.values, bounds)

    rows = map_texts(
        sample, featurize, "columns array<int>, values array<double>"
    ).toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    coords = pc.list_parent_indices(rows["columns"]), pc.list_flatten(rows["columns"])
    values = pc.list_flatten(rows["values"]).to_numpy()
    features = SparseMatrix(
        (len(rows), len(vocabulary)), *(c.to_numpy() for c in coords), values
    )
    return features, rows["label"].to_numpy()


def _assign_severity_grades(
    binary_labels: np.ndarray, scores: np.ndarray, n_grades: int
) -> np.ndarray:
    """Bucket the toxic rows into equal-sized severity grades by score quantile."""
    thresholds = np.quantile(
        scores[binary_labels > 0], np.arange(1, n_grades) / n_grades
    )
    return binary_labels * (1 + np.searchsorted(thresholds, scores))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    n_grades: int = SEVERITY_GRADES,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents graded in ``labels[label_col]`` (0 is clean).

    Feature selection runs in Spark and keeps the ``max_terms`` most discriminative terms. Binary
    labels carry no severity, so an initial fit ranks the toxic texts, which are then bucketed into
    ``n_grades`` for a second fit. If the labels contain a single grade, the model always predicts
    that grade; with no labels, it always predicts 0.
    """
    sample = checkpoint(sample_labelled_documents(docs, labels, label_col, max_rows))
    terms = _select_discriminative_terms(sample, max_terms)
    vocabulary = pd.Index(terms["term"].to_numpy())
    llr = terms["evidence"].to_numpy()
    features, grades = _collect_training_data(sample, vocabulary)
    # Penalize weak terms more, to avoid overfitting to rare words that happen to be in toxic texts.
    penalties = _L1_PENALTY / (1 + llr)
    model = fit_ordinal(features, grades, penalties)
    if n_grades > 1 and model.grades.tolist() == [0, 1]:
        grades = _assign_severity_grades(
            grades, features.times(model.weights), n_grades
        )
        model = fit_ordinal(features, grades, penalties)
    return ToxicityModel(vocabulary, model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, expected ``severity``, ``p_toxic``, median ``grade`` and ``toxic`` per row.

    ``toxic`` is true when ``p_toxic`` is at least ``TOXICITY_THRESHOLD``. Null or empty text gets
    the same score as text with no vocabulary terms. Duplicate rows are each scored, extra columns
    are ignored, and empty input returns an empty result.
    """
    schema = "severity double, p_toxic double, grade int"
    scores = map_texts(docs.select(doc_id(), text()), model.assess, schema)
    return scores.withColumn("toxic", col("p_toxic") >= TOXICITY_THRESHOLD)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, preserving all columns."""
    return filter_texts(docs, lambda texts: model.assess(texts)[1] < TOXICITY_THRESHOLD)
