"""Test the toxicity and quality models on held-out data."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, when

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, get_data_dir, collect_row_counts
from touchline.llm import queries
from touchline.llm.additive import fit_additive
from touchline.llm.documents import is_in_fold, sample_labelled_documents
from touchline.llm.ordinal import SparseMatrix, fit_ordinal
from touchline.llm.quality import fit_quality, extract_features, score_quality
from touchline.llm.tables import read_corpus_table
from touchline.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from touchline.sources.tables import table_path

LABELS_SCHEMA = "doc_id bigint, toxic int, quality int"
# Synthetic toxic words, indexed by toxicity grade.
TOXIC_WORDS = ["", "grumph", "blargh", "zzorg"]


def create_labelled_corpus(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 30, 50)} {TOXIC_WORDS[n % 4]} {generate_text(-n, 30, 50)}",
        )
        for n in range(200)
    ]
    labels = [(n, n % 4, n % 2) for n in range(200)]
    labels += [
        (0, 0, 0),
        (4, None, None),
        (None, 3, 1),
        (999, 3, 1),
        (-1, 0, 0),
        (-7, 0, 1),
    ]
    return documents(spark, rows + edge_case_rows()), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((20_000, 4)) < 0.3
    weights = [0, 1, 2, 3]
    thresholds = [1, 2.5, 4]
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseMatrix(dense.shape, *np.nonzero(dense), np.ones(dense.sum()))
    model = fit_ordinal(features, grades, np.zeros(4))
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert model.chances(features).sum(axis=1) == pytest.approx(1)


def test_severity_matches_graded_labels_and_edge_case_rows_are_retained(spark):
    model = fit_toxicity(*create_labelled_corpus(spark))
    held_out_rows = [
        (n, f"{generate_text(500 + n, 20_000, 50)} {TOXIC_WORDS[n].upper()}!")
        for n in range(4)
    ]
    docs = documents(spark, held_out_rows + edge_case_rows())
    scores = score_toxicity(docs, model).collect()
    assert to_multiset(
        (row.doc_id, row.grade, round(row.severity), row.toxic) for row in scores
    ) == to_multiset(
        [(n, n, n, n > 0) for n in range(4)]
        + [(n, 0, 0, False) for n, _ in edge_case_rows()]
    )
    non_toxic_rows = [held_out_rows[0], *edge_case_rows()]
    assert collect_row_counts(drop_toxic(docs, model)) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in non_toxic_rows
    )


def test_toxicity_model_separates_toxic_and_clean_documents(spark):
    data_dir = get_data_dir("sf0.1")
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.where(~is_in_fold(4, 0)))
    assert model.ordinal.grades.tolist() == [0, 1, 2, 3]
    scores = score_toxicity(docs.where(is_in_fold(4, 0)), model).selectExpr(
        "doc_id", "toxic AS said"
    )
    by_label = scores.join(labels, "doc_id").groupBy("toxic")
    positive_rates = dict(by_label.agg(expr("avg(int(said))")).collect())
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9


def test_additive_model_detects_interaction_without_main_effects():
    features = np.random.default_rng(0).random((6000, 4))
    labels = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)
    model = fit_additive(features[:4000], labels[:4000], n_pairs=1)
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)]
    log_odds = model.intercept + model.contributions(features[4000:]).sum(axis=0)
    assert np.mean((log_odds > 0) == labels[4000:]) > 0.95


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        b"a a",
        b"a a a a a a",
        b"",
        b"x\nx\nDone.",
        generate_text(1, 50, 3).encode(),
    ]
    batch_features = extract_features(texts)
    for n, text in enumerate(texts):
        assert all(
            values[0] == batch_features[name][n]
            for name, values in extract_features([text]).items()
        )
    assert (
        batch_features["stutter"][1] == 5 / 6
        and batch_features["repeated_phrases"][1] == 2 / 6
    )


def test_quality_model_is_accurate_on_held_out_rows_without_label_leakage(
    spark, given_dir, tmp_path
):
    labels = read_corpus_table(spark, given_dir, "labels")
    scores = queries.quality_scores(spark, given_dir)
    held_out_df = scores.where("held_out").join(labels, "doc_id")
    assert held_out_df.agg(expr("avg(int(predicted = quality))")).first()[0] > 0.95

    flipped_label = when(is_in_fold(4, 2), 1 - labels.quality).otherwise(labels.quality)
    labels.withColumn("quality", flipped_label).write.parquet(
        table_path(tmp_path, "labels")
    )
    docs = read_corpus_table(spark, given_dir, "documents").select("doc_id", "text")
    docs.repartition(5).write.parquet(table_path(tmp_path, "documents"))
    assert collect_row_counts(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_row_counts(scores)


def test_score_quality_scores_every_edge_case_row(spark):
    model = fit_quality(*create_labelled_corpus(spark))
    scores = score_quality(documents(spark, edge_case_rows()), model).collect()
    assert to_multiset(row.doc_id for row in scores) == to_multiset(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (-1, -2)}) == 1


def test_models_trained_without_labels_return_neutral_scores(spark):
    docs = documents(spark, [(1, "text")])
    empty_df = documents(spark, [])
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    quality_model = fit_quality(empty_df, labels)
    toxicity_model = fit_toxicity(empty_df, labels)
    assert score_quality(docs, quality_model).first().score == 0.5
    assert tuple(score_toxicity(docs, toxicity_model).first()) == (
        1,
        0.0,
        0.0,
        0,
        False,
    )
    assert score_quality(empty_df, quality_model).collect() == []
    assert score_toxicity(empty_df, toxicity_model).collect() == []


def test_sample_is_bounded_and_independent_of_row_order(spark):
    rows = [(n, f"text {n}") for n in range(1000)]
    labels = spark.createDataFrame(
        [(n, 0, 1) for n in range(0, 5000, 2)], LABELS_SCHEMA
    )
    ordered_sample, shuffled_sample = (
        collect_row_counts(
            sample_labelled_documents(
                documents(spark, input_rows), labels, "quality", 40
            )
        )
        for input_rows in (rows, Random(0).sample(rows, len(rows)))
    )
    assert ordered_sample == shuffled_sample and ordered_sample.total() == 40
