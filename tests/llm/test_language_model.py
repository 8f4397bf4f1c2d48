"""Test context-tree weighting against the textbook recursion and the baseline against its SQL."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    run_reference_sql,
    documents,
    edge_case_rows,
    generate_text,
    spaced_words,
)
from touchline.llm import queries
from touchline.llm.language_model import score_documents


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix within the byte, context, bit) for each bit of the text.

    The context holds the preceding ``depth`` bytes, most recent first.
    """
    data = b"\xff" * depth + " ".join(spaced_words(text)).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def log_weighted(seen: list[tuple[bytes, int]]) -> float:
    """Compute the weighted log probability of (context, bit) pairs by the recursive definition."""
    counts = [0, 0]
    node_log_prob = 0.0
    children = defaultdict(list)
    for context, bit in seen:
        node_log_prob += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    children_log_prob = (
        sum(map(log_weighted, children.values())) if children else node_log_prob
    )
    return np.logaddexp(node_log_prob, children_log_prob) - math.log(2)


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(4, 10**6), (2, 5)])
def test_scores_are_ratios_of_weighted_probabilities(
    spark, cluster_like, depth, broadcast_keys
):
    texts = ["Abra  cadabra abra", "banana\nbandana " * 6, None, "é é a"]
    texts += ["abracadabra", "", "zé an"]
    trees = defaultdict(list)
    for text in texts[:4]:
        for bit_prefix, context, bit in iter_bit_contexts(text, depth):
            trees[bit_prefix].append((context, bit))
    expected = [
        sum(
            log_weighted([*trees[bit_prefix], (context, bit)])
            - log_weighted(trees[bit_prefix])
            for bit_prefix, context, bit in iter_bit_contexts(text, depth)
        )
        for text in texts
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    scores = sorted(
        score_documents(docs_df, col("doc_id") >= 4, depth, broadcast_keys).collect()
    )
    assert [row.score * math.log(10) for row in scores] == pytest.approx(
        expected, abs=1e-7
    )
    assert [row.n_known for row in scores] == [4, 13, 1, 4, 1, 1, 1]


def test_edge_case_rows_are_counted_and_scored(spark):
    rows = [*edge_case_rows(), (1, generate_text(1, 300)), (2, "qzj#k " * 200)]
    scores = score_documents(documents(spark, rows), col("doc_id") > 0).collect()
    token_counts = [(doc_id, len(spaced_words(text)) + 1) for doc_id, text in rows]
    assert Counter((row.doc_id, row.n_tokens) for row in scores) == Counter(
        token_counts
    )
    assert {row.train_tokens for row in scores} == {
        sum(n for _, n in token_counts[:-2])
    }
    by_id = {row.doc_id: row for row in scores}
    assert by_id[-1].score == by_id[-2].score == by_id[-3].score < 0
    assert by_id[1].bits_per_byte < 3 < 8 < by_id[2].bits_per_byte


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    (row,) = score_documents(documents(spark, [(1, "a b")]), lit(True)).collect()
    assert (row.n_known, row.train_tokens, row.n_bytes, row.bits_per_byte) == (
        0,
        0,
        4,
        8.0,
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), lit(False)).collect() == []


def test_baseline_matches_reference_sql(spark, small_dir):
    expected = (
        run_reference_sql("word_frequency_scores", small_dir)
        .sort_by("doc_id")
        .to_pydict()
    )
    actual = (
        queries.language_model_scores(spark, small_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert actual["base_score"] == pytest.approx(expected.pop("base_score"), rel=1e-10)
    assert {name: actual[name] for name in expected} == expected
