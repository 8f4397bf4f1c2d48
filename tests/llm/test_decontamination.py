"""Test winnowing-based decontamination against a brute-force n-gram search."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    run_reference_sql,
    documents,
    edge_case_rows,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, to_multiset, collect_row_counts
from touchline.llm import queries
from touchline.llm.decontamination import drop_contaminated, find_contamination, winnow

QUESTION = generate_text(1, 40).split()
ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (2, "Same Row"),
    (3, None),
    (4, " ?! "),
    (None, "without an id"),
    (5, "la " * 12),
    *((10 + n, generate_text(n, 7 + n % 9, vocabulary=2)) for n in range(25)),
]
ROWS = [
    *edge_case_rows(),
    *(
        (n, f"before {', '.join(QUESTION[n : n + 10]).upper()} after")
        for n in range(31)
    ),
    (31, " ".join(QUESTION[:9] + ["gap"] + QUESTION[10:19])),
    (32, " ".join(QUESTION[:12] + ["gap"] + QUESTION[5:])),
    (33, "la " * 9),
    (34, "la " * 500),
    (35, generate_text(2, 30_000) + " " + " ".join(QUESTION[-10:])),
    *((100 + n, generate_text(100 + n, n, vocabulary=2)) for n in range(80)),
]


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def compute_expected_hits(text: str | None, window: int) -> tuple[tuple, tuple]:
    words = plain_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, plain_words(item_text)) for item_id, item_text in ITEMS
    ):
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size]) for n in range(len(item_words) - size + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return tuple(sorted(hit_positions)), tuple(sorted(matched_item_ids - {None}))


@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 6))
def test_winnow_selects_rightmost_minimum_of_each_window(values, width):
    starts = range(len(values) - width + 1)
    expected = {
        min(range(n, n + width), key=lambda pos: (values[pos], -pos)) for n in starts
    }
    assert winnow(np.array(values), np.array(starts, int), width).tolist() == sorted(
        expected
    )


@pytest.mark.parametrize("window", [10, 13])
def test_finds_all_ngram_matches(spark, cluster_like, window):
    actual = find_contamination(
        documents(spark, ROWS), create_benchmark_df(spark, ITEMS), window
    ).collect()
    hit_positions = [
        tuple(n for span in row.spans for n in range(*span)) for row in actual
    ]
    assert [row.n_hit for row in actual] == list(map(len, hit_positions))
    assert to_multiset(
        (row.doc_id, row.n_words, positions, tuple(row.item_ids))
        for row, positions in zip(actual, hit_positions)
    ) == to_multiset(
        (doc_id, len(plain_words(text)), *compute_expected_hits(text, window))
        for doc_id, text in ROWS
    )


def test_drop_contaminated_keeps_clean_rows_unchanged(spark):
    clean_df = drop_contaminated(
        documents(spark, ROWS), create_benchmark_df(spark, ITEMS)
    )
    assert collect_row_counts(clean_df) == to_multiset(
        (*row, *CONFLICTING_COLUMNS)
        for row in ROWS
        if not compute_expected_hits(row[1], 10)[0]
    )


def test_empty_inputs_produce_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, []), create_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )
    actual = find_contamination(
        documents(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    ).collect()
    assert list(map(tuple, actual)) == [(1, 2, 0, [], [])]


def test_query_matches_reference_sql(spark, given_dir):
    actual = queries.benchmark_overlap(spark, given_dir).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_tables_equal(actual, run_reference_sql("benchmark_overlap", given_dir))
