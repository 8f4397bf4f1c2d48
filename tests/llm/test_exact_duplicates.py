"""Test exact deduplication against a plain Python reference implementation."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    run_reference_sql,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_tables_equal, to_multiset, collect_row_counts
from touchline.llm import queries
from touchline.llm.exact_duplicates import (
    MODULUS,
    drop_duplicates,
    compute_fingerprints,
    mark_duplicates,
)

LONG_TEXT = generate_text(1, 30_000)
ROWS = [
    *edge_case_rows(),
    (1, "ab cd"),
    (2, "a b\tc\nd"),
    (3, "a\rb c\x0cd"),
    (None, "a b c d"),
    (4, "AB CD"),
    (5, "ab\u00a0cd"),
    (6, LONG_TEXT),
    (7, LONG_TEXT.replace(" ", "  ")),
    (8, LONG_TEXT[:-1] + "x"),
    (9, "x" + LONG_TEXT[1:]),
    *((10 + n, f"{n % 20:03d}") for n in range(30)),
]


def strip_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def group_and_sort_duplicates(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0])):
        groups[strip_whitespace(row[1])].append(row)
    return list(groups.values())


@pytest.mark.parametrize("settings", [{}, {"modulus": 1, "chunk_bytes": 1000}])
def test_groups_are_exact_even_if_all_fingerprints_collide(
    spark, cluster_like, settings
):
    expected = to_multiset(
        (row[0], group[0][0], len(group), row == group[0])
        for group in group_and_sort_duplicates(ROWS)
        for row in group
    )
    assert (
        collect_row_counts(mark_duplicates(documents(spark, ROWS), **settings))
        == expected
    )


def test_combined_chunk_hashes_match_full_text_hash(spark):
    rows = [(1, "é 漢字 " * 50), (2, None), (3, " " * 40 + "\x00a")]
    fingerprints_df = compute_fingerprints(documents(spark, rows), chunk_bytes=7)
    bytes_by_id = {doc_id: strip_whitespace(text).encode() for doc_id, text in rows}
    assert collect_row_counts(
        fingerprints_df.select("doc_id", "n_bytes", "fingerprint")
    ) == to_multiset(
        (doc_id, len(value), int.from_bytes(value) % MODULUS)
        for doc_id, value in bytes_by_id.items()
    )


def test_drop_duplicates_keeps_one_unchanged_row_per_group(spark):
    expected = to_multiset(
        (*group[0], *CONFLICTING_COLUMNS) for group in group_and_sort_duplicates(ROWS)
    )
    assert collect_row_counts(drop_duplicates(documents(spark, ROWS))) == expected


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, given_dir):
    actual = queries.exact_duplicate_groups(spark, given_dir).toArrow()
    assert_tables_equal(actual, run_reference_sql("exact_duplicate_groups", given_dir))
