"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    run_reference_sql,
    documents,
    edge_case_rows,
    generate_text,
    spaced_words,
)
from tests.support import assert_tables_equal, to_multiset, collect_row_counts
from touchline.llm import queries
from touchline.llm.metric_join import join_regions
from touchline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from touchline.llm.voronoi import join_region


def is_similar(a: set, b: set, percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def brute_force_components(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    """Return (row, shingle count, index of its component's first row, link count) for each row."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [
        {
            tuple(words[n : n + size])
            for n in range(max(len(words) - size + 1, bool(words)))
        }
        for words in (spaced_words(text) for _, text in rows)
    ]
    labels, link_counts = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b], percent):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (row, len(shingle_sets[n]), labels[n], link_counts[n])
        for n, row in enumerate(rows)
    ]


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def families() -> list[tuple]:
    rng = Random(3)
    source_words = generate_text(50, 400).split()
    shared_prefix = generate_text(60, 60)
    texts = [
        apply_random_edits(generate_text(n % 3, 150), rng.randrange(5), rng)
        for n in range(75)
    ]
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{shared_prefix} {generate_text(100 + n, n)}" for n in range(30)]
    texts += ["a b", "A\nb ", "a b c", "É", "é", "a a a a a a", "a a a a a"]
    texts += [generate_text(70, n_words) for n_words in (19, 20, 23, 24, 25)]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *edge_case_rows()]


@pytest.mark.parametrize(
    ("size", "percent", "capacity"), [(4, 85, 10**6), (5, 80, 12_000)]
)
def test_link_counts_and_clusters_match_brute_force(
    spark, cluster_like, size, percent, capacity
):
    expected = brute_force_components(families(), size, percent)
    assert collect_row_counts(
        cluster_near_duplicates(documents(spark, families()), size, percent, capacity)
    ) == to_multiset(
        (row[0], n_shingles, expected[root][0][0], n_links)
        for row, n_shingles, root, n_links in expected
    )


def generate_clustered_sets(seed: int, n_sets: int) -> list[set[int]]:
    rng = Random(seed)
    starts = [rng.randrange(6) * 25 + rng.randrange(9) for _ in range(n_sets)]
    return [set(range(start, start + rng.randrange(20, 30))) for start in starts]


def build_single_region_table(sets: list[set[int]]) -> pa.Table:
    return pa.table(
        {
            "region": [0] * len(sets),
            "id": [bytes([n]) for n in range(len(sets))],
            "weight": range(1, len(sets) + 1),
            "elements": list(map(sorted, sets)),
            "marks": pa.array([[]] * len(sets), pa.list_(pa.int64())),
        }
    )


def compute_neighbor_weights(sets: list[set[int]], percent: int) -> dict[bytes, int]:
    weights = {
        bytes([n]): sum(
            m + 1 for m, b in enumerate(sets) if m != n and is_similar(a, b, percent)
        )
        for n, a in enumerate(sets)
    }
    return {set_id: weight for set_id, weight in weights.items() if weight}


@settings(deadline=None, max_examples=60)
@given(st.integers(), st.integers(1, 120), st.sampled_from([50, 80, 85, 95, 100]))
def test_region_join_counts_each_similar_pair_exactly_once(seed, n_sets, percent):
    sets = generate_clustered_sets(seed, n_sets)
    actual = join_region(build_single_region_table(sets), percent).to_pydict()
    assert dict(zip(actual["id"], actual["weight"])) == compute_neighbor_weights(
        sets, percent
    )


def test_large_region_is_split_across_tasks(spark):
    sets = generate_clustered_sets(1, 200)
    links_df = join_regions(
        spark.createDataFrame(build_single_region_table(sets)), 85, capacity=45_000
    )
    assert dict(
        links_df.groupBy("id").sum("weight").collect()
    ) == compute_neighbor_weights(sets, 85)


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_region_core_is_linked_without_pairwise_comparison(spark, count_links):
    sets = [{*range(100), -n} for n in range(1, 201)]
    sets += [{*range(100), *range(1000 * n, 1000 * n + n)} for n in (5, 9, 16, 17)]
    links = join_regions(
        spark.createDataFrame(build_single_region_table(sets)), 85, 10_000, count_links
    ).collect()
    expected = compute_neighbor_weights(sets, 85)
    assert {row.id for row in links} == expected.keys() and len(links) < 3 * len(sets)
    if count_links:
        assert {
            set_id: sum(r.weight for r in links if r.id == set_id)
            for set_id in expected
        } == expected


def test_deduplication_keeps_first_row_per_cluster_with_all_columns(spark):
    components = enumerate(brute_force_components(families(), 5, 80))
    expected = to_multiset(
        (*row, *CONFLICTING_COLUMNS) for n, (row, _, root, _) in components if root == n
    )
    assert (
        collect_row_counts(drop_near_duplicates(documents(spark, families())))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, given_dir):
    actual = queries.near_duplicate_groups(spark, given_dir).toArrow()
    assert_tables_equal(actual, run_reference_sql("near_duplicate_groups", given_dir))
