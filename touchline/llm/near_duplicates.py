"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Unrelated documents are all at distance 1 from each other and from any pivot, so boundary windows
cannot prune them. The initial regions therefore come from prefix filtering: for each rare shingle,
one document containing it is chosen as the pivot, and all documents containing it are assigned to
that pivot's region. Similar documents always share rare shingles. ``metric_join`` then joins the
sets within each region.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from touchline.llm.documents import (
    ROW_KEY,
    apply_dedup_decisions,
    select_with_row_key,
    row_sort_keys,
    text,
)
from touchline.llm.metric_join import REGION_CAPACITY, join_regions
from touchline.llm.shingles import (
    compute_frequency_levels,
    min_prefix_overlap,
    select_prefix_shingles,
    compute_shingle_sets,
)
from touchline.llm.tasks import to_list_array, map_texts
from touchline.operators.components import connected_components
from touchline.operators.joins import (
    lookup,
    checkpoint_and_coalesce,
    checkpoint_for_lookup,
)
from touchline.operators.lineage import checkpoint

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def _summarize_shingle_sets(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Return each row's key and its shingle set's ``id``, ``n_shingles``, ``quorum`` and ``rare``.

    ``rare`` holds the prefix shingles, and ``quorum`` is the minimum prefix overlap for a match.
    """
    frequency_levels = texts.sparkSession.sparkContext.broadcast(
        compute_frequency_levels(texts, size)
    )

    def summarize_batch(batch: list[bytes]) -> tuple:
        shingle_sets = compute_shingle_sets(batch, size)
        return (
            [xxh3_128_digest(shingles) for shingles in shingle_sets],
            [len(shingles) for shingles in shingle_sets],
            [min_prefix_overlap(len(shingles), percent) for shingles in shingle_sets],
            to_list_array(
                [
                    select_prefix_shingles(shingles, frequency_levels.value, percent)
                    for shingles in shingle_sets
                ]
            ),
        )

    schema = "id binary, n_shingles bigint, quorum bigint, rare array<bigint>"
    return checkpoint(
        map_texts(texts, summarize_batch, schema).withColumn("ticket", xxhash64("id"))
    )


def _assign_initial_regions(summaries: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the ``sets`` that may have a match, each with its sorted ``regions``.

    A shingle's pivot is the set containing it with the smallest hash (``ticket``), so most shingles
    in a cluster map to the same pivot. Similar sets share at least ``quorum`` prefix shingles, so
    each set can drop its lowest-count regions as long as their total stays below half of
    ``quorum``. This prunes candidates that only share a sentence with it.
    """
    prefix_shingles = summaries.select("ticket", explode("rare").alias("shingle"))
    shingle_regions = (
        prefix_shingles.groupBy("shingle")
        .agg(F.min("ticket").alias("region"), F.max("ticket").alias("last"))
        .where("region < last")
        .drop("last")
    )
    assignments = collect_set(struct("shingle", "region")).alias("ballots")
    candidates = (
        lookup(prefix_shingles, shingle_regions, ["shingle"])
        .groupBy("ticket")
        .agg(assignments)
        .join(sets, "ticket")
    )
    by_set_and_region = candidates.select(*sets.columns, inline("ballots")).groupBy(
        *sets.columns, "region"
    )
    set_window = Window.partitionBy("ticket", "id")
    cumulative_window = set_window.orderBy("count", "region").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        by_set_and_region.count()
        .withColumn("in_all", F.sum("count").over(set_window))
        .withColumn("so_far", F.sum("count").over(cumulative_window))
        .where("in_all >= quorum AND 2 * so_far >= quorum")
        .groupBy(sets.columns)
        .agg(array_sort(collect_list("region")).alias("regions"))
    )


def _build_region_members(
    texts: DataFrame, summaries: DataFrame, sets: DataFrame, size: int
) -> DataFrame:
    """Build the input for ``join_regions``. Two sets are compared in their first shared region."""
    candidates = _assign_initial_regions(summaries, sets).select(
        "first.*", "id", "weight", "regions"
    )
    candidate_texts = lookup(
        texts, checkpoint_for_lookup(candidates), ROW_KEY, nulls_match=True
    )
    shingled = map_texts(
        candidate_texts.select("id", "weight", "regions", "text").dropDuplicates(
            ["id"]
        ),
        lambda batch: [to_list_array(compute_shingle_sets(batch, size))],
        "elements array<bigint>",
    )
    members = checkpoint_and_coalesce(shingled).select(
        "*", posexplode("regions").alias("earlier", "region")
    )
    return members.withColumn("marks", F.slice("regions", 1, "earlier"))


def _assign_components(
    docs: DataFrame, size: int, percent: int, **join_options: int
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``n_links`` and its component's ``first`` row."""
    if size < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be 1 to 100 percent"
        )
    texts = select_with_row_key(docs, text())
    summaries = _summarize_shingle_sets(texts, size, percent)
    sort_key = struct(*row_sort_keys())
    non_empty_groups = summaries.where("n_shingles > 0").groupBy(
        "id", "ticket", "quorum"
    )
    sets = checkpoint_and_coalesce(
        non_empty_groups.agg(count("*").alias("weight"), F.min(sort_key).alias("first"))
    )

    links = checkpoint_and_coalesce(
        join_regions(
            _build_region_members(texts, summaries, sets, size), percent, **join_options
        )
    )
    components = connected_components(links.select("id", "leader")).toDF(
        "id", "component"
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [sets, links, components],
    )
    sets = checkpoint_and_coalesce(
        combined.groupBy("id").agg(
            F.min("first").alias("first"),
            (F.sum("weight") - 1).alias("n_links"),
            coalesce(F.min("component"), "id").alias("component"),
        )
    )
    representatives = sets.groupBy("component").agg(F.min("first").alias("first"))
    joined = lookup(
        summaries,
        lookup(sets.drop("first"), representatives, ["component"]),
        ["id"],
        "left",
    )
    return joined.select(
        *ROW_KEY,
        "n_shingles",
        zeroifnull("n_links").alias("n_links"),
        coalesce("first", sort_key).alias("first"),
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    region_capacity: int = REGION_CAPACITY,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Words are split on whitespace, with A-Z lowercased. Two rows are linked if the Jaccard
    similarity of their shingle sets is at least ``percent / 100``. ``component_id`` is the smallest
    id in the connected component, and is null only if all its ids are null. Identical sets are
    joined once for all their rows, so duplicate rows link to each other. Null, empty and blank
    texts have no links. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    clustered = _assign_components(
        docs, shingle_words, percent, capacity=region_capacity
    )
    component_id = col("first.doc_id").alias("component_id")
    return clustered.select("doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with all its columns.

    Null ids sort last, and only one copy of a duplicate row is kept. Rows with no words are always
    kept.
    """
    linked = _assign_components(docs, shingle_words, percent, count_links=False).where(
        "n_links > 0"
    )
    is_kept = (col("first") == struct(*row_sort_keys())).alias("kept")
    return apply_dedup_decisions(
        docs, linked.groupBy(*ROW_KEY, is_kept).agg(count("*").alias("repeats"))
    )
