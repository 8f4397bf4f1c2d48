"""Exact Jaccard similarity self-join of sets, using recursive Voronoi partitioning.

Each region is split into cells around sampled pivots. A set is assigned to the cell of its nearest
pivot and replicated to any later cell whose boundary window contains it. Each cell becomes a new
region: Spark splits those too large for one task, and the task continues the recursion in memory.

In a dense region the windows contain nearly every set, so splitting does not reduce the work.
Instead, by the triangle inequality, all sets within half the join radius of the same pivot are
linked without being compared. The remaining pairs are compared with a block nested-loop join.

Every pair is evaluated exactly once. Each set carries ``marks``, and a pair that shares a mark is
skipped because it is evaluated elsewhere. All sets replicated into a cell share a mark, as do the
sets of a block that is paired with a different block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_sort,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.llm.voronoi import NUM_PIVOTS, MAX_SPLIT_RATIO, assign_cells, join_region
from touchline.operators.arrow_batches import per_group
from touchline.operators.joins import (
    lookup,
    checkpoint_and_coalesce,
    checkpoint_for_lookup,
)

# Maximum number of elements one region may load into a task. Each set counts as its size plus
# _PER_SET_OVERHEAD, which also bounds the size of the region's overlap matrix.
REGION_CAPACITY = 1_000_000
_PER_SET_OVERHEAD = 1_000
_MEMBER_COLUMNS = ["region", "id", "weight", "elements", "marks"]


def _sum_load(condition: Column | bool = True) -> Column:
    return F.sum(
        when(lit(condition), size("elements") + _PER_SET_OVERHEAD).otherwise(0)
    ).alias("load")


def _assign_subregion(members: DataFrame, subregion: Column, mark: Column) -> DataFrame:
    """Assign each member to a ``subregion`` of its region, adding a mark if ``mark`` is not null."""
    appended_marks = array_append("marks", xxhash64("region", subregion, mark))
    marks = when(mark.isNull(), col("marks")).otherwise(appended_marks)
    reassigned = members.withColumns(
        {"region": xxhash64("region", subregion), "marks": marks}
    )
    return reassigned.select(_MEMBER_COLUMNS)


def _assign_pivot_cells(
    members: DataFrame, percent: int, count_links: bool
) -> DataFrame:
    """Sample pivots per region and add the ``cells`` and ``balls`` that contain each member."""
    member_hash = xxhash64("region", "id")
    bucket = pmod(member_hash, lit(NUM_PIVOTS))
    sampled_sets = array(
        *(min_by("elements", when(bucket == n, member_hash)) for n in range(NUM_PIVOTS))
    )
    pivots = members.groupBy("region").agg(array_compact(sampled_sets).alias("pivots"))
    ball_percent = (100 + percent) / 2 if count_links else percent
    assign = partial(assign_cells, percent=percent, ball_percent=ball_percent)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from per_group(iter([batch]), assign, "region")

    schema = f"{members.schema.toNullable().toDDL()}, cells array<bigint>, balls array<bigint>"
    return lookup(members, pivots.hint("merge"), ["region"]).mapInArrow(
        assign_batches, schema
    )


def _find_dense_regions(members: DataFrame) -> DataFrame:
    """Return ``load`` and ``n_sets`` for regions where splitting barely reduces the pair count."""
    split_cost = sum(
        F.pow(_sum_load(array_contains("cells", cell)), 2) for cell in range(NUM_PIVOTS)
    )
    is_dense = (split_cost > MAX_SPLIT_RATIO * F.pow(_sum_load(), 2)).alias("is_dense")
    regions = members.groupBy("region").agg(
        _sum_load(), count("*").alias("n_sets"), is_dense
    )
    return regions.where("is_dense")


def _join_dense_regions(
    members: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return the links within each region's core, and block-pair members for the remaining pairs.

    The core is the largest group that shares a mark or a ball, so its pairs need no comparison.
    """
    ball_keys = transform("balls", lambda ball: xxhash64("region", lit("ball"), ball))
    is_marked = size("marks") > 0
    members = members.withColumn(
        "bonds", when(is_marked, col("marks")).otherwise(ball_keys)
    )
    core_stats = struct(_sum_load(), F.sum("weight"), F.min("id"), "bond")
    cores = (
        members.withColumn("bond", explode("bonds"))
        .groupBy("region", "bond")
        .agg(core_stats.alias("core"))
        .groupBy("region")
        .agg(F.max("core").alias("core"))
        .select("region", "core.*")
        .toDF("region", "core_load", "core_weight", "leader", "bond")
    )
    members = lookup(members, checkpoint_for_lookup(cores), ["region"], "left")
    in_core = array_contains("bonds", col("bond")).eqNullSafe(True)
    links = members.where(in_core & ~is_marked).selectExpr(
        "id", "leader", "core_weight - weight"
    )

    def count_blocks(load: Column) -> Column:
        return least(ceil(2 * load / capacity), col("n_sets"))

    core_load = zeroifnull("core_load")
    id_hash = xxhash64("id")
    n_non_core_blocks = count_blocks(col("load") - core_load)
    n_core_blocks = count_blocks(core_load)
    block = when(in_core, n_non_core_blocks + pmod(id_hash, n_core_blocks)).otherwise(
        pmod(id_hash, n_non_core_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_core, n_non_core_blocks).otherwise(n_non_core_blocks + n_core_blocks)
        - 1,
    )
    block_pairs = members.where(n_non_core_blocks > 0).select(
        "*", block.alias("own"), explode(paired_blocks)
    )
    block, other_block = col("own"), col("col")
    return links, _assign_subregion(
        block_pairs,
        array_sort(array(block, other_block)),
        when(block != other_block, block),
    )


def join_regions(
    members: DataFrame,
    percent: int,
    capacity: int = REGION_CAPACITY,
    count_links: bool = True,
) -> DataFrame:
    """Link sets within each region whose Jaccard similarity is at least ``percent / 100``.

    ``members`` has the columns ``region``, ``id`` (binary), ``weight``, ``elements`` (distinct and
    non-empty) and ``marks``. Links are aggregated locally rather than emitted as pairs: each output
    row connects ``id`` to ``leader`` and gives the total ``weight`` of additional matching sets.

    If ``count_links`` is false, only connectivity is exact. All sets that match the same pivot are
    then connected through it, which leaves far fewer pairs to compare in dense regions.
    """
    members = members.select(_MEMBER_COLUMNS)
    task_sized_dfs = []
    core_link_dfs = []
    while True:
        region_loads = members.groupBy("region").agg(
            _sum_load(), count("*").alias("n_sets")
        )
        oversized_regions = checkpoint_for_lookup(
            region_loads.where((col("load") > capacity) & (col("n_sets") > NUM_PIVOTS))
        )
        if oversized_regions.isEmpty():
            break
        task_sized_dfs.append(
            lookup(members, oversized_regions, ["region"], "left_anti")
        )
        oversized_members = lookup(members, oversized_regions, ["region"], "left_semi")
        oversized_members = checkpoint_and_coalesce(
            _assign_pivot_cells(oversized_members, percent, count_links)
        )

        dense_regions = checkpoint_for_lookup(_find_dense_regions(oversized_members))
        if not dense_regions.isEmpty():
            links, block_pairs = _join_dense_regions(
                lookup(oversized_members, dense_regions, ["region"]), capacity
            )
            core_link_dfs.append(links)
            task_sized_dfs.append(block_pairs)
        members_to_split = lookup(
            oversized_members, dense_regions, ["region"], "left_anti"
        )
        cell_members = members_to_split.select(
            *_MEMBER_COLUMNS, posexplode("cells").alias("visit", "cell")
        )
        members = _assign_subregion(
            cell_members, col("cell"), when(col("visit") > 0, True)
        )

    regions = reduce(DataFrame.union, task_sized_dfs, members).repartition("region")
    join_partition = partial(
        per_group, solve=partial(join_region, percent=percent), key="region"
    )
    pairwise_links = regions.sortWithinPartitions("region", "id").mapInArrow(
        join_partition, "id binary, leader binary, weight bigint"
    )
    return reduce(DataFrame.union, core_link_dfs, pairwise_links)
