"""Connected components by iterative randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each node
gets a random priority (``ticket``) and is merged into the connected node with the lowest value,
and the resulting self-loops are dropped. The graph shrinks by a constant fraction per iteration,
even if it is one long chain.

The paper only considers a node's direct neighbours. This version considers all nodes reachable
through edges in the same task, which takes fewer iterations, and spreads high-degree nodes across
tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from touchline.operators.arrow_batches import per_chunk
from touchline.operators.components_in_task import local_leaders
from touchline.operators.groups import MAX_TASK_ROWS
from touchline.operators.joins import (
    broadcast_if_small,
    lookup,
    checkpoint_and_coalesce,
)
from touchline.operators.lineage import LoopState, checkpoint


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    a, b = map(col, edges.columns)
    normalized = edges.where(a != b).select(
        least(a, b).alias("a"), greatest(a, b).alias("b")
    )
    return normalized.distinct()


def _compute_contraction_map(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    node_type = dict(edges.dtypes)["a"]
    priorities = {
        f"{endpoint}_ticket": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    candidates = edges.withColumns(priorities).mapInArrow(
        partial(per_chunk, solve=local_leaders, size=chunk_size),
        f"node {node_type}, leader {node_type}, ticket bigint",
    )
    leader = min_by("leader", "ticket").alias("component")
    return checkpoint_and_coalesce(candidates.groupBy("node").agg(leader))


def connected_components(
    edges: DataFrame, chunk_size: int = MAX_TASK_ROWS
) -> DataFrame:
    """Label each ``node`` of the two-column ``edges`` with a representative of its ``component``.

    Self-loops and edges with a null endpoint are ignored. Each task processes about ``chunk_size``
    edges at a time.
    """
    loop = LoopState(edges.sparkSession, "components")
    remaining = loop.advance(_to_undirected_edges(edges))
    contractions = []
    while not contractions or not remaining.isEmpty():
        contractions.append(
            _compute_contraction_map(remaining, len(contractions), chunk_size)
        )
        mapping = broadcast_if_small(contractions[-1])
        for endpoint in ("a", "b"):
            remaining = lookup(
                remaining, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint], "left"
            )
        remaining = loop.advance(
            _to_undirected_edges(remaining.select("new_a", "new_b"))
        )

    labels = contractions.pop()
    for mapping in reversed(contractions):
        resolved = lookup(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def with_component(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Add a ``component`` column and checkpoint the result. Edges need two distinct endpoints."""
    labels = checkpoint(
        connected_components(edges.select(src_col, dst_col))
    ).withColumnRenamed("node", src_col)
    return checkpoint(lookup(edges, broadcast_if_small(labels), [src_col], "left"))
