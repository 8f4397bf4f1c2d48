"""Independent per-group computation on skewed data, where a few groups may be very large."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.operators.arrow_batches import Solver, per_group
from touchline.operators.joins import broadcast_if_small, lookup
from touchline.operators.lineage import checkpoint, get_shuffle_partition_count

# Maximum group size for a single task to solve in memory, about the size of a typical partition.
MAX_TASK_ROWS = 1_000_000


def solve_groups_by_size(
    df: DataFrame,
    key: str,
    schema: str,
    local_solver: Solver,
    distributed_solver: Callable[[DataFrame], DataFrame],
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Route each group of the checkpointed ``df`` to a local or distributed solver by row count.

    Groups of up to ``max_task_rows`` go to ``local_solver``, which iterates in memory, with many
    groups running in parallel. Larger groups go to ``distributed_solver``, which must produce the
    same result using joins. Both return rows with the given ``schema``.
    """

    def solve_in_tasks(small_groups: DataFrame) -> DataFrame:
        partitioned = small_groups.repartition(
            get_shuffle_partition_count(df), key
        ).sortWithinPartitions(key)
        return partitioned.mapInArrow(
            partial(per_group, solve=local_solver, key=key), schema
        )

    large_keys = checkpoint(
        df.groupBy(key).count().where(col("count") > max_task_rows).select(key)
    )
    if large_keys.isEmpty():
        return solve_in_tasks(df)
    large_keys = broadcast_if_small(large_keys)
    local_results = solve_in_tasks(lookup(df, large_keys, [key], "left_anti"))
    return local_results.unionByName(
        distributed_solver(lookup(df, large_keys, [key], "left_semi"))
    )
