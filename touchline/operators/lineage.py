"""Utilities for checkpointing, partitioning and controlling DataFrame evaluation."""

from __future__ import annotations

import itertools
import math
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, inline, struct

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Target row count for a task that must hold all of its rows to sort or group them.
ROWS_PER_TASK = 500_000


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, accessible to every executor.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session without that
    setting falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="touchline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the output of one run."""
    return f"{get_shared_dir(spark)}/touchline/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint.

    Subsequent reads see the same rows in the same partitions, even after executor loss.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``df`` and return it with the values of ``aggregates``, without an extra job."""
    observation = Observation()
    metrics = (column.alias(f"_{i}") for i, column in enumerate(aggregates))
    return checkpoint(df.observe(observation, *metrics)), list(observation.get.values())


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Map ``func`` over a few independent items in threads, so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


class LoopState:
    """State of an iterative algorithm, written as Parquet to two alternating directories.

    Checkpoints alone are not enough: each inherits its plan's size estimate, joins multiply the
    estimates, and after a few dozen iterations the optimizer spends minutes computing them.
    They are faster for small state, though, so ``checkpoints`` sets how many to use between
    Parquet writes.
    """

    def __init__(self, spark: SparkSession, prefix: str, checkpoints: int = 0) -> None:
        base_dir = new_workspace_path(spark, prefix)
        checkpoint_slots = [None] * checkpoints
        self._paths = itertools.cycle(
            [
                f"{base_dir}/even",
                *checkpoint_slots,
                f"{base_dir}/odd",
                *checkpoint_slots,
            ]
        )

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state, which may depend on the previous state but no earlier one."""
        path = next(self._paths)
        if path is None:
            return checkpoint(df)
        df.write.parquet(path, mode="overwrite")
        return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_few_splits(
    df: DataFrame, key: str, splits_per_core: int = 1
) -> DataFrame:
    """Repartition a scan by ``key`` across all cores, unless it already has enough input splits.

    Intended for rows that cost far more to parse than to shuffle. Large inputs are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= splits_per_core * num_cores:
        return df
    return df.repartition(num_cores, key)


def get_shuffle_partition_count(checkpointed_df: DataFrame) -> int:
    """Return a shuffle partition count for rows that are expensive to process for their size.

    Without an explicit count, Spark would coalesce such a shuffle into too few partitions.
    """
    return max(
        checkpointed_df.rdd.getNumPartitions(),
        checkpointed_df.sparkSession.sparkContext.defaultParallelism,
    )


def partition_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return enough partitions to use all cores and limit each to about ``ROWS_PER_TASK`` rows.

    Neither compressed split size nor a fixed shuffle partition count bounds the rows per task.
    """
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Select the named ``columns`` through a single-row generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression, so every
    predicate on a parsed value would repeat the parsing. Filters stay above a generator.
    """
    return inline(array(struct(*columns)))
