"""Fixed-point iteration of a contraction mapping over a distributed vector."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from touchline.operators.fixed_point_in_task import (
    ANDERSON_HISTORY_SIZE,
    STEPS_PER_BLOCK,
    anderson_window_size,
    anderson_weights,
)
from touchline.operators.lineage import LoopState


def iterate_to_fixed_point(
    initial: DataFrame, step: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Apply ``step`` to a DataFrame of ``key`` and ``value`` until it converges.

    Convergence is checked after each block of steps. ``tolerance`` is relative for values above 1
    and absolute below. Each block starts from the combination of recent results that minimizes the
    residual (Anderson acceleration), which halves the number of steps on graphs of loosely
    connected clusters.
    """
    loop = LoopState(initial.sparkSession, "fixed-point")
    current = initial
    empty_array = array().cast("array<double>")
    history = initial.select(
        "key",
        col("value").alias("began"),
        empty_array.alias("results"),
        empty_array.alias("moves"),
    )
    for block in itertools.count(1):
        for _ in range(STEPS_PER_BLOCK):
            current = step(current)
        state = loop.advance(
            current.join(history, "key").selectExpr(
                "key",
                f"slice(array_prepend(results, value), 1, {ANDERSON_HISTORY_SIZE}) AS results",
                f"slice(array_prepend(moves, value - began), 1, {ANDERSON_HISTORY_SIZE}) AS moves",
            )
        )
        n = anderson_window_size(block)
        max_change, *inner_products = state.selectExpr(
            "max(abs(moves[0]) / greatest(abs(results[0]), 1))",
            *(f"sum(moves[{i}] * moves[{j}])" for i in range(n) for j in range(n)),
        ).first()
        if max_change is None or max_change <= tolerance:
            return state.select("key", col("results")[0].alias("value"))
        weights = anderson_weights(np.reshape(inner_products, (n, n)))
        extrapolated = sum(col("results")[i] * float(w) for i, w in enumerate(weights))
        history = state.withColumn("began", extrapolated)
        current = state.select("key", extrapolated.alias("value"))
