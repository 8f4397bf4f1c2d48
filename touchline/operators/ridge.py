"""Sparse linear or Poisson ridge regression, with one model per group.

MLlib fits one model at a time and keeps its coefficients on one machine. Here groups are fitted
in parallel, and a large group's coefficients are distributed like its data. A large group is split
into connected components (the ``network`` column), which have only the group's shared terms in
common and are fitted in memory by individual tasks. The join-based distributed solver is used only
for groups with a component too large for one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from touchline.operators.arrow_batches import per_group
from touchline.operators.components import connected_components
from touchline.operators.groups import MAX_TASK_ROWS, solve_groups_by_size
from touchline.operators.joins import lookup, checkpoint_for_lookup
from touchline.operators.lineage import (
    LoopState,
    checkpoint,
    checkpoint_with_metrics,
    partition_count_for_rows,
)
from touchline.operators.ridge_in_task import (
    MAX_GRADIENT_STEPS,
    MAX_NEWTON_STEPS,
    TOLERANCE,
    fit_group,
    fit_part,
    safe_step_size,
    step_tolerance,
)

# Small components are fitted together, in parts of about this many observations.
_PART_ROWS = 20_000
_PARTIAL_FIT_SCHEMA = (
    "group string, terms array<string>, coefficients array<double>, slope array<double>, "
    "curvature array<double>, reach double"
)


def fit_ridge(
    observations_df: DataFrame,
    *,
    poisson: bool,
    penalty: float,
    shared: Sequence[str] = (),
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Fit a ``coefficient`` per ``group`` and ``term`` from the checkpointed ``observations_df``.

    Each observation represents ``n`` outcomes that sum to ``total``. Their mean (or its logarithm,
    with ``poisson``) is modeled as the sum of the coefficients named in ``terms``, each multiplied
    by its entry in ``factors``. These arrays must have the same length in every row. The fit
    minimizes the negative log-likelihood plus ``penalty`` times half the sum of squared coefficients.

    ``shared`` names the terms, such as an intercept, that come first in every observation.
    """
    loss_params = {"poisson": poisson, "penalty": penalty}
    return solve_groups_by_size(
        observations_df.select(
            "group", "terms", "factors", "n", col("total").cast("double")
        ),
        "group",
        "group string, term string, coefficient double",
        partial(fit_group, **loss_params),
        partial(
            _fit_large_groups, shared=shared, max_task_rows=max_task_rows, **loss_params
        ),
        max_task_rows,
    )


def _assign_components(rows: DataFrame, n_shared: int) -> DataFrame:
    """Label observations with their connected component (``network``) and checkpoint the result.

    Observations are connected through their non-shared terms. Hash collisions are harmless: they
    only cause components to be fitted together.
    """
    local_terms = F.slice("terms", n_shared + 1, size("terms"))
    nodes = transform(local_terms, lambda term: xxhash64("group", term))
    rows = rows.withColumn("node", nodes[0])
    labels_df = checkpoint(connected_components(rows.select("node", explode(nodes))))
    labeled_df = lookup(rows, labels_df, ["node"], "left")
    labeled_df = labeled_df.withColumn("network", coalesce("component", "node"))
    return checkpoint(labeled_df.drop("component", "node"))


def _fit_large_groups(
    rows: DataFrame,
    shared: Sequence[str],
    poisson: bool,
    penalty: float,
    max_task_rows: int,
) -> DataFrame:
    """Fit a group by component if each fits in a task, otherwise with the distributed solver."""
    rows = _assign_components(rows, len(shared))
    components_df = checkpoint(rows.groupBy("group", "network").count())
    sizes_df = components_df.groupBy("group").agg(
        F.sum("count").alias("size"), F.max("count").alias("top")
    )
    splittable_df = checkpoint_for_lookup(
        sizes_df.where(col("top") <= max_task_rows).drop("top")
    )
    if splittable_df.isEmpty():
        return _fit_distributed(rows, poisson, penalty)
    coefs_df = _fit_by_component(rows, splittable_df, shared, poisson, penalty)
    if components_df.where(col("count") > max_task_rows).isEmpty():
        return coefs_df
    remaining_df = lookup(rows, splittable_df, ["group"], "left_anti")
    return coefs_df.unionByName(_fit_distributed(remaining_df, poisson, penalty))


def _fit_by_component(
    rows: DataFrame,
    groups_df: DataFrame,
    shared: Sequence[str],
    poisson: bool,
    penalty: float,
) -> DataFrame:
    """Run Newton's method on the shared terms of the groups listed, with ``size``, in ``groups_df``.

    Tasks fit all other terms, so each step collects only a few sums per group to the driver.
    """
    spark = rows.sparkSession
    group_sizes = dict(groups_df.collect())
    n_shared = len(shared)
    part_id = pmod(xxhash64("network"), ceil(col("size") / _PART_ROWS))
    parts_df = checkpoint(
        lookup(rows, groups_df, ["group"])
        .withColumn("part", concat_ws(" ", part_id, "group"))
        .drop("network", "size")
        .repartition(partition_count_for_rows(spark, sum(group_sizes.values())), "part")
        .sortWithinPartitions("part")
    )

    def sum_elementwise(col_name: str, length: int) -> Column:
        return array(*(F.sum(col(col_name)[k]) for k in range(length)))

    aggregates = (
        sum_elementwise("slope", n_shared),
        sum_elementwise("curvature", n_shared**2),
        F.max("reach"),
    )
    shared_coefs = {group: np.zeros(n_shared) for group in group_sizes}
    for _ in range(MAX_NEWTON_STEPS):
        solve = partial(fit_part, shared=shared_coefs, poisson=poisson, penalty=penalty)
        fits_df = checkpoint(
            parts_df.mapInArrow(
                partial(per_group, solve=solve, key="part"), _PARTIAL_FIT_SCHEMA
            )
        )
        updated_coefs = {}
        for group, neg_gradient, flat_hessian, sensitivity in (
            fits_df.groupBy("group").agg(*aggregates).collect()
        ):
            hessian = np.reshape(flat_hessian, (n_shared, n_shared)) + penalty * np.eye(
                n_shared
            )
            step = np.linalg.solve(
                hessian, neg_gradient - penalty * shared_coefs[group]
            )
            if (step_norm := np.abs(step).sum()) > TOLERANCE:
                updated_coefs[group] = (
                    shared_coefs[group]
                    + (safe_step_size(sensitivity * step_norm) if poisson else 1.0)
                    * step
                )
        if not updated_coefs:
            shared_rows = [
                (g, term, float(x))
                for g in shared_coefs
                for term, x in zip(shared, shared_coefs[g])
            ]
            term_coefs = inline(arrays_zip("terms", "coefficients")).alias(
                "term", "coefficient"
            )
            local_coefs_df = fits_df.select("group", term_coefs)
            return local_coefs_df.union(
                spark.createDataFrame(shared_rows, local_coefs_df.schema)
            )
        shared_coefs = shared_coefs | updated_coefs
    raise ArithmeticError("the fit did not converge")


def _fit_distributed(rows: DataFrame, poisson: bool, penalty: float) -> DataFrame:
    """Run Newton's method on any number of groups as a single block-diagonal problem."""
    terms_df, observations_df = _index_terms(rows)
    coefs_df = terms_df.select("i", lit(0.0).alias("x"))
    step_norm = 1.0
    coef_state, prediction_state, hessian_state = (
        LoopState(rows.sparkSession, "ridge") for _ in range(3)
    )
    for _ in range(MAX_NEWTON_STEPS):
        hessian_df, neg_gradient_df = _build_newton_system(
            observations_df, coefs_df, poisson, penalty
        )
        num_partitions = hessian_df.rdd.getNumPartitions()
        cached_hessian_df = (
            hessian_state.advance(hessian_df).repartition(num_partitions, "j").cache()
        )
        try:
            step_df = _solve(
                cached_hessian_df,
                num_partitions,
                neg_gradient_df,
                step_tolerance(poisson, step_norm),
            )
        finally:
            cached_hessian_df.unpersist()
        step_norm = step_df.agg(F.max(F.abs("step"))).first()[0]
        if not poisson or step_norm <= TOLERANCE:
            solution_df = terms_df.join(coefs_df, "i").join(step_df, "i")
            return solution_df.selectExpr("group", "term", "x + step AS coefficient")
        step_df = step_df.hint("merge")
        entries_df = observations_df.select("observation", inline("entries"))
        deltas_df = checkpoint(
            lookup(entries_df, step_df, ["i"], "left")
            .groupBy("observation")
            .agg(F.sum(col("factor") * col("step")).alias("shift"))
        )
        step_size = safe_step_size(deltas_df.agg(F.max(F.abs("shift"))).first()[0])
        updated_coef = (col("x") + step_size * col("step")).alias("x")
        coefs_df = coef_state.advance(
            coefs_df.join(step_df, "i").select("i", updated_coef)
        )
        predicted = col("predicted") + step_size * col("shift")
        joined_df = observations_df.join(deltas_df.hint("merge"), "observation")
        observations_df = prediction_state.advance(
            joined_df.withColumn("predicted", predicted).drop("shift")
        )
    raise ArithmeticError("the fit did not converge")


def _index_terms(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each term a numeric index ``i`` so that iterations do not shuffle strings."""
    indexed_df = checkpoint(
        rows.withColumn("observation", monotonically_increasing_id())
    )
    term_factors = inline(arrays_zip("terms", "factors")).alias("term", "factor")
    entries_df = indexed_df.select("group", "observation", "n", "total", term_factors)
    terms_df = checkpoint(
        entries_df.select("group", "term")
        .distinct()
        .withColumn("i", monotonically_increasing_id())
    )
    observations_df = (
        lookup(entries_df, terms_df, ["group", "term"])
        .groupBy("observation", "n", "total")
        .agg(collect_list(struct("i", "factor")).alias("entries"))
    )
    return terms_df, checkpoint(observations_df.withColumn("predicted", lit(0.0)))


def _build_newton_system(
    observations_df: DataFrame, coefs_df: DataFrame, poisson: bool, penalty: float
) -> tuple[DataFrame, DataFrame]:
    """Return the loss's Hessian as ``i, j, value`` and its negative gradient as ``i, value``."""
    expected = col("n") * (exp("predicted") if poisson else col("predicted"))
    weight = expected if poisson else col("n")
    entries_df = observations_df.select("*", inline("entries"))
    neg_gradient_df = entries_df.select(
        "i", col("factor") * (col("total") - expected)
    ).union(coefs_df.select("i", -penalty * col("x")))
    hessian_df = (
        entries_df.select("*", inline("entries").alias("j", "other_factor"))
        .select("i", "j", weight * col("factor") * col("other_factor"))
        .union(coefs_df.select("i", col("i").alias("j"), lit(penalty)))
    )
    value_sum = F.sum("value").alias("value")
    return (
        checkpoint(hessian_df.toDF("i", "j", "value").groupBy("i", "j").agg(value_sum)),
        neg_gradient_df.toDF("i", "value").groupBy("i").agg(value_sum),
    )


def _solve(
    matrix_df: DataFrame, num_partitions: int, rhs_df: DataFrame, rtol: float
) -> DataFrame:
    """Solve ``matrix_df @ step = rhs_df`` by Jacobi-preconditioned conjugate gradients.

    Returns the ``step`` for each ``i``. Each iteration is one query: the matrix is cached in
    ``num_partitions`` partitions by ``j`` and the vector is shuffled to match. The four inner
    products needed for the next step are collected as metrics while the vector is checkpointed.
    """
    residual = col("residual")
    direction = col("direction")
    diagonal = col("diagonal")
    diagonal_df = matrix_df.where("i = j").select("i", col("value").alias("diagonal"))
    state_df = checkpoint(
        rhs_df.toDF("i", "residual")
        .join(diagonal_df, "i")
        .withColumns({"step": lit(0.0), "direction": residual / diagonal})
    )
    sums = [F.sum(name).alias(name) for name in (*state_df.columns[1:], "product")]
    metrics = [
        expr("sum(residual * residual / diagonal)"),
        expr("sum(direction * product)"),
        expr("sum(residual * product / diagonal)"),
        expr("sum(product * product / diagonal)"),
    ]
    threshold = None
    for _ in range(MAX_GRADIENT_STEPS):
        directions_df = state_df.selectExpr("i AS j", "direction").repartition(
            num_partitions, "j"
        )
        products_df = matrix_df.join(
            directions_df.hint("shuffle_hash"), "j"
        ).selectExpr("i", "value * direction AS product")
        summed_df = (
            state_df.unionByName(products_df, allowMissingColumns=True)
            .groupBy("i")
            .agg(*sums)
        )
        state_df, (residual_sq, curvature, cross_term, product_sq) = (
            checkpoint_with_metrics(summed_df, *metrics)
        )
        threshold = rtol**2 * residual_sq if threshold is None else threshold
        alpha = residual_sq / curvature if residual_sq else 0.0
        next_residual_sq = residual_sq - 2 * alpha * cross_term + alpha**2 * product_sq
        state_df = state_df.withColumn("step", col("step") + alpha * direction)
        # Rounding error dominates the predicted residual norm if it drops a millionfold in one step.
        if max(next_residual_sq, 1e-12 * residual_sq) <= threshold:
            return state_df.select("i", "step")
        next_residual = residual - alpha * col("product")
        next_direction = (
            next_residual / diagonal
            + max(next_residual_sq, 0.0) / residual_sq * direction
        )
        state_df = state_df.withColumns(
            {"residual": next_residual, "direction": next_direction}
        ).drop("product")
    raise ArithmeticError("the linear system did not converge")
