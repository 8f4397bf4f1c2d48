"""Logistic regression on a few binned features, with solver cost independent of the row count."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, greatest, least, lit

from touchline.operators.lineage import checkpoint

# Number of bins per unit used to discretize features for training.
BINS_PER_UNIT = 20


def fit_classifier(
    examples: DataFrame, features: Sequence[Column], label: Column, n_classes: int
) -> list[Column]:
    """Fit a model for ``label`` (0 to ``n_classes - 1``) and return a probability column per class.

    Features must lie in a narrow range. Examples are aggregated into bin counts in one pass, and
    the solver iterates only over the bins. One all-zero pseudo-example per class is added for
    smoothing, so every class has nonzero probability and empty input gives a uniform distribution.
    """
    spark = examples.sparkSession
    binned = array(
        *(F.round(feature * BINS_PER_UNIT) / BINS_PER_UNIT for feature in features)
    )
    counts = examples.groupBy(
        binned.alias("bin"), label.cast("bigint").alias("label")
    ).count()
    pseudo_counts = spark.range(0, n_classes, numPartitions=1).select(
        lit([0.0] * len(features)), "id", lit(1)
    )
    # There are few bins, so sort them in a single partition to make training deterministic.
    bins = (
        counts.union(pseudo_counts).repartition(1).sortWithinPartitions(*counts.columns)
    )
    training = checkpoint(bins.withColumn("features", array_to_vector("bin")))
    model = LogisticRegression(
        family="multinomial", weightCol="count", regParam=1e-4, tol=1e-6
    ).fit(training)

    def exp_logit(intercept: float, weights: np.ndarray) -> Column:
        logit = sum(
            float(w) * feature for w, feature in zip(weights, features)
        ) + float(intercept)
        return exp(least(greatest(logit, lit(-12.0)), lit(12.0)))

    class_scores = list(
        map(
            exp_logit,
            model.interceptVector.toArray(),
            model.coefficientMatrix.toArray(),
        )
    )
    return [score / sum(class_scores) for score in class_scores]
