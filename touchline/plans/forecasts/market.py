"""Find sponsorship opportunities: underpriced offers and teams with similar playing styles."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    lit,
    log,
    stddev_pop,
    zeroifnull,
)

from touchline.functions.football import has_final_score
from touchline.operators.lineage import checkpoint
from touchline.plans.league.standings import season_totals, explode_by_team
from touchline.plans.sponsorship.returns import current_offers

STYLE_FEATURES = ("scored", "conceded", "draw_share")
MIN_STYLE_MATCHES = 10
# K-means can converge to a poor local optimum, so restart it until half the variance is explained.
MAX_STARTS = 4


def fair_prices(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Estimate each sponsorship's fair price; a ``price_ratio`` below 1 means it is underpriced.

    Fits a least-squares regression of log price on log payout and log goals. The moments are
    computed in a single pass, and the pseudo-inverse handles constant or collinear features.
    """
    goals = (
        season_totals(matches)
        .groupBy("team")
        .agg(avg("total_score").alias("mean_goals"))
    )
    teams = checkpoint(
        goals.join(current_offers(offers), "team").where(
            "mean_goals > 0 AND profit > 0 AND investment > 0"
        )
    )
    log_cols = [log(name) for name in ("investment", "profit", "mean_goals")]
    means, covariances = teams.agg(
        array(*(zeroifnull(avg(x)) for x in log_cols)),
        array(*(zeroifnull(covar_pop(x, y)) for x in log_cols for y in log_cols)),
    ).first()
    cov_matrix = np.reshape(covariances, (3, 3))
    slopes = np.linalg.pinv(cov_matrix[1:, 1:], rcond=1e-12) @ cov_matrix[1:, 0]
    effects = (
        float(slope) * (x - mean)
        for slope, x, mean in zip(slopes, log_cols[1:], means[1:])
    )
    fair_price = exp(sum(effects) + means[0])
    return teams.select(
        "team",
        "investment",
        "mean_goals",
        fair_price.alias("fair_investment"),
        (col("investment") / fair_price).alias("price_ratio"),
    )


def style_clusters(matches: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Cluster teams with k-means on standardised goals scored, goals conceded and draw share."""
    is_draw = (col("scored") == col("conceded")).cast("int")
    teams = checkpoint(
        explode_by_team(matches.where(has_final_score()))
        .withColumn("draw_share", is_draw)
        .groupBy("team")
        .agg(
            count("*").alias("n"),
            *(avg(feature).alias(feature) for feature in STYLE_FEATURES),
        )
        .where(col("n") >= MIN_STYLE_MATCHES)
        .select("team", *STYLE_FEATURES)
        .sortWithinPartitions("team")
    )
    n_teams, *feature_stats = teams.agg(
        count("*"),
        *(array(avg(feature), stddev_pop(feature)) for feature in STYLE_FEATURES),
    ).first()
    scaled_features = [
        (col(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(STYLE_FEATURES, feature_stats)
        if n_teams and stddev > 1e-12
    ]
    if not scaled_features:
        return teams.withColumn("cluster", lit(0))

    features_df = teams.withColumn("features", array_to_vector(array(*scaled_features)))
    models = []
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=1e-2, predictionCol="cluster"
        )
        models.append(kmeans.fit(features_df))
        if models[-1].summary.trainingCost <= n_teams * len(scaled_features) / 2:
            break
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
