"""Estimate the probability that each stored result is misreported.

Uses a noisy-channel model: true goals are Poisson distributed, with means estimated from both
teams' other matches that year, and error rates are estimated per type from the lake's corrections.
Bayes' rule weighs each error type against the hypothesis that the score is correct.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.functions.football import has_final_score, season_year, dampen_goals
from touchline.operators.joins import lookup, checkpoint_for_lookup
from touchline.operators.lineage import with_pushdown_barrier, checkpoint
from touchline.plans.lake.history import LoadHistory, find_score_revisions
from touchline.plans.lake.parsing import MATCH_MODEL
from touchline.plans.league.standings import explode_by_team
from touchline.schemas import FINAL_SCORES, MATCH_KEY, SCORES

# Smoothing prior: the number of average matches added to each team's record.
PRIOR_MATCHES = 6
# Mean of the wide geometric distribution used to model garbled scores.
GARBLED_MEAN = 6.0
# Multiplier on the error odds of a score that has already been corrected.
CHECKED_DISCOUNT = 0.1
ENTRY_ERROR_TYPES = ("goal_too_many", "goal_too_few", "sides_swapped", "garbled")


def _estimate_error_rates(
    history: LoadHistory, revisions: DataFrame
) -> dict[str, float]:
    """Estimate the rate of each error type, with pseudocounts of one error and 100 results."""
    old_home, old_away, new_home, new_away = (
        col(name).cast("bigint")
        for name in ("old_home", "old_away", "new_home", "new_away")
    )
    is_off_by_one = F.abs(old_home - new_home) + F.abs(old_away - new_away) == 1
    error_type = (
        when(
            is_off_by_one & (old_home + old_away > new_home + new_away), "goal_too_many"
        )
        .when(is_off_by_one, "goal_too_few")
        .when((old_home == new_away) & (old_away == new_home), "sides_swapped")
        .otherwise("garbled")
    )
    error_counts = dict(revisions.groupBy(error_type).count().collect())
    match_hashes = history.accepted.where(has_final_score()).select(
        xxhash64(*MATCH_KEY).alias("match")
    )
    n_results = match_hashes.agg(approx_count_distinct("match")).first()[0]
    return {
        name: (error_counts.get(name, 0) + 1) / (n_results + 100)
        for name in ENTRY_ERROR_TYPES
    }


def _with_expected_goals(results: DataFrame) -> DataFrame:
    """Add ``expected_home`` and ``expected_away`` using leave-one-out team strengths."""
    averages = results.agg(
        *(avg(dampen_goals(score)) for score in FINAL_SCORES)
    ).first()
    side_means = {
        side: max(mean or 0.0, 0.1) for side, mean in zip(("home", "away"), averages)
    }
    overall_mean = sum(side_means.values()) / 2
    metrics = {
        "n": count("*"),
        **{name: F.sum(dampen_goals(name)) for name in ("scored", "conceded")},
    }
    enriched = results.withColumn("year", zeroifnull(season_year()))
    team_stats = checkpoint_for_lookup(
        explode_by_team(enriched).groupBy("year", "team").agg(*metrics.values())
    )
    for side in side_means:
        join_keys = ["year", f"{side}_team"]
        enriched = lookup(
            enriched,
            team_stats.toDF(*join_keys, *(f"{side}_{name}" for name in metrics)),
            join_keys,
            "left",
        )

    def expected_goals(side: str, opponent_side: str) -> Column:
        def strength(team_side: str, metric: str) -> Column:
            other_match_goals = col(f"{team_side}_{metric}") - dampen_goals(
                f"final_score_{side}"
            )
            ratio = (other_match_goals / overall_mean + PRIOR_MATCHES) / (
                col(f"{team_side}_n") - 1 + PRIOR_MATCHES
            )
            return coalesce(ratio, lit(1.0))

        mean = (
            side_means[side]
            * strength(side, "scored")
            * strength(opponent_side, "conceded")
        )
        return mean.alias(f"expected_{side}")

    return enriched.select(
        *results.columns,
        with_pushdown_barrier(
            expected_goals("home", "away"), expected_goals("away", "home")
        ),
    )


def _likelihood_ratios() -> dict[str, Column]:
    """Return the stored score's likelihood ratio under each error type versus no error."""
    home, away = (
        greatest(col(score).cast("double"), lit(0.0)) for score in FINAL_SCORES
    )
    home_mean = col("expected_home")
    away_mean = col("expected_away")

    def bounded_exp(exponent: Column) -> Column:
        return exp(least(exponent, lit(200.0)))

    def garbled_ratio(goals: Column, mean: Column) -> Column:
        # Use Stirling's series because Spark's factorial only supports inputs up to 20.
        n = goals + 1
        log_factorial = (n - 0.5) * log(n) - n + math.log(math.tau) / 2 + 1 / (12 * n)
        geometric_log_pmf = -math.log1p(GARBLED_MEAN) - goals * math.log1p(
            1 / GARBLED_MEAN
        )
        return bounded_exp(geometric_log_pmf - goals * log(mean) + mean + log_factorial)

    swapped_ratio = bounded_exp((away - home) * log(home_mean / away_mean))
    return {
        "goal_too_many": (home / home_mean + away / away_mean) / 2,
        "goal_too_few": (home_mean / (home + 1) + away_mean / (away + 1)) / 2,
        "sides_swapped": when(home != away, swapped_ratio).otherwise(0.0),
        "garbled": (garbled_ratio(home, home_mean) + garbled_ratio(away, away_mean))
        / 2,
    }


def suspicious_results(matches: DataFrame, lake: DataFrame) -> DataFrame:
    """Return each match that has a final score, with ``p_misreported`` and ``likely_error``.

    The probability is 1 if the score is negative or below the half-time score (``impossible``),
    or if it differs from the match's latest correction in the lake (``corrected_in_lake``).
    """
    history = LoadHistory.of(lake, MATCH_MODEL)
    revisions = checkpoint(find_score_revisions(history))
    error_rates = _estimate_error_rates(history, revisions)
    latest_scores = (
        max_by(score, "revision_no").alias(score) for score in ("new_home", "new_away")
    )
    corrections = checkpoint_for_lookup(
        revisions.groupBy(*MATCH_KEY).agg(*latest_scores)
    )
    half_home, half_away, home, away = map(col, SCORES)
    is_impossible = (least(home, away) < 0) | (half_home > home) | (half_away > away)
    results = matches.where(has_final_score()).select(
        "id", *MATCH_KEY, *FINAL_SCORES, is_impossible.alias("impossible")
    )
    equals_correction = (col("new_home") == home) & (col("new_away") == away)
    odds = [
        (error_rates[error_type] * ratio).alias(error_type)
        for error_type, ratio in _likelihood_ratios().items()
    ]
    results_with_odds = lookup(
        _with_expected_goals(results), corrections, MATCH_KEY, "left"
    ).select("*", with_pushdown_barrier(*odds))
    total_odds = sum(map(col, ENTRY_ERROR_TYPES)) * when(
        equals_correction, CHECKED_DISCOUNT
    ).otherwise(1.0)
    most_likely_error = greatest(
        *(
            struct(col(name).alias("odds"), lit(name).alias("slip"))
            for name in ENTRY_ERROR_TYPES
        )
    )
    confirmed_error = when(col("impossible"), "impossible").when(
        ~equals_correction, "corrected_in_lake"
    )
    return results_with_odds.select(
        *results.drop("impossible").columns,
        "expected_home",
        "expected_away",
        when(confirmed_error.isNull(), total_odds / (1 + total_odds))
        .otherwise(1.0)
        .alias("p_misreported"),
        coalesce(confirmed_error, most_likely_error["slip"]).alias("likely_error"),
    )
