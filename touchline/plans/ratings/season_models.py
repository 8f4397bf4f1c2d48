"""Per-season models of team strength, adjusted for strength of schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, when

from touchline.operators.groups import MAX_TASK_ROWS
from touchline.operators.joins import broadcast_if_small, lookup
from touchline.operators.lineage import checkpoint
from touchline.operators.ridge import fit_ridge
from touchline.plans.league.standings import explode_by_team
from touchline.plans.ratings.networks import filter_rateable_matches


def schedule_adjusted_ratings(
    matches: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Compute per-season Colley ratings, centred on 1, and each team's mean opponent rating.

    Colley's method is equivalent to a ridge regression with penalty 2 in which the difference of
    two ratings predicts +1/2 for a win, 0 for a draw and -1/2 for a loss.
    """
    scored = col("scored")
    conceded = col("conceded")
    target_sum = (count_if(scored > conceded) - count_if(scored < conceded)) / 2
    pairings = checkpoint(
        explode_by_team(filter_rateable_matches(matches))
        .groupBy("season", "team", "opponent")
        .agg(count("*").alias("n"), target_sum.alias("total"))
    )
    observations = pairings.where(col("team") < col("opponent")).withColumns(
        {
            "group": col("season"),
            "terms": array("team", "opponent"),
            "factors": lit([1.0, -1.0]),
        }
    )
    coefficients = fit_ridge(
        observations, poisson=False, penalty=2.0, max_task_rows=max_task_rows
    )
    ratings = checkpoint(coefficients.withColumn("coefficient", col("coefficient") + 1))
    opponent_ratings = broadcast_if_small(
        ratings.toDF("season", "opponent", "strength")
    )
    schedules = (
        lookup(pairings, opponent_ratings, ["season", "opponent"], "left")
        .groupBy("season", "team")
        .agg(
            F.sum("n").alias("n_matches"),
            (F.sum(col("n") * col("strength")) / F.sum("n")).alias("opponent_rating"),
        )
    )
    team_ratings = schedules.join(
        ratings.toDF("season", "team", "rating"), ["season", "team"]
    )
    return team_ratings.select(
        "season", "team", "n_matches", "rating", "opponent_rating"
    )


def goal_rate_model(
    matches: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Fit each team's ``attack`` and ``concession`` with a per-season Poisson model of goals.

    A team's expected goals are ``base_rate * attack * the opponent's concession``, multiplied by
    ``home_factor`` for the home team (Maher, 1982). A ridge penalty of 1 on the log factors makes
    the solution unique.
    """
    pairings = checkpoint(
        explode_by_team(filter_rateable_matches(matches))
        .where((col("scored") >= 0) & (col("conceded") >= 0))
        .groupBy(col("season").alias("group"), "side", "team", "opponent")
        .agg(count("*").alias("n"), F.sum("scored").alias("total"))
    )
    # Each term is a one-letter prefix (base, home, attack or concession) plus the team, if any.
    observations = pairings.selectExpr(
        "*",
        "array('b', 'h', 'a' || team, 'c' || opponent) AS terms",
        "array(1D, IF(side = 'HOME', 1D, 0D), 1D, 1D) AS factors",
    )
    coefficients = fit_ridge(
        observations,
        poisson=True,
        penalty=1.0,
        shared=("b", "h"),
        max_task_rows=max_task_rows,
    )
    factors = checkpoint(
        coefficients.selectExpr(
            "group",
            "left(term, 1) AS kind",
            "substr(term, 2) AS team",
            "exp(coefficient) AS factor",
        )
    )

    def pivot_factors(keys: list[str], **kinds: str) -> DataFrame:
        kind = col("kind")
        columns = (
            F.max(when(kind == prefix, col("factor"))).alias(name)
            for name, prefix in kinds.items()
        )
        return factors.where(kind.isin(*kinds.values())).groupBy(*keys).agg(*columns)

    match_counts = pairings.groupBy("group", "team").agg(F.sum("n").alias("n_matches"))
    team_factors = pivot_factors(["group", "team"], attack="a", concession="c")
    teams = match_counts.join(team_factors, ["group", "team"])
    season_factors = pivot_factors(["group"], base_rate="b", home_factor="h")
    return lookup(teams, season_factors, ["group"]).withColumnRenamed("group", "season")
