"""Entry points that run the rating queries on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.ratings import elo, networks, season_models
from touchline.sources.tables import read_table


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's current and peak Elo rating from its full history, updated monthly.

    The initial rating is 1500. All matches in a month use the ratings at the start of that month,
    so their order within it does not matter.
    """
    return elo.elo_ratings(read_table(spark, data_dir, "league_matches"))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season ratings adjusted for strength of schedule.

    These are fairer than points for an incomplete or unbalanced schedule. Ratings average 1 in
    every season.
    """
    return season_models.schedule_adjusted_ratings(
        read_table(spark, data_dir, "league_matches")
    )


def goal_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's attacking and defensive strength per season.

    A sponsor is paid per goal, so ``attack`` matters more than league rank. A team's expected
    goals are the product of the factors.
    """
    return season_models.goal_rate_model(read_table(spark, data_dir, "league_matches"))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score teams across competitions by PageRank on the win graph.

    A win over a team with a high score is worth more. Scores average 1.
    """
    return networks.win_graph_rank(read_table(spark, data_dir, "league_matches"))


def team_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each team to its network, a connected component of the match graph.

    Returns one row per team. No path of results connects teams in different networks, so results
    and ratings are comparable only within a network.
    """
    return networks.team_networks(read_table(spark, data_dir, "league_matches"))
