"""Match statistics: head-to-head records, half-time swings and home advantage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from touchline.functions.football import (
    has_final_score,
    compute_match_points,
    season_year,
    winner,
)
from touchline.plans.league.standings import explode_by_team
from touchline.schemas import SCORES


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the all-time record of each pair of teams that have met; ``team_a`` sorts first."""
    scored = col("scored")
    conceded = col("conceded")
    return (
        explode_by_team(matches.where(has_final_score()))
        .where(col("team") < col("opponent"))
        .groupBy(col("team").alias("team_a"), col("opponent").alias("team_b"))
        .agg(
            count("*").alias("meetings"),
            count_if(scored > conceded).alias("wins_a"),
            count_if(scored == conceded).alias("draws"),
            count_if(scored < conceded).alias("wins_b"),
            F.sum(scored).alias("goals_a"),
            F.sum(conceded).alias("goals_b"),
            count_distinct("season").alias("n_seasons"),
            F.max("match_date").alias("last_meeting"),
        )
    )


def half_time_swings(matches: DataFrame) -> DataFrame:
    """Compare half-time and final results per season and team, skipping any with a null score."""
    is_home = col("side") == "HOME"
    half_home = col("half_score_home")
    half_away = col("half_score_away")
    team_matches = explode_by_team(matches.dropna(subset=SCORES)).withColumns(
        {
            "half_scored": when(is_home, half_home).otherwise(half_away),
            "half_conceded": when(is_home, half_away).otherwise(half_home),
        }
    )
    led = col("half_scored") > col("half_conceded")
    trailed = col("half_scored") < col("half_conceded")
    won = col("scored") > col("conceded")
    return team_matches.groupBy("season", "team").agg(
        count("*").alias("n_matches"),
        count_if(led).alias("led"),
        count_if(trailed).alias("trailed"),
        count_if(trailed & won).alias("comeback_wins"),
        count_if(led & ~won).alias("leads_lost"),
        F.sum(
            compute_match_points()
            - compute_match_points("half_scored", "half_conceded")
        ).alias("points_swing"),
        (F.sum("scored") - F.sum("half_scored")).alias("second_half_goals"),
    )


def home_advantage(matches: DataFrame) -> DataFrame:
    """Roll up outcome counts and scoring rates per season, per year and overall."""
    grouping_id = F.grouping_id()
    n_matches = count("*")
    goals = F.sum("final_score_home") + F.sum("final_score_away")
    metrics = {
        "n_matches": n_matches,
        "home_wins": count_if(winner() == "HOME"),
        "draws": count_if(winner() == "DRAW"),
        "away_wins": count_if(winner() == "AWAY"),
        "goals_per_match": goals / n_matches,
        "home_win_share": count_if(winner() == "HOME") / n_matches,
    }
    level = (
        when(grouping_id == 0, "season").when(grouping_id == 1, "year").otherwise("all")
    )
    return (
        matches.where(has_final_score())
        .withColumn("season_year", season_year())
        .rollup("season_year", "season")
        .agg(
            level.alias("level"), *(expr.alias(name) for name, expr in metrics.items())
        )
        .select("level", "season_year", "season", *metrics)
    )
