"""Football rules and column expressions shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, log1p, substring, when

WIN_POINTS = 3
DRAW_POINTS = 1
# Number of league places that qualify for international competition.
QUALIFYING_PLACES = 7
# Models dampen goals above this threshold, so that a typo such as 22 does not inflate a rating.
GOAL_DAMPING_THRESHOLD = 8


def winner(
    home_col: str = "final_score_home", away_col: str = "final_score_away"
) -> Column:
    """Return HOME, DRAW or AWAY from two score columns, or null if either score is null."""
    home_goals = col(home_col)
    away_goals = col(away_col)
    return (
        when(home_goals > away_goals, "HOME")
        .when(home_goals == away_goals, "DRAW")
        .when(home_goals < away_goals, "AWAY")
    )


def compute_match_points(
    scored_col: str = "scored", conceded_col: str = "conceded"
) -> Column:
    """Return the points a team earns from a match, or 0 if either score is null."""
    goals_for = col(scored_col)
    goals_against = col(conceded_col)
    return (
        when(goals_for > goals_against, WIN_POINTS)
        .when(goals_for == goals_against, DRAW_POINTS)
        .otherwise(0)
    )


def dampen_goals(goals_col: str) -> Column:
    """Log-scale a non-null score above ``GOAL_DAMPING_THRESHOLD`` and clamp negatives to 0."""
    score = greatest(col(goals_col), lit(0))
    excess = score - GOAL_DAMPING_THRESHOLD
    return when(excess > 0, GOAL_DAMPING_THRESHOLD + log1p(excess)).otherwise(score)


def has_final_score() -> Column:
    """Check whether both final scores are non-null."""
    return col("final_score_home").isNotNull() & col("final_score_away").isNotNull()


def has_distinct_teams() -> Column:
    """Check whether the home and away teams are non-null and different."""
    return col("home_team") != col("away_team")


def season_year(label: Column | None = None) -> Column:
    """Parse the year from a season label's first four characters; null unless all are digits."""
    label = col("season") if label is None else label
    return when(label.rlike(r"\A[0-9]{4}"), substring(label, 1, 4).try_cast("int"))
