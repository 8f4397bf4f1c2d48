"""Data quality checks for invalid, stale and missing matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    least,
    posexplode,
    struct,
    when,
    year,
)

from touchline.functions.football import (
    has_distinct_teams,
    has_final_score,
    season_year,
)
from touchline.operators.joins import lookup
from touchline.operators.merge import has_null
from touchline.plans.league.standings import explode_by_team
from touchline.schemas import FINAL_SCORES, HALF_SCORES, MATCH_KEY, SCORES


def _build_quality_checks() -> dict[str, Column]:
    half_home, half_away, final_home, final_away = map(col, SCORES)
    return {
        "no_date": col("match_date").isNull(),
        "no_team": has_null(["home_team", "away_team"]),
        "plays_itself": col("home_team") == col("away_team"),
        "one_sided_score": (final_home.isNull() != final_away.isNull())
        | (half_home.isNull() != half_away.isNull()),
        "half_without_final": coalesce(*HALF_SCORES).isNotNull()
        & coalesce(*FINAL_SCORES).isNull(),
        "half_exceeds_final": (half_home > final_home) | (half_away > final_away),
        "negative_score": least(*SCORES) < 0,
        "date_outside_season": ~(year("match_date") - season_year()).isin(0, 1),
    }


def match_problems(matches: DataFrame) -> DataFrame:
    """Return one row per match and failed check, in a single pass without a shuffle."""
    failed_checks = array(
        *(when(condition, name) for name, condition in _build_quality_checks().items())
    )
    problems = matches.select("id", explode(failed_checks).alias("problem"), "season")
    return problems.where(col("problem").isNotNull())


def stale_fixtures(matches: DataFrame) -> DataFrame:
    """Return unplayed fixtures superseded by a later result that season, with the later match.

    Rescheduling creates a new match key, so the old row remains and counts as a game played.
    Rows are aggregated by day first, so each pairing's window has at most one row per date.
    """
    valid_matches = matches.where(~has_null(MATCH_KEY))
    match_days = valid_matches.groupBy(*MATCH_KEY).agg(
        F.min(when(has_final_score(), col("id"))).alias("id")
    )
    later_days_window = (
        Window.partitionBy("season", "home_team", "away_team")
        .orderBy(desc("match_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    played_match = when(col("id").isNotNull(), struct("match_date", "id"))
    next_played = match_days.select(
        *MATCH_KEY, F.min(played_match).over(later_days_window).alias("played")
    )
    unplayed_fixtures = valid_matches.where(coalesce(*FINAL_SCORES).isNull())
    return lookup(
        unplayed_fixtures, next_played.where(col("played").isNotNull()), MATCH_KEY
    ).select(
        "id",
        "season",
        "home_team",
        "away_team",
        col("match_date").alias("listed_date"),
        col("played.id").alias("played_id"),
        col("played.match_date").alias("played_date"),
        datediff("played.match_date", "match_date").alias("days_moved"),
    )


def double_bookings(matches: DataFrame) -> DataFrame:
    """Return the dates on which a team has multiple distinct matches against non-null opponents.

    Two results on one day suggest a wrong date, or two clubs whose names collide after cleaning.
    """
    bookings = (
        explode_by_team(
            matches.where(has_distinct_teams() & col("match_date").isNotNull())
        )
        .groupBy("team", "match_date", "season", "side", "opponent")
        .agg(bool_or(has_final_score()).alias("decided"), F.min("id").alias("id"))
    )
    daily_counts = bookings.groupBy("team", "match_date").agg(
        count("*").alias("n_matches"),
        count_if("decided").alias("n_results"),
        F.min("id").alias("first_id"),
    )
    return daily_counts.where(col("n_matches") > 1)


def season_completeness(matches: DataFrame) -> DataFrame:
    """Compare each season to a double round-robin, where each team hosts every other exactly once.

    Missing pairings are counted by subtraction rather than enumerated.
    """
    pairings = matches.groupBy("season", "home_team", "away_team").agg(
        count("*").alias("n"), count_if(has_final_score()).alias("n_decided")
    )
    pairing_teams = pairings.select(
        "*", posexplode(array("home_team", "away_team")).alias("at", "team")
    )
    is_home_row = col("at") == 0
    is_valid_pairing = is_home_row & has_distinct_teams()
    season_counts = pairing_teams.groupBy("season").agg(
        F.sum(when(is_home_row, col("n"))).alias("n_rows"),
        count_distinct("team").alias("n_teams"),
        count_if(is_valid_pairing).alias("listed_pairings"),
        count_if(is_valid_pairing & (col("n_decided") > 0)).alias("decided_pairings"),
        count_if(is_valid_pairing & (col("n_decided") > 1)).alias("repeated_pairings"),
    )
    expected = col("n_teams") * (col("n_teams") - 1)
    all_decided_once = (col("decided_pairings") == expected) & (
        col("repeated_pairings") == 0
    )
    return season_counts.select(
        "season",
        "n_rows",
        "n_teams",
        expected.alias("expected_pairings"),
        "listed_pairings",
        "decided_pairings",
        "repeated_pairings",
        (expected - col("listed_pairings")).alias("missing_pairings"),
        ((expected > 0) & all_decided_once).alias("is_complete"),
    )
