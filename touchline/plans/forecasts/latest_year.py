"""Forecasts for the latest playing year, trained on earlier years.

Scores from the latest year never leak into a forecast, although the qualification model uses those
known by New Year. Actual outcomes are returned alongside the forecasts for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
)

from touchline.functions.football import (
    QUALIFYING_PLACES,
    has_distinct_teams,
    has_final_score,
    compute_match_points,
    dampen_goals,
    winner,
)
from touchline.operators.classifier import fit_classifier
from touchline.operators.joins import lookup
from touchline.operators.lineage import checkpoint
from touchline.operators.ordered import top_n_per_group
from touchline.plans.forecasts.strength import TeamStrengths, with_year
from touchline.plans.league.ranking import top_ranked_teams
from touchline.plans.league.standings import get_latest_years, explode_by_team
from touchline.plans.sponsorship.returns import current_offers

OUTCOMES = ("HOME", "DRAW", "AWAY")

# Heuristics for projecting standings: an average team's points per match, the extra points per
# unit of goal difference per match, and the weight of the prior from earlier years, in matches.
AVERAGE_POINTS = 1.37
POINTS_PER_GOAL = 0.6
HISTORY_MATCHES = 14


def _get_latest_year(matches: DataFrame) -> int:
    return max(get_latest_years(matches, 1), default=0)


def _has_home_and_away() -> Column:
    """Return an aggregate that checks a team plays both home and away, as the standings require."""
    return bool_or(col("side") == "HOME") & bool_or(col("side") == "AWAY")


def match_outcomes(matches: DataFrame) -> DataFrame:
    """Predict home win, draw and away win probabilities for each match in the latest year."""
    fixtures = with_year(matches.where(has_distinct_teams()))
    year = _get_latest_year(fixtures)
    strengths = TeamStrengths.up_to(fixtures, year)
    team_columns = ("home_team", "away_team")
    label = array_position(lit(list(OUTCOMES)), winner()) - 1
    train_df = strengths.attach(
        fixtures.where(has_final_score() & (col("year") < year)), *team_columns
    )
    strength_diff = TeamStrengths.margin("home_team") - TeamStrengths.margin(
        "away_team"
    )
    probabilities = fit_classifier(train_df, [strength_diff], label, len(OUTCOMES))
    return strengths.attach(fixtures.where(col("year") == year), *team_columns).select(
        "id",
        *(
            p.alias(f"p_{outcome.lower()}")
            for outcome, p in zip(OUTCOMES, probabilities)
        ),
        winner().alias("actual"),
    )


def profit_forecast(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Forecast goals per match and net profit for teams with an offer, per latest-year season.

    The forecast is the team's attack strength, scaled by its opponents' relative concession rates.
    """
    year = _get_latest_year(matches)
    strengths = TeamStrengths.up_to(matches, year)
    fixtures = explode_by_team(with_year(matches).where(col("year") == year))
    concession_ratio = col("opponent_concession") / max(strengths.mean_goals, 1e-9)
    teams = (
        strengths.attach(fixtures, "team", "opponent")
        .groupBy("season", "team")
        .agg(
            count("*").alias("n_fixtures"),
            _has_home_and_away().alias("placed"),
            avg("scored").alias("actual_rate"),
            F.round(avg(col("team_attack") * concession_ratio), 6).alias(
                "forecast_rate"
            ),
        )
        .where("placed")
    )
    net_profit = col("forecast_rate") * col("n_fixtures") * col("profit") - col(
        "investment"
    )
    return lookup(teams, current_offers(offers), ["team"]).select(
        "season",
        "team",
        "n_fixtures",
        "actual_rate",
        "forecast_rate",
        net_profit.alias("forecast_net_profit"),
    )


def _project_points_at_new_year(matches: DataFrame, year: int) -> DataFrame:
    """Return each ranked team's final ``total_points`` and the total ``projected`` at New Year."""
    is_before_new_year = coalesce(F.year("match_date") <= col("year"), lit(False))
    is_observed = is_before_new_year & has_final_score()
    margin = dampen_goals("scored") - dampen_goals("conceded")
    teams = (
        explode_by_team(with_year(matches))
        .groupBy("year", "season", "team")
        .agg(
            F.sum(compute_match_points()).alias("total_points"),
            _has_home_and_away().alias("placed"),
            count_if(is_observed).alias("played"),
            count_if(~is_before_new_year).alias("remaining"),
            F.sum(when(is_observed, compute_match_points()).otherwise(0)).alias(
                "points"
            ),
            F.sum(when(is_observed, margin).otherwise(0)).alias("lead"),
        )
        .where("placed")
    )
    margin_with_prior = col("lead") + HISTORY_MATCHES * TeamStrengths.margin("team")
    points_per_match = AVERAGE_POINTS + POINTS_PER_GOAL * margin_with_prior / (
        col("played") + HISTORY_MATCHES
    )
    projected = (col("points") + col("remaining") * points_per_match).alias("projected")
    with_strengths = TeamStrengths.up_to(matches, year).attach(teams, "team")
    return with_strengths.select(
        "year", "season", "team", "total_points", "remaining", projected
    )


def qualification_chances(
    matches: DataFrame, places: int = QUALIFYING_PLACES
) -> DataFrame:
    """Predict, as of New Year, each latest-year team's probability of a top-``places`` finish.

    Standings are projected to the end of the season. A classifier trained on earlier years uses the
    team's lead over the projected cutoff, scaled for the matches remaining, and the league size.
    """
    year = _get_latest_year(matches)
    teams = checkpoint(_project_points_at_new_year(matches, year))
    cutoffs = (
        top_n_per_group(
            teams, ["season"], [desc("projected"), "team"], places + 1, "place"
        )
        .where(col("place") >= places)
        .groupBy("season")
        .agg(
            avg("projected").alias("cutoff"), avg("remaining").alias("rivals_remaining")
        )
    )
    team_counts = teams.groupBy("season").agg(count("*").alias("n_teams"))
    qualifiers = top_ranked_teams(teams, places).select(
        "season", "team", lit(True).alias("qualified")
    )
    standings = checkpoint(
        lookup(teams, team_counts.join(cutoffs, "season", "left"), ["season"])
        .join(qualifiers, ["season", "team"], "left")
        .fillna({"qualified": False})
    )
    is_contested = col("n_teams") > places
    uncertainty = sqrt(1 + col("remaining") + col("rivals_remaining") / 2)
    scaled_lead = (col("projected") - col("cutoff")) / uncertainty
    log_teams_per_place = log(col("n_teams") / places)
    features = [least(greatest(scaled_lead, lit(-6.0)), lit(6.0)), log_teams_per_place]
    train_df = standings.where(is_contested & (col("year") < year))
    _, p_qualify = fit_classifier(train_df, features, col("qualified"), 2)
    return standings.where(col("year") == year).select(
        "season",
        "team",
        "n_teams",
        when(is_contested, p_qualify).otherwise(1.0).alias("p_qualify"),
        "qualified",
    )
