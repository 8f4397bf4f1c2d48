"""Team summaries, streaks, recommendations and backtests based on each season's pick."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    row_number,
    when,
    zeroifnull,
)

from touchline.functions.amounts import avg_rounded_to_cents
from touchline.functions.football import QUALIFYING_PLACES, season_year
from touchline.operators.joins import lookup
from touchline.operators.lineage import checkpoint
from touchline.operators.ordered import first_row_per_group, with_row_number
from touchline.plans.league.ranking import season_rank
from touchline.plans.league.standings import get_latest_years
from touchline.plans.sponsorship.returns import (
    best_investment,
    profit_sort_order,
    calculate_returns,
)

RECENT_YEARS = 5
STREAK_MAX_RANK = 4


def summarize_team_picks(picks: DataFrame) -> DataFrame:
    """Aggregate picks by team: pick count, first-place count, and best and mean net profit."""
    return picks.groupBy("team").agg(
        count("*").alias("seasons_picked"),
        count_if(col("season_rank") == 1).alias("first_places"),
        F.max("net_profit").alias("best_net_profit"),
        avg_rounded_to_cents("net_profit").alias("mean_net_profit"),
    )


def summarize_recent_picks(picks: DataFrame, years: list[int]) -> DataFrame:
    """Apply ``summarize_team_picks`` to the seasons in the given years."""
    return summarize_team_picks(picks.where(season_year().isin(years)))


def find_top_rank_streaks(
    picks: DataFrame, max_rank: int = STREAK_MAX_RANK
) -> DataFrame:
    """Find runs of consecutive years in which a team was picked and ranked ``max_rank`` or better."""
    team_years = (
        picks.where((col("season_rank") <= max_rank) & season_year().isNotNull())
        .groupBy("team", season_year().alias("year"))
        .agg(
            count("*").alias("n_picks"),
            count("net_profit").alias("n_known"),
            F.sum("net_profit").alias("net_profit"),
        )
    )
    # Gaps and islands: year minus row number is constant within a streak.
    # A team has at most one row per year.
    streak_id = col("year") - row_number().over(
        Window.partitionBy("team").orderBy("year")
    )
    streaks = (
        team_years.withColumn("run", streak_id)
        .groupBy("team", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").cast("int").alias("n_years"),
            F.sum("n_picks").alias("n_picks"),
            avg_rounded_to_cents("net_profit", F.sum("n_known")).alias(
                "mean_net_profit"
            ),
        )
    )
    return streaks.drop("run")


def recommendation(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Rank recently picked teams as sponsorship candidates, best first.

    Teams are ordered by the length of a streak ending in the latest year, then by its mean net
    profit, then by recent picks.
    """
    picks = checkpoint(best_investment(matches, offers))
    years = get_latest_years(matches, RECENT_YEARS)
    current_streaks = find_top_rank_streaks(picks).where(
        col("last_year").isin(years[:1])
    )
    recent_summary = summarize_recent_picks(picks, years).drop("mean_net_profit")
    criteria = {
        "streak_years": zeroifnull("n_years"),
        "streak_mean_profit": col("mean_net_profit"),
        "recent_picks": col("seasons_picked"),
        "recent_best_profit": col("best_net_profit"),
    }
    teams = (
        recent_summary.join(current_streaks, "team", "left")
        .withColumns(criteria)
        .select("team", *criteria)
    )
    order = [*map(desc_nulls_last, criteria), "team"]
    return with_row_number(teams, [], order, "position").select(
        "team", "position", *criteria
    )


def backtest(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute the net profit of each season's pick across all seasons of the following year."""
    matches_with_year = matches.where(season_year().isNotNull())
    returns = calculate_returns(season_rank(matches_with_year), offers).withColumn(
        "year", season_year()
    )
    picks = checkpoint(
        first_row_per_group(returns, ["season"], profit_sort_order())
        .where(col("season_rank") <= QUALIFYING_PLACES)
        .select("season", "team", "year", "net_profit")
    )
    team_years = returns.groupBy("team", "year").agg(
        count("*").alias("next_seasons"),
        F.min("season_rank").alias("next_best_rank"),
        F.sum("net_profit").alias("next_net_profit"),
    )
    pick_counts = picks.groupBy("team", "year").agg(count("*").alias("n_picks"))
    yearly_results = team_years.join(pick_counts, ["team", "year"], "left")
    next_year_results = yearly_results.withColumn("year", col("year") - 1)
    next_profit = col("next_net_profit")
    outcome = (
        when(next_profit.isNull(), "unknown")
        .when(next_profit > 0, "gain")
        .otherwise("no_gain")
    )
    return lookup(picks, next_year_results, ["team", "year"], "left").select(
        "season",
        "team",
        "net_profit",
        zeroifnull("next_seasons").alias("next_seasons"),
        "next_best_rank",
        "next_net_profit",
        col("n_picks").isNotNull().alias("picked_again"),
        outcome.alias("outcome"),
    )
