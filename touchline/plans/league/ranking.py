"""League rankings: by points, with tiebreakers, by month and across all seasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lead,
    size,
    sort_array,
    trunc,
    when,
)

from touchline.functions.football import (
    QUALIFYING_PLACES,
    has_distinct_teams,
    has_final_score,
    compute_match_points,
)
from touchline.operators.joins import lookup, checkpoint_for_lookup
from touchline.operators.lineage import checkpoint
from touchline.operators.ordered import Order, with_row_number, top_n_per_group
from touchline.plans.league.standings import season_totals, explode_by_team


def order_by_points() -> Order:
    """Return the sort order: points descending, then team name for deterministic ranks."""
    return [desc("total_points"), "team"]


def season_rank(matches: DataFrame, *, per: Sequence[str] = ()) -> DataFrame:
    """Return each team's rank, points and goals per season.

    ``per`` lists additional grouping columns, as in ``aggregate_counters``.
    """
    ranked = with_row_number(
        season_totals(matches, per=per),
        ["season", *per],
        order_by_points(),
        "season_rank",
    )
    return ranked.select(
        *per, "season", "team", "season_rank", "total_points", "total_score"
    )


def top_ranked_teams(totals: DataFrame, max_rank: int) -> DataFrame:
    """Return the top ``max_rank`` ``season_totals`` rows per season, without ranking the rest."""
    return top_n_per_group(
        totals, ["season"], order_by_points(), max_rank, "season_rank"
    )


def rank_with_tiebreaks(matches: DataFrame) -> DataFrame:
    """Rank teams by points, breaking ties by head-to-head points and then goal difference."""
    ranked = season_rank(matches)
    totals = checkpoint_for_lookup(ranked.select("season", "team", "total_points"))
    results = matches.where(has_final_score())
    for side in ("home", "away"):
        join_keys = ["season", f"{side}_team"]
        results = lookup(
            results, totals.toDF(*join_keys, f"{side}_total"), join_keys, "left"
        )
    tied_on_points = (col("home_total") == col("away_total")) & has_distinct_teams()
    tiebreakers = (
        explode_by_team(results)
        .groupBy("season", "team")
        .agg(
            F.sum(when(tied_on_points, compute_match_points())).alias("tied_points"),
            (F.sum("scored") - F.sum("conceded")).alias("goal_difference"),
        )
    )
    teams = ranked.join(tiebreakers, ["season", "team"], "left").fillna(
        {"tied_points": 0, "goal_difference": 0}
    )
    order = [desc("total_points"), desc("tied_points"), desc("goal_difference"), "team"]
    qualified_before, qualified_after = (
        col(rank) <= QUALIFYING_PLACES for rank in ("season_rank", "merit_rank")
    )
    return with_row_number(teams, ["season"], order, "merit_rank").select(
        "season",
        "team",
        "total_points",
        "season_rank",
        "tied_points",
        "goal_difference",
        "merit_rank",
        (qualified_before != qualified_after).alias("top7_changed"),
    )


def standings_by_month(matches: DataFrame) -> DataFrame:
    """Return each season's cumulative standings at the end of every month with a result.

    Matches are aggregated by month first, so each team's window partition and each season's
    month array are bounded by the number of calendar months.
    """
    month = col("month_start")
    monthly_stats = checkpoint(
        explode_by_team(
            matches.where(has_final_score() & col("match_date").isNotNull())
        )
        .groupBy("season", "team", trunc("match_date", "month").alias("month_start"))
        .agg(
            count("*").alias("played"),
            F.sum(compute_match_points()).alias("points"),
            (F.sum("scored") - F.sum("conceded")).alias("goal_difference"),
        )
    )
    metric_cols = ("played", "points", "goal_difference")
    team_window = Window.partitionBy("season", "team").orderBy(month)
    cumulative_window = team_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {name: F.sum(name).over(cumulative_window) for name in metric_cols}
    totals = monthly_stats.withColumns(
        {**running_sums, "until": lead(month).over(team_window)}
    )
    season_months = monthly_stats.select("season", month).distinct()
    calendars = season_months.groupBy("season").agg(
        sort_array(collect_list(month)).alias("months")
    )
    start_pos = array_position("months", month)
    end_pos = coalesce(array_position("months", col("until")), size("months") + 1)
    months_to_fill = F.slice(
        "months", start_pos.cast("int"), (end_pos - start_pos).cast("int")
    )
    standings = lookup(totals, calendars, ["season"], "left").select(
        "season", explode(months_to_fill).alias("month_start"), "team", *metric_cols
    )
    return with_row_number(
        standings, ["season", "month_start"], [desc("points"), "team"], "position"
    )


def all_time_table(matches: DataFrame) -> DataFrame:
    """Rank teams by total points across all seasons, with counts of titles and top finishes."""
    rank = col("season_rank")
    metrics = {
        "n_seasons": count("*"),
        "titles": count_if(rank == 1),
        "top4_finishes": count_if(rank <= 4),
        "top7_finishes": count_if(rank <= QUALIFYING_PLACES),
        "total_points": F.sum("total_points"),
        "best_rank": F.min(rank),
    }
    teams = (
        season_rank(matches)
        .groupBy("team")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    return with_row_number(teams, [], order_by_points(), "position").select(
        "team", "position", *metrics
    )
