"""Risk metrics for sponsorship returns, and returns at point-in-time prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    percentile_approx,
    stddev_samp,
)

from touchline.functions.amounts import TOTAL_DECIMAL_TYPE
from touchline.functions.football import season_year
from touchline.functions.instants import to_utc_midnight
from touchline.operators.joins import lookup
from touchline.operators.lineage import checkpoint
from touchline.operators.ordered import (
    sort_within_groups,
    with_row_number,
    running_last,
    running_max,
    running_sum,
)
from touchline.plans.lake.history import price_quotes
from touchline.plans.league.ranking import season_rank
from touchline.plans.league.standings import season_totals
from touchline.plans.sponsorship.returns import (
    current_offers,
    calculate_returns,
    add_profit_columns,
)
from touchline.schemas import AMOUNTS

PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _get_non_null_profits(matches: DataFrame, offers: DataFrame) -> DataFrame:
    returns = calculate_returns(season_totals(matches), offers)
    return returns.where(col("net_profit").isNotNull()).select(
        "team", "season", "net_profit"
    )


def risk_profile(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute each team's loss count, worst and median net profit, volatility and max drawdown."""
    net_profit = col("net_profit")
    history = sort_within_groups(
        _get_non_null_profits(matches, offers), ["team"], ["season"]
    )
    balances = history.scan(balance=running_sum(net_profit)).scan(
        peak=running_max(col("balance"))
    )
    team_stats = balances.rows.groupBy("team").agg(
        count("*").alias("n_seasons"),
        count_if(net_profit < 0).alias("n_losses"),
        F.min(net_profit).alias("worst_net_profit"),
        stddev_samp(net_profit).alias("stddev_net_profit"),
        F.max(greatest("peak", lit(0)) - col("balance"))
        .cast(TOTAL_DECIMAL_TYPE)
        .alias("max_drawdown"),
    )
    # The built-in median would collect all of a team's values in one task and cast them to double.
    counts = history.rows.groupBy("team").agg(count("*").alias("n"))
    ranked_profits = lookup(
        with_row_number(history.rows, ["team"], [net_profit, "season"], "i"),
        counts,
        ["team"],
    )
    medians = (
        ranked_profits.where((2 * col("i") - col("n")).between(0, 2))
        .groupBy("team")
        .agg(avg(net_profit).cast("decimal(38,3)").alias("median_net_profit"))
    )
    return team_stats.join(medians, "team").select(
        "team",
        "n_seasons",
        "n_losses",
        "worst_net_profit",
        "median_net_profit",
        "stddev_net_profit",
        "max_drawdown",
    )


def break_even_targets(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute each offer's break-even goals per season and how often its team reached them.

    Offers with a null price or without a positive profit per goal are excluded.
    """
    team_stats = (
        calculate_returns(season_totals(matches), offers)
        .groupBy("team")
        .agg(
            count("net_profit").alias("n_seasons"),
            count_if(col("net_profit") >= 0).alias("n_reached"),
            F.max("total_score").alias("best_goals"),
        )
    )
    goals_needed = expr("greatest((investment + profit - 0.01) div profit, 0)").alias(
        "goals_needed"
    )
    return (
        current_offers(offers)
        .where("profit > 0 AND investment IS NOT NULL")
        .select("team", "investment", "profit", goals_needed)
        .join(team_stats, "team", "left")
        .fillna({"n_seasons": 0, "n_reached": 0})
    )


def estimate_profit_quantiles(
    matches: DataFrame, offers: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of net profit for each playing year.

    The quantile sketch operates on doubles, so each estimate is mapped back to an exact decimal
    amount from the same year.
    """
    profits = checkpoint(
        _get_non_null_profits(matches.where(season_year().isNotNull()), offers).select(
            season_year().alias("season_year"),
            "net_profit",
            col("net_profit").cast("double").alias("estimate"),
        )
    )
    quantiles = percentile_approx(
        "estimate", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    yearly_quantiles = profits.groupBy("season_year").agg(
        count("*").alias("n_values"),
        map_from_arrays(lit(list(percentiles)), quantiles).alias("estimates"),
    )
    matching_percentiles = map_keys(
        map_filter("estimates", lambda _, value: value == col("estimate"))
    )
    return (
        lookup(profits, yearly_quantiles, ["season_year"])
        .withColumn("pct", explode(matching_percentiles))
        .groupBy("season_year", "pct", "n_values")
        .agg(F.min("net_profit").alias("net_profit"))
    )


def returns_at_season_prices(matches: DataFrame, lake: DataFrame) -> DataFrame:
    """Compute each ranked team's return at the prices in effect at the start of its season.

    This is an as-of join at midnight UTC on the season's first match date. Quotes and seasons are
    unioned into one timeline per team and the amounts are forward-filled, which avoids joining
    each season to the team's entire price history.
    """
    season_starts = matches.groupBy("season").agg(
        F.min("match_date").alias("season_start")
    )
    team_seasons = lookup(
        season_rank(matches).drop("total_points"), season_starts, ["season"]
    )
    timeline = team_seasons.withColumn(
        "moment", to_utc_midnight(col("season_start"))
    ).unionByName(
        price_quotes(lake).withColumnRenamed("loaded_at", "moment"),
        allowMissingColumns=True,
    )
    # Nulls first: undated seasons precede all quotes, and quotes precede seasons on equal timestamps.
    order = [asc_nulls_first("moment"), asc_nulls_first("season")]
    forward_filled = sort_within_groups(timeline, ["team"], order).scan(
        **{amount: running_last(col(amount)) for amount in AMOUNTS}
    )
    return add_profit_columns(
        forward_filled.rows.where(col("season_rank").isNotNull())
    ).select(
        "season",
        "team",
        "season_rank",
        "total_score",
        "season_start",
        *AMOUNTS,
        "net_profit",
    )
