"""What a sponsorship earns, and each season's pick.

A sponsor pays the team's ``investment`` every season and earns its ``profit`` for every goal.
The picks need only the top of each season, so they never rank a whole one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, max_by

from touchline.functions.amounts import TOTAL_DECIMAL_TYPE
from touchline.functions.football import QUALIFYING_PLACES
from touchline.operators.joins import lookup
from touchline.operators.ordered import Order, first_row_per_group, with_row_number
from touchline.plans.league.ranking import season_rank, top_ranked_teams
from touchline.plans.league.standings import season_totals
from touchline.schemas import AMOUNTS

RETURNS_TABLE = "investment_returns"
PICK_COLUMNS = (
    "team",
    "season",
    "season_rank",
    "investment",
    "total_profit",
    "net_profit",
)


def profit_sort_order() -> Order:
    """Highest net profit first, with an unknown one ahead of all; the name settles a tie."""
    return [desc_nulls_first("net_profit"), "team"]


def current_offers(offers: DataFrame) -> DataFrame:
    """One offer per named team: of several, the one with the highest id (``offer_id``)."""
    return (
        offers.where(col("team").isNotNull())
        .groupBy("team")
        .agg(
            F.max("id").alias("offer_id"), *(max_by(a, "id").alias(a) for a in AMOUNTS)
        )
    )


def add_profit_columns(rows: DataFrame, goals: str = "total_score") -> DataFrame:
    """Add the exact ``total_profit`` and ``net_profit`` that these goals bring."""
    total = (col(goals) * col("profit")).cast(TOTAL_DECIMAL_TYPE)
    net = (total - col("investment")).cast(TOTAL_DECIMAL_TYPE)
    return rows.withColumns({"total_profit": total, "net_profit": net})


def calculate_returns(totals: DataFrame, offers: DataFrame) -> DataFrame:
    """The season totals of teams that have an offer, with what sponsoring them earned."""
    return add_profit_columns(
        lookup(totals, current_offers(offers).drop("offer_id"), ["team"])
    )


def investment_returns(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Every offered team's return in every season, numbered by profit in ``rn``.

    League places are given out before the offers are joined, so teams without one keep theirs.
    """
    returns = calculate_returns(season_rank(matches).drop("total_points"), offers)
    return with_row_number(returns, ["season"], profit_sort_order(), "rn").select(
        "rn",
        "team",
        "season",
        "season_rank",
        "total_score",
        "investment",
        "profit",
        "total_profit",
        "net_profit",
    )


def cache_returns(returns: DataFrame) -> DataFrame:
    """Keep the returns as the cached session table ``investment_returns``, replacing the last."""
    returns.sparkSession.catalog.dropTempView(RETURNS_TABLE)
    returns.persist().createOrReplaceTempView(RETURNS_TABLE)
    return returns


def get_top_ranked_returns(
    matches: DataFrame, offers: DataFrame, max_rank: int = QUALIFYING_PLACES
) -> DataFrame:
    """The returns of the teams placed ``max_rank`` or better."""
    return calculate_returns(top_ranked_teams(season_totals(matches), max_rank), offers)


def best_investment(
    matches: DataFrame, offers: DataFrame, max_rank: int = QUALIFYING_PLACES
) -> DataFrame:
    """Each season's most profitable team, provided it was placed ``max_rank`` or better.

    If it finished lower, the season has no pick: nobody moves up in its stead.
    """
    totals = season_totals(matches)
    leaders = first_row_per_group(
        calculate_returns(totals, offers), ["season"], profit_sort_order()
    )
    # With both totals in use on both sides, the two share one scan and shuffle of the matches.
    key = ["season", "team", "total_points"]
    picks = top_ranked_teams(totals, max_rank).join(leaders.select(*key, *AMOUNTS), key)
    return add_profit_columns(picks).select(*PICK_COLUMNS)


def best_investment_report(
    matches: DataFrame, offers: DataFrame, max_rank: int = QUALIFYING_PLACES
) -> DataFrame:
    """Each season's most profitable team if it qualified, sorted by season."""
    return best_investment(matches, offers, max_rank).orderBy("season", "season_rank")


def best_qualifier(
    matches: DataFrame, offers: DataFrame, max_rank: int = QUALIFYING_PLACES
) -> DataFrame:
    """Each season's most profitable team among those that qualified."""
    candidates = get_top_ranked_returns(matches, offers, max_rank)
    return first_row_per_group(candidates, ["season"], profit_sort_order()).select(
        *PICK_COLUMNS
    )


def cheapest_qualifier(
    matches: DataFrame, offers: DataFrame, max_rank: int = QUALIFYING_PLACES
) -> DataFrame:
    """Each season's cheapest team among those that qualified."""
    order = [asc_nulls_last("investment"), *profit_sort_order()]
    return first_row_per_group(
        get_top_ranked_returns(matches, offers, max_rank), ["season"], order
    ).select(*PICK_COLUMNS)
