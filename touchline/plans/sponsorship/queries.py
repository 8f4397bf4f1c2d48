"""Entry points that run the sponsorship reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.league.standings import get_latest_years
from touchline.plans.sponsorship import choices, returns, risk, track_record
from touchline.sources.tables import read_table, read_typed_tables


def investment_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's sponsorship returns and cache them as the ``investment_returns`` view.

    Net profit is goals times the profit per goal, minus one season's investment. Teams without an
    offer are excluded but still count towards league ranks; ``rn`` ranks the rest by profit.
    """
    return returns.cache_returns(
        returns.investment_returns(*read_typed_tables(spark, data_dir))
    )


def best_investment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's most profitable sponsorship, if that team finished in the top seven.

    Only the top seven qualify for international fixtures, where a sponsor earns more. The rank
    filter is applied after comparing profits, so a season has no row if its most profitable team
    finished lower.
    """
    return returns.best_investment_report(*read_typed_tables(spark, data_dir))


def best_qualifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's most profitable team among its top seven.

    Unlike ``best_investment``, this filters by rank first, so a season has a pick whenever one of
    its top seven has an offer.
    """
    return returns.best_qualifier(*read_typed_tables(spark, data_dir))


def cheapest_qualifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's cheapest sponsorship among its top seven.

    This minimises the money at risk on a qualifying team. Ties on price are broken by net profit.
    """
    return returns.cheapest_qualifier(*read_typed_tables(spark, data_dir))


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often each team was a season's best investment and its profit in those seasons."""
    return track_record.summarize_team_picks(
        returns.best_investment(*read_typed_tables(spark, data_dir))
    )


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``team_summary`` over the last five playing years.

    A season's year is the numeric prefix of its label. Years without a pick count towards the five.
    """
    matches, offers = read_typed_tables(spark, data_dir)
    years = get_latest_years(matches, track_record.RECENT_YEARS)
    return track_record.summarize_recent_picks(
        returns.best_investment(matches, offers), years
    )


def top_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of years in which a team was the best investment and finished in the top four.

    Returns one row per team and streak, with its mean net profit. A year without such a pick ends
    the streak.
    """
    return track_record.find_top_rank_streaks(
        returns.best_investment(*read_typed_tables(spark, data_dir))
    )


def sponsor_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams to sponsor next, best first.

    Consistency takes priority: teams are ranked by the length of a top-four streak ending in the
    latest year, then by its mean net profit, then by picks in the last five years. Position 1 is
    the recommended team.
    """
    return track_record.recommendation(*read_typed_tables(spark, data_dir))


def sponsorship_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether sponsoring each season's pick would have been profitable the following year.

    Picks are made with hindsight, but a sponsor has to commit in advance. ``outcome`` is gain,
    no_gain or unknown.
    """
    return track_record.backtest(*read_typed_tables(spark, data_dir))


def rank_cutoff_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the picks change when the top-seven cutoff is varied from 1 to 20.

    Returns one row per cutoff and strategy. The strategies compare profits either before or after
    filtering by rank.
    """
    return choices.cutoff_sensitivity(*read_typed_tables(spark, data_dir))


def pick_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit and points margins of each season's best investment.

    A small ``profit_lead`` or ``points_lead`` means that one corrected score could change the pick.
    """
    return choices.pick_margins(*read_typed_tables(spark, data_dir))


def offer_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's Pareto frontier of sponsorships by price and net profit.

    This is the shortlist for any budget: along the frontier, a higher price always earns more.
    """
    return choices.offer_frontier(*read_typed_tables(spark, data_dir))


def budget_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top-seven teams that maximise total net profit within each season's budget.

    Returns one row per selected team, with its portfolio's totals. The solution is exact.
    """
    return choices.budget_portfolio(*read_typed_tables(spark, data_dir))


def return_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the volatility and downside risk of each team's returns across seasons.

    ``max_drawdown`` is the largest peak-to-trough decline in cumulative net profit for a sponsor
    who invested every season.
    """
    return risk.risk_profile(*read_typed_tables(spark, data_dir))


def break_even_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the goals per season needed for each offer to break even.

    The team reached that target in ``n_reached`` of its ``n_seasons`` seasons.
    """
    return risk.break_even_targets(*read_typed_tables(spark, data_dir))


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of net profit in each playing year.

    Returns one row per year and percentile, for judging whether a return is typical or an outlier.
    """
    return risk.estimate_profit_quantiles(*read_typed_tables(spark, data_dir))


def returns_at_season_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns using the prices in effect at the start of each season.

    Current prices can overstate or understate a past season's return. Amounts are null where the
    lake had no price yet.
    """
    matches = read_table(spark, data_dir, "league_matches")
    return risk.returns_at_season_prices(
        matches, read_table(spark, data_dir, "lake_docs")
    )
