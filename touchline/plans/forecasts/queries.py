"""Entry points that run the forecast models on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.forecasts import latest_year, market
from touchline.sources.tables import read_table, read_typed_tables


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for the latest year's matches, training on earlier years.

    No scores from the latest year are used. ``actual`` is included for evaluation only.
    """
    return latest_year.match_outcomes(read_table(spark, data_dir, "league_matches"))


def profit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year's scoring rate and net profit for each team with an offer.

    Uses only the information available to a sponsor: earlier years and the fixture list.
    """
    return latest_year.profit_forecast(*read_typed_tables(spark, data_dir))


def qualification_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each team's probability, as of New Year, of finishing in the top seven.

    Uses the autumn's results and earlier years. ``qualified`` is the actual outcome.
    """
    return latest_year.qualification_chances(
        read_table(spark, data_dir, "league_matches")
    )


def offer_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer's price with the expected price for its payout and goals.

    A ``price_ratio`` below 1 indicates an underpriced offer.
    """
    return market.fair_prices(*read_typed_tables(spark, data_dir))


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams into five playing styles.

    Teams with at least ten results are clustered by goals for, goals against and draws, to find
    teams similar to one that was sponsored successfully.
    """
    return market.style_clusters(read_table(spark, data_dir, "league_matches"))
