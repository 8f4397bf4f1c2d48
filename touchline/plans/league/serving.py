"""SQL access to standings: a view of all seasons and a table function for a single season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline import schemas
from touchline.operators.joins import lookup
from touchline.plans.league.standings import season_standings, build_standings_sql

STANDINGS_VIEW = "season_standings"
SEASON_FUNCTION = "season_table"


def register_standings(spark: SparkSession, match_table: str) -> None:
    """Register the ``season_standings`` temp view and the ``season_table(label)`` function.

    ``match_table`` is an SQL table name. It is resolved on every query, so both always
    reflect the table's current contents.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {STANDINGS_VIEW} AS {build_standings_sql(match_table)}"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {SEASON_FUNCTION}(label STRING) "
        f"RETURNS TABLE ({schemas.STANDINGS}) "
        f"RETURN SELECT * FROM {STANDINGS_VIEW} WHERE season = label"
    )


def parquet_table_name(path: str) -> str:
    """Return the quoted SQL table identifier for the Parquet files at ``path``."""
    return "parquet.`{}`".format(str(path).replace("`", "``"))


def season_table(matches: DataFrame, label: str) -> DataFrame:
    """Return the standings for the season exactly matching ``label``; empty if there is none."""
    return season_standings(matches.where(col("season") == label))


def season_tables(matches: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the standings for each ``season`` in ``labels``, filtering before aggregation."""
    requested_seasons = labels.select("season").distinct()
    return season_standings(lookup(matches, requested_seasons, ["season"], "left_semi"))
