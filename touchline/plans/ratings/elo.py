"""Elo ratings over the full match history, updated at the end of each calendar month.

Months must be processed sequentially, but connected components of the match graph are independent.
A small component is processed in a single task; large ones share a distributed loop over months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, lit, when, year

from touchline.functions.football import winner
from touchline.operators.components import with_component
from touchline.operators.groups import MAX_TASK_ROWS, solve_groups_by_size
from touchline.operators.joins import fits_broadcast, lookup
from touchline.operators.lineage import LoopState, new_workspace_path, checkpoint
from touchline.plans.ratings.in_task import (
    INITIAL_RATING,
    elo_of_network,
    home_rating_delta,
)
from touchline.plans.ratings.networks import filter_rateable_matches

_RATINGS_SCHEMA = "team string, n_matches bigint, rating double, peak_rating double"


def elo_ratings(matches: DataFrame, max_task_rows: int = MAX_TASK_ROWS) -> DataFrame:
    """Compute each team's match count, final Elo ``rating`` and ``peak_rating``."""
    month = (year("match_date") * 12 + F.month("match_date")).alias("month")
    home_result = (
        when(winner() == "HOME", 1.0).when(winner() == "DRAW", 0.5).otherwise(0.0)
    )
    meetings = checkpoint(
        filter_rateable_matches(matches)
        .where(col("match_date").isNotNull())
        .groupBy(month, "home_team", "away_team")
        .agg(count("*").alias("n"), F.sum(home_result).alias("result"))
    )
    return solve_groups_by_size(
        with_component(meetings, "home_team", "away_team"),
        "component",
        _RATINGS_SCHEMA,
        elo_of_network,
        _compute_monthly_ratings,
        max_task_rows,
    )


def _compute_monthly_ratings(meetings: DataFrame) -> DataFrame:
    spark = meetings.sparkSession
    meetings = meetings.drop("component")
    # Partition by month so that each iteration reads only its own partition.
    staging_path = new_workspace_path(spark, "meetings")
    meetings.hint("rebalance", "month").write.partitionBy("month").parquet(staging_path)
    staged = spark.read.schema(meetings.schema).parquet(staging_path)

    teams = staged.select(
        explode(array("home_team", "away_team")).alias("team")
    ).distinct()
    defaults = {"n_matches": 0, "rating": INITIAL_RATING, "peak_rating": INITIAL_RATING}
    loop = LoopState(spark, "elo", checkpoints=6)
    ratings = loop.advance(
        teams.withColumns({name: lit(defaults[name]) for name in defaults})
    )
    can_broadcast = fits_broadcast(ratings.select("team", "rating"))
    for (month,) in sorted(staged.select("month").distinct().collect()):
        month_meetings = staged.where(col("month") == month)
        ratings = loop.advance(
            _apply_monthly_update(ratings, month_meetings, broadcast=can_broadcast)
        )
    return ratings


def _apply_monthly_update(
    ratings: DataFrame, meetings: DataFrame, *, broadcast: bool
) -> DataFrame:
    for side in ("home", "away"):
        side_ratings = ratings.selectExpr(
            f"team AS {side}_team", f"rating AS {side}_rating"
        )
        meetings = lookup(
            meetings, side_ratings, [f"{side}_team"], "left", broadcast=broadcast
        )
    home_delta = home_rating_delta(
        *map(col, ("n", "result", "home_rating", "away_rating"))
    )
    deltas = meetings.withColumn("gain", home_delta).selectExpr(
        "stack(2, home_team, n, gain, away_team, n, -gain)", "NULL"
    )
    return (
        ratings.union(deltas)
        .groupBy("team")
        .agg(
            F.sum("n_matches").alias("n_matches"),
            F.sum("rating").alias("rating"),
            greatest(F.max("peak_rating"), F.sum("rating")).alias("peak_rating"),
        )
    )
