"""Connected components and PageRank on the graph of match results across all competitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, explode, lit

from touchline.functions.football import has_distinct_teams, has_final_score
from touchline.operators.components import connected_components, with_component
from touchline.operators.fixed_point import iterate_to_fixed_point
from touchline.operators.groups import MAX_TASK_ROWS, solve_groups_by_size
from touchline.operators.joins import lookup
from touchline.operators.lineage import checkpoint
from touchline.plans.league.standings import explode_by_team
from touchline.plans.ratings.in_task import DAMPING, SCORE_TOLERANCE, scores_of_network


def filter_rateable_matches(matches: DataFrame) -> DataFrame:
    """Keep matches with a final score and two distinct teams, the input to all ratings."""
    return matches.where(has_final_score() & has_distinct_teams())


def team_networks(matches: DataFrame) -> DataFrame:
    """Assign each team to its connected component, labelled by the minimum team name."""
    edges = checkpoint(
        filter_rateable_matches(matches).groupBy("home_team", "away_team").count()
    )
    home_counts = edges.groupBy(col("home_team").alias("team")).agg(
        F.sum("count").alias("hosted")
    )
    components = connected_components(edges.drop("count")).toDF("team", "component")
    teams = checkpoint(components.join(home_counts, "team", "left"))
    networks = teams.groupBy("component").agg(
        F.min("team").alias("network"),
        count("*").alias("n_teams"),
        F.sum("hosted").alias("n_matches"),
    )
    return lookup(teams, networks, ["component"]).select(
        "team", "network", "n_teams", "n_matches"
    )


def win_graph_rank(matches: DataFrame, max_task_rows: int = MAX_TASK_ROWS) -> DataFrame:
    """Compute weighted PageRank over loser-to-winner edges, normalised to a mean of 1.

    Redistributing the score of dangling nodes (unbeaten teams) uniformly only rescales the
    solution, so the iteration omits it and normalises once at the end. This also makes the
    connected components independent.
    """
    scored = col("scored")
    conceded = col("conceded")
    wins = count_if(scored > conceded)
    losses = count_if(scored < conceded)
    head_to_head = checkpoint(
        explode_by_team(filter_rateable_matches(matches))
        .groupBy("team", "opponent")
        .agg(wins.alias("won"), losses.alias("lost"))
    )
    teams = checkpoint(
        head_to_head.groupBy("team").agg(
            F.sum("won").alias("n_wins"), F.sum("lost").alias("n_losses")
        )
    )
    defeats = checkpoint(
        lookup(head_to_head.where("lost > 0"), teams, ["team"], "left").select(
            col("team").alias("loser"),
            col("opponent").alias("winner"),
            (DAMPING * col("lost") / col("n_losses")).alias("share"),
        )
    )
    scores = solve_groups_by_size(
        with_component(defeats, "loser", "winner"),
        "component",
        "team string, score double",
        scores_of_network,
        _compute_pagerank,
        max_task_rows,
    )
    raw_scores = checkpoint(
        teams.join(scores, "team", "left").fillna({"score": 1 - DAMPING})
    )
    return raw_scores.withColumn(
        "score", col("score") / raw_scores.agg(avg("score")).scalar()
    )


def _compute_pagerank(defeats: DataFrame) -> DataFrame:
    edges = checkpoint(defeats.select(col("loser").alias("key"), "winner", "share"))
    teams = checkpoint(
        edges.select(explode(array("key", "winner")).alias("key")).distinct()
    )
    base_scores = teams.withColumn("value", lit(1 - DAMPING))

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = lookup(edges, scores, ["key"], "left").selectExpr(
            "winner", "share * value"
        )
        return (
            base_scores.union(contributions)
            .groupBy("key")
            .agg(F.sum("value").alias("value"))
        )

    initial_scores = teams.withColumn("value", lit(1.0))
    return iterate_to_fixed_point(initial_scores, update_scores, SCORE_TOLERANCE).toDF(
        "team", "score"
    )
