"""Rolling form and unbeaten runs, computed from each team's results across seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    last,
    max_by,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from touchline.functions.football import has_final_score, compute_match_points
from touchline.operators.joins import lookup
from touchline.operators.ordered import sort_within_groups, running_sum, top_n_per_group
from touchline.plans.league.standings import explode_by_team


def _dated_team_matches(matches: DataFrame) -> DataFrame:
    """Return one row per side of each dated match.

    ``is_result`` is true if the match has a final score and the team is not its own opponent.
    """
    is_result = has_final_score() & ~col("team").eqNullSafe(col("opponent"))
    return explode_by_team(matches.where(col("match_date").isNotNull())).select(
        "id",
        "side",
        "team",
        "match_date",
        "scored",
        "conceded",
        is_result.alias("is_result"),
    )


def rolling_form(matches: DataFrame, length: int = 5) -> DataFrame:
    """Compute both teams' form for each dated match from their last ``length`` prior-day results.

    Only a team's last ``length`` rows per day can affect later form. Dropping the rest bounds each
    window partition by the number of dates, however many matches the team has. The daily form is
    then joined back to all matches.
    """
    team_matches = _dated_team_matches(matches)
    latest_first = [desc("is_result"), desc("id")]
    latest_per_day = top_n_per_group(
        team_matches, ["team", "match_date"], latest_first, length, "from_last"
    )

    form_window = (
        Window.partitionBy("team", "is_result")
        .orderBy("match_date", "id")
        .rowsBetween(1 - length, Window.currentRow)
    )
    form_after = struct(
        count("*").over(form_window).alias("n"),
        F.sum(compute_match_points()).over(form_window).alias("points"),
        F.sum("scored").over(form_window).alias("scored"),
        F.sum("conceded").over(form_window).alias("conceded"),
        col("match_date").alias("day"),
    )
    with_form = latest_per_day.repartition("team").withColumn(
        "after", when(col("is_result"), form_after)
    )
    prior_days_window = (
        Window.partitionBy("team")
        .orderBy(unix_date("match_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    daily_form = with_form.where(col("from_last") == 1).select(
        "team",
        "match_date",
        last("after", ignorenulls=True).over(prior_days_window).alias("form"),
    )
    return lookup(team_matches, daily_form, ["team", "match_date"], "left").select(
        "id",
        "side",
        "team",
        zeroifnull("form.n").cast("int").alias("n_previous"),
        zeroifnull("form.points").cast("int").alias("form_points"),
        zeroifnull("form.scored").alias("form_goals_favor"),
        zeroifnull("form.conceded").alias("form_goals_against"),
        datediff("match_date", "form.day").alias("rest_days"),
    )


def unbeaten_runs(matches: DataFrame) -> DataFrame:
    """Return each team's longest unbeaten run, choosing the earliest on ties.

    Uses gaps and islands: the running count of defeats serves as the run ID.
    """
    is_loss = col("scored") < col("conceded")
    results = _dated_team_matches(matches).where("is_result").drop("side", "is_result")
    with_run_id = sort_within_groups(results, ["team"], ["match_date", "id"]).scan(
        run=running_sum(is_loss.cast("int"))
    )
    unbeaten_date = when(~is_loss, col("match_date"))
    runs = with_run_id.rows.groupBy("team", "run").agg(
        count_if(~is_loss).alias("n_matches"),
        count_if(col("scored") > col("conceded")).alias("n_wins"),
        F.min(unbeaten_date).alias("first_date"),
        F.max(unbeaten_date).alias("last_date"),
    )
    stat_cols = ("n_matches", "n_wins", "first_date", "last_date")
    longest_runs = runs.groupBy("team").agg(
        max_by(struct("run", *stat_cols), struct("n_matches", -col("run"))).alias(
            "best"
        ),
        F.max("run").alias("last_run"),
    )
    return longest_runs.where(col("best.n_matches") > 0).select(
        "team",
        *(f"best.{name}" for name in stat_cols),
        (col("best.run") == col("last_run")).alias("is_current"),
    )
