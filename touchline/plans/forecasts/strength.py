"""Team strength features, computed from earlier years and shared by the forecast models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit

from touchline.functions.football import has_final_score, season_year, dampen_goals
from touchline.operators.joins import lookup, checkpoint_for_lookup
from touchline.operators.lineage import checkpoint
from touchline.plans.league.standings import explode_by_team

# A year's matches contribute to all later years, with a weight that decays by this factor per year.
YEARLY_DECAY = 0.6
# Smoothing prior: the number of average matches added to every team's record.
PRIOR_MATCHES = 8


def with_year(matches: DataFrame) -> DataFrame:
    """Add the season's ``year`` column and drop matches where it is null."""
    return matches.withColumn("year", season_year()).where(col("year").isNotNull())


@dataclass(frozen=True)
class TeamStrengths:
    """Goals scored (``attack``) and conceded (``concession``) per match, as of each year's start."""

    table: DataFrame
    mean_goals: float

    @classmethod
    def up_to(cls, matches: DataFrame, year: int) -> TeamStrengths:
        """Compute strengths for each year through ``year``, using only the years before it."""
        past_matches = with_year(matches).where(col("year") < year)
        yearly_totals = checkpoint(
            explode_by_team(past_matches.where(has_final_score()))
            .groupBy("team", "year")
            .agg(
                count("*").alias("n"),
                F.sum(dampen_goals("scored")).alias("scored"),
                F.sum(dampen_goals("conceded")).alias("conceded"),
            )
        )
        mean_goals = (
            yearly_totals.agg(F.round(F.sum("scored") / F.sum("n"), 9)).first()[0]
            or 0.0
        )
        years = past_matches.agg(collect_set("year")).first()[0]
        later_years = F.filter(lit([*years, year]), lambda y: y > col("year"))
        weight = F.pow(lit(YEARLY_DECAY), col("later") - col("year") - 1)

        def smoothed_rate(goals_col: str) -> Column:
            weighted_goals = F.sum(weight * col(goals_col)) + PRIOR_MATCHES * mean_goals
            # Round for determinism: the last digits of a floating-point sum depend on row order.
            return F.round(
                weighted_goals / (F.sum(weight * col("n")) + PRIOR_MATCHES), 6
            )

        table = (
            yearly_totals.withColumn("later", explode(later_years))
            .groupBy("team", col("later").alias("year"))
            .agg(
                smoothed_rate("scored").alias("attack"),
                smoothed_rate("conceded").alias("concession"),
            )
        )
        return cls(checkpoint_for_lookup(table), mean_goals)

    def attach(self, df: DataFrame, *team_cols: str) -> DataFrame:
        """Add ``<team>_attack`` and ``<team>_concession`` per team column, imputing the mean."""
        for team_col in team_cols:
            rate_cols = [f"{team_col}_attack", f"{team_col}_concession"]
            df = lookup(
                df,
                self.table.toDF(team_col, "year", *rate_cols),
                [team_col, "year"],
                "left",
            )
            df = df.fillna(self.mean_goals, rate_cols)
        return df

    @staticmethod
    def margin(team_col: str) -> Column:
        """Return the goal difference per match, from the columns added by ``attach``."""
        return col(f"{team_col}_attack") - col(f"{team_col}_concession")
