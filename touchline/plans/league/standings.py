"""League standings, computed with one scan of the matches and one partially aggregated shuffle.

Each match is exploded into a home row and an away row, then aggregated by season and team. The
steps are SQL expressions so that the DataFrame functions and the SQL view share one definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from touchline.functions.football import DRAW_POINTS, WIN_POINTS, season_year

_TEAM_MATCHES_SQL = """inline(array(
    named_struct('side', 'HOME', 'team', home_team, 'opponent', away_team,
                 'scored', final_score_home, 'conceded', final_score_away),
    named_struct('side', 'AWAY', 'team', away_team, 'opponent', home_team,
                 'scored', final_score_away, 'conceded', final_score_home)))"""

# Each row's contribution to its team's counters. Home and away goals are summed separately
# because a team's total must be null if all its home scores or all its away scores are null.
COUNTER_EXPRESSIONS = {
    "home_rows": "IF(side = 'HOME', 1, 0)",
    "away_rows": "IF(side = 'AWAY', 1, 0)",
    "dated": "IF(match_date IS NOT NULL, 1, 0)",
    "won": "IF(scored > conceded, 1, 0)",
    "drawn": "IF(scored = conceded, 1, 0)",
    "lost": "IF(scored < conceded, 1, 0)",
    "home_scored": "IF(side = 'HOME', scored, NULL)",
    "away_scored": "IF(side = 'AWAY', scored, NULL)",
    "home_conceded": "IF(side = 'HOME', conceded, NULL)",
    "away_conceded": "IF(side = 'AWAY', conceded, NULL)",
}

_IN_STANDINGS_SQL = "home_rows > 0 AND away_rows > 0"
_POINTS_SQL = f"{WIN_POINTS} * won + {DRAW_POINTS} * drawn"
_STANDINGS_COLUMNS = (
    "season",
    "team",
    f"CAST({_POINTS_SQL} AS INT) AS total_points",
    "CAST(dated AS INT) AS games_played",
    "CAST(home_conceded + away_conceded AS INT) AS goals_against",
    "CAST(drawn AS INT) AS draws",
    "CAST(won AS INT) AS wins",
    "CAST(lost AS INT) AS losses",
    "CAST(home_scored + away_scored AS INT) AS goals_favor",
    # Use decimal division because doubles would round 23 wins in 160 games down to 14.37.
    "CAST(try_divide(CAST(100 * won AS DECIMAL(20,0)), dated) AS DECIMAL(18,2)) AS win_ratio",
)


def explode_by_team(matches: DataFrame) -> DataFrame:
    """Return one row per match and non-null team, adding side, team, opponent, scored, conceded."""
    return matches.selectExpr("*", _TEAM_MATCHES_SQL).where("team IS NOT NULL")


def get_latest_years(matches: DataFrame, count: int) -> list[int]:
    """Return up to ``count`` of the most recent season years, in descending order."""
    years = (
        matches.select("season").distinct().select(season_year().alias("year")).dropna()
    )
    return [row.year for row in years.distinct().orderBy(desc("year")).take(count)]


def aggregate_counters(
    matches: DataFrame, weight: str = "1", *, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate additive counters per season and team; a ``weight`` of -1 retracts a match.

    If ``matches`` combines several match tables, ``per`` lists the columns that distinguish them.
    """
    sums = (
        F.expr(f"sum({weight} * {expr}) AS {name}")
        for name, expr in COUNTER_EXPRESSIONS.items()
    )
    return explode_by_team(matches).groupBy(*per, "season", "team").agg(*sums)


def standings_from_counters(counters: DataFrame) -> DataFrame:
    """Convert counters to standings rows for teams with both home and away matches."""
    return counters.where(_IN_STANDINGS_SQL).selectExpr(*_STANDINGS_COLUMNS)


def season_standings(matches: DataFrame) -> DataFrame:
    """Return the league table for every season.

    Points are derived from scores, but ``games_played`` counts non-null dates: a scheduled match
    counts as played and an undated result does not, so ``win_ratio`` can exceed 100.
    """
    return standings_from_counters(aggregate_counters(matches))


def build_standings_sql(match_table: str) -> str:
    """Build the Spark SQL equivalent of ``season_standings`` for a named table or view."""
    sums = ", ".join(
        f"sum({expr}) AS {name}" for name, expr in COUNTER_EXPRESSIONS.items()
    )
    return f"""
        SELECT {", ".join(_STANDINGS_COLUMNS)}
        FROM (
            SELECT season, team, {sums}
            FROM (SELECT season, match_date, {_TEAM_MATCHES_SQL} FROM {match_table})
            WHERE team IS NOT NULL
            GROUP BY season, team
        )
        WHERE {_IN_STANDINGS_SQL}"""


def season_totals(matches: DataFrame, *, per: Sequence[str] = ()) -> DataFrame:
    """Return ``total_points`` and goals scored (``total_score``) for each team in the standings."""
    return (
        aggregate_counters(matches, per=per)
        .where(_IN_STANDINGS_SQL)
        .selectExpr(
            *per,
            "season",
            "team",
            f"{_POINTS_SQL} AS total_points",
            "home_scored + away_scored AS total_score",
        )
    )


def season_roster(matches: DataFrame) -> DataFrame:
    """List each season's teams, flagging those with a home match and those in the standings."""
    return aggregate_counters(matches).selectExpr(
        "season",
        "team",
        "home_rows",
        "away_rows",
        "home_rows > 0 AS on_roster",
        f"{_IN_STANDINGS_SQL} AS in_standings",
    )


def side_records(matches: DataFrame) -> DataFrame:
    """Return each team's home and away records per season."""
    records = (
        explode_by_team(matches)
        .groupBy("season", "team", "side")
        .agg(
            F.sum("scored").alias("goals_favor"),
            F.sum("conceded").alias("goals_against"),
            *(
                F.expr(f"sum({COUNTER_EXPRESSIONS[name]}) AS {name}")
                for name in ("won", "drawn", "lost", "dated")
            ),
        )
    )
    return records.selectExpr(
        "season",
        "team",
        "side",
        "goals_favor",
        "goals_against",
        f"{_POINTS_SQL} AS points",
        "won AS wins",
        "drawn AS draws",
        "lost AS losses",
        "dated AS games_played",
    )
