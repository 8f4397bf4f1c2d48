"""Entry points for the league reports, each run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.lineage import new_workspace_path
from touchline.plans.league import export, form, ranking, records, serving, standings
from touchline.sources.tables import read_table, table_path


def _read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "league_matches")


def _register_standings_views(spark: SparkSession, data_dir: str) -> None:
    serving.register_standings(
        spark, serving.parquet_table_name(table_path(data_dir, "league_matches"))
    )


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for all seasons and register the ``season_standings`` SQL view.

    A win is worth three points and a draw one. A team needs a home and an away match to appear, and
    ``games_played`` counts its dated matches, with or without a score.
    """
    _register_standings_views(spark, data_dir)
    return spark.table(serving.STANDINGS_VIEW)


def season_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested seasons' standings and register ``season_table(label)`` for SQL.

    Labels are matched exactly and never interpreted as SQL. An unknown label returns no rows.
    """
    _register_standings_views(spark, data_dir)
    requests = read_table(spark, data_dir, "season_requests")
    return serving.season_tables(_read_matches(spark, data_dir), requests)


def season_export(
    spark: SparkSession, data_dir: str, label: str = " 2023-24 "
) -> DataFrame:
    """Export one season's standings to CSV and read the export back.

    The label is trimmed first. If it is blank or cannot be used in a file name, ``InvalidLabel`` is
    raised before anything is written.
    """
    path = export.export_season(
        _read_matches(spark, data_dir), label, new_workspace_path(spark, "export")
    )
    return export.read_export(spark, path)


def export_requested_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each season with a valid request and return the status of every request.

    ``status`` is exported, empty, blank or refused. Duplicate requests produce a single export, and
    an invalid request does not affect the others.
    """
    requests = read_table(spark, data_dir, "season_requests")
    folder = new_workspace_path(spark, "exports")
    return export.process_export_requests(
        _read_matches(spark, data_dir), requests, folder
    )


def season_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each season's teams, flagging those without the home and away matches to be ranked."""
    return standings.season_roster(_read_matches(spark, data_dir))


def home_away_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away records per season.

    Unlike the standings, this includes teams with only home or only away matches.
    """
    return standings.side_records(_read_matches(spark, data_dir))


def home_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home record per season."""
    return home_away_records(spark, data_dir).where("side = 'HOME'").drop("side")


def away_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's away record per season."""
    return home_away_records(spark, data_dir).where("side = 'AWAY'").drop("side")


def season_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's league rank per season.

    Teams are ranked by points only, with ties broken by team name. ``total_score`` is the number of
    goals, on which sponsor payouts are based.
    """
    return ranking.season_rank(_read_matches(spark, data_dir))


def rank_with_tiebreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams using tiebreakers and flag the resulting changes to the top seven.

    Teams level on points are ordered by head-to-head points, then by goal difference.
    ``top7_changed`` flags teams whose qualification differs when ties are broken by name.
    """
    return ranking.rank_with_tiebreaks(_read_matches(spark, data_dir))


def standings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each season's standings at the end of every month of play.

    Only dated results count. An idle team's totals are carried forward, but its rank may drop.
    """
    return ranking.standings_by_month(_read_matches(spark, data_dir))


def all_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by total points across all seasons.

    Includes counts of titles, top-four finishes and top-seven finishes.
    """
    return ranking.all_time_table(_read_matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time head-to-head record for each pair of teams that have played each other.

    Each pair has one row, from the perspective of ``team_a``, whose name sorts first. Home and away
    matches are combined.
    """
    return records.head_to_head(_read_matches(spark, data_dir))


def half_time_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report comebacks and lost leads after half time.

    Returns one row per season and team. ``points_swing`` is the net points change in second halves.
    """
    return records.half_time_swings(_read_matches(spark, data_dir))


def home_advantage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outcome shares and scoring rates per season, per year and overall.

    ``level`` gives the aggregation level. Seasons whose label has no year form a separate group.
    """
    return records.home_advantage(_read_matches(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' form before each dated match.

    Form covers the last five results from earlier days, across seasons, so it can be used as a
    feature without target leakage.
    """
    return form.rolling_form(_read_matches(spark, data_dir))


def unbeaten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest unbeaten run.

    Runs can span seasons, and ``is_current`` is true if the run is ongoing.
    """
    return form.unbeaten_runs(_read_matches(spark, data_dir))
