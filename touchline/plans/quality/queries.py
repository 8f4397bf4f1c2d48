"""Entry points that run the data quality audits on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.quality import identity, matches, names, suspicion
from touchline.sources.tables import read_for_parsing, read_table, read_typed_tables


def match_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored matches that are invalid or that distort the standings.

    One row per match and problem, such as a missing date or a half-time score above the final one.
    """
    return matches.match_problems(read_table(spark, data_dir, "league_matches"))


def stale_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale fixtures left by rescheduled matches.

    The old date still counts as a game played. Each row references the match that replaced it.
    """
    return matches.stale_fixtures(read_table(spark, data_dir, "league_matches"))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a team has multiple matches.

    Two results on one day suggest a wrong date, or two clubs that share a cleaned name.
    """
    return matches.double_bookings(read_table(spark, data_dir, "league_matches"))


def season_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each season to a complete home-and-away schedule.

    Standings of an incomplete season compare teams that have not played the same opponents.
    """
    return matches.season_completeness(read_table(spark, data_dir, "league_matches"))


def offer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which teams and offers are excluded from the profit reports, and why.

    One row per name, with a status of covered, unpriced, no_offer or no_matches.
    """
    return names.offer_coverage(*read_typed_tables(spark, data_dir))


def offer_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely team for each offer with an unmatched team name.

    Matching ignores accents, case and punctuation, and allows up to two typos. Rows with
    ``n_candidates`` greater than one need manual review.
    """
    return names.offer_name_suggestions(*read_typed_tables(spark, data_dir))


def missed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returns missing from the profit reports because an offer misspells its team.

    One row per season for each team that such an offer matches unambiguously, to quantify the
    impact of fixing the price list.
    """
    return names.missed_returns(*read_typed_tables(spark, data_dir))


def team_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which club spellings are truncated, lost or merged with another club's by cleaning.

    One row per spelling and cleaned name. A merged name combines the results of different clubs.
    """
    return names.team_name_audit(read_table(spark, data_dir, "sheet_rows"))


def team_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every name in the sheets, stored matches and offers to a club.

    One row per source, name and season, with the matching rule and its confidence. Joining on
    ``club_id`` recovers rows that an exact name join misses.
    """
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return identity.resolve_identities(sheet_rows, *read_typed_tables(spark, data_dir))


def suspicious_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each stored result is misreported.

    One row per match with a final score, with expected goals and the most likely error type, so
    that the most suspicious results can be reviewed first.
    """
    lake = read_for_parsing(spark, data_dir, "lake_docs")
    return suspicion.suspicious_results(
        read_table(spark, data_dir, "league_matches"), lake
    )
