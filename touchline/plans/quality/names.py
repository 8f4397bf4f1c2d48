"""Audits of team name mismatches. The exact name is the only join key for matches and offers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    length,
    struct,
    substring_index,
    trim,
    when,
    zeroifnull,
)

from touchline.functions.cells import null_if_token, team_name
from touchline.functions.folding import normalize_unicode, fold_ascii, to_name_key
from touchline.operators.joins import lookup
from touchline.operators.lineage import checkpoint
from touchline.operators.merge import has_null
from touchline.operators.similar_names import find_similar_texts
from touchline.plans.league.ranking import season_rank
from touchline.plans.league.standings import explode_by_team
from touchline.plans.sponsorship.returns import current_offers, add_profit_columns
from touchline.schemas import AMOUNTS


def offer_coverage(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Return every team name in matches or offers with its profit report coverage status."""
    teams = (
        explode_by_team(matches)
        .groupBy("team")
        .agg(
            count_distinct("season").alias("n_seasons"),
            F.max("match_date").alias("last_match_date"),
        )
    )
    status = (
        when(col("offer_id").isNull(), "no_offer")
        .when(col("n_seasons").isNull(), "no_matches")
        .when(has_null(AMOUNTS), "unpriced")
        .otherwise("covered")
    )
    return teams.join(current_offers(offers), "team", "full").select(
        "team",
        status.alias("status"),
        "offer_id",
        zeroifnull("n_seasons").alias("n_seasons"),
        "last_match_date",
    )


def offer_name_suggestions(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Suggest the closest team for each unmatched offer, within two edits of its normalized name."""
    name_key = to_name_key(col("team"))
    teams = checkpoint(
        explode_by_team(matches).select("team").distinct().withColumn("known", name_key)
    )
    offer_names = offers.select("id", "team").dropna()
    unmatched = checkpoint(
        lookup(offer_names, teams, ["team"], "left_anti").withColumn("sought", name_key)
    )

    teams_by_key = teams.groupBy("known").agg(
        F.min("team").alias("name"), count("*").alias("n_teams")
    )
    fuzzy_matches = find_similar_texts(
        unmatched.select("sought"), teams.select("known")
    )
    suggestions = (
        lookup(fuzzy_matches, teams_by_key, ["known"])
        .groupBy("sought")
        .agg(
            F.min(struct("distance", "name")).alias("nearest"),
            F.sum("n_teams").alias("n"),
        )
    )
    return lookup(unmatched, suggestions, ["sought"], "left").select(
        col("id").alias("offer_id"),
        col("team").alias("offer_team"),
        col("nearest.name").alias("suggested_team"),
        "nearest.distance",
        zeroifnull("n").alias("n_candidates"),
    )


def missed_returns(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute the returns missing from the profit reports because an offer misspells its team.

    An offer is included if it fuzzy-matches exactly one team and that team has no existing offer.
    """
    unambiguous = offer_name_suggestions(matches, offers).where("n_candidates = 1")
    corrected_offers = unambiguous.selectExpr(
        "offer_id AS id", "suggested_team AS team"
    ).join(offers.drop("team"), "id")
    missed_offers = current_offers(corrected_offers).join(
        current_offers(offers), "team", "left_anti"
    )
    return add_profit_columns(
        lookup(season_rank(matches), missed_offers, ["team"])
    ).select("season", "team", "offer_id", "season_rank", "total_score", "net_profit")


def count_spellings(sheet_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count team cells by ``spelling`` and cleaned ``team`` name.

    Cells are aggregated first, so each distinct value is normalized only once.
    """
    cell = col("cell")
    cell_counts = (
        sheet_rows.select(*by, explode(array("team_1", "team_2")).alias("cell"))
        .where(null_if_token(cell).isNotNull())
        .groupBy(*by, "cell")
        .count()
    )
    normalized = cell_counts.withColumns(
        {
            "spelling": trim(substring_index(normalize_unicode(cell), "(", 1)),
            "team": team_name(fold_ascii(cell)),
        }
    )
    return normalized.groupBy(*by, "spelling", "team").agg(
        F.sum("count").alias("n_cells")
    )


def team_name_audit(sheet_rows: DataFrame) -> DataFrame:
    """Classify each spelling as unchanged, ASCII-folded, truncated, merged or lost by cleaning."""
    spellings = checkpoint(count_spellings(sheet_rows))
    spellings_per_team = spellings.groupBy("team").agg(count("*").alias("n_spellings"))
    effect = (
        when(col("team").isNull(), "lost")
        .when(col("n_spellings") > 1, "merged")
        .when(col("team") == col("spelling"), "same")
        .when(length("team") < length("spelling"), "cut")
        .otherwise("folded")
    )
    return lookup(spellings, spellings_per_team, ["team"], "left").withColumn(
        "effect", effect
    )
