"""Entity resolution for clubs across sheets, stored matches and price lists.

1. Sheets have the most complete spellings, so their normalized keys are used as club IDs.
2. Stored names are cleaned spellings and are mapped back through the sheets. If two clubs were
   truncated to the same name, they are disambiguated by season and then by region.
3. A club one typo away from a far more frequent club in the same season is merged into it.
4. Offers are matched by rules in descending order of confidence.

Unmatched names become separate clubs. Every step joins names to clubs, never names to each
other, so that transitive matches between similar names cannot merge unrelated clubs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    upper,
    when,
)

from touchline.functions.cells import team_name
from touchline.functions.folding import fold_ascii, to_name_key
from touchline.operators.joins import lookup
from touchline.operators.lineage import checkpoint
from touchline.operators.similar_names import find_similar_texts
from touchline.plans.league.standings import explode_by_team
from touchline.plans.quality.names import count_spellings

# Short names are often similar by chance: at this key length, a typo match's confidence is halved.
AMBIGUOUS_NAME_LENGTH = 4
# Minimum ratio of a club's row count to that of a misspelling merged into it.
TYPO_FREQUENCY_RATIO = 10
# Sources in priority order, most trusted spellings first.
SOURCES = ("sheets", "matches", "offers")

_RESOLUTION_COLUMNS = ("club_id", "method", "confidence")
_TYPO_METHODS = ("misprint", "typo", "near_name", "twin_offer")
_RESOLVED_NAME_COLUMNS = (
    "source",
    "name",
    "season",
    "key",
    *_RESOLUTION_COLUMNS,
    "n_rows",
)


class ResolutionRule(NamedTuple):
    """Maps ``keys`` to the ``club_id`` with the highest total ``n_rows`` in ``evidence``."""

    method: str
    evidence: DataFrame
    keys: list[str]

    def verdicts(self) -> DataFrame:
        """Return each key's top club and its share of rows, in a struct named after the method."""
        club_counts = self.evidence.groupBy(*self.keys, "club_id").agg(
            F.sum("n_rows").alias("n")
        )
        top_club = F.min(struct(-col("n"), "club_id"))["club_id"]
        resolution = _resolution_struct(top_club, self.method, F.max("n") / F.sum("n"))
        return club_counts.groupBy(*self.keys).agg(resolution.alias(self.method))


def _resolution_struct(
    club_id: Column, method: str, confidence: Column | float = 1.0
) -> Column:
    fields = zip(_RESOLUTION_COLUMNS, (club_id, method, confidence))
    return struct(*(lit(value).alias(name) for name, value in fields))


def _apply_resolution_rules(names: DataFrame, *rules: ResolutionRule) -> DataFrame:
    """Resolve each name with the first matching rule, falling back to its current resolution."""
    for rule in rules:
        names = lookup(names, rule.verdicts(), rule.keys, "left")
    resolution = coalesce(
        *(rule.method for rule in rules), struct(*_RESOLUTION_COLUMNS)
    )
    return names.withColumns(
        {field: resolution[field] for field in _RESOLUTION_COLUMNS}
    ).select(*_RESOLVED_NAME_COLUMNS)


def _assign_default_clubs(
    names: DataFrame, source: str, method: str = "own_name"
) -> DataFrame:
    """Use each name's normalized key as its default club ID.

    Non-Latin names normalize to an empty key, so they fall back to the trimmed, lowercased name.
    """
    name = col("name")
    key = coalesce(nullif(to_name_key(name), lit("")), lower(trim(name)))
    keyed = names.withColumns({"source": lit(source), "key": key})
    return keyed.select("*", inline(array(_resolution_struct(col("key"), method))))


def _collapse_repeated_letters(key: str) -> Column:
    return regexp_replace(key, r"([a-z])\1+", "$1")


def _extract_digits(key: str) -> Column:
    return regexp_replace(key, "[^0-9]+", "")


# Key normalizers that are invariant to repeated letters and to transposed letters, respectively.
_TYPO_NORMALIZERS = (
    _collapse_repeated_letters,
    lambda key: concat(
        array_join(sort_array(split(key, "")), ""), _extract_digits(key)
    ),
)


def _find_typo_pairs(query_keys: DataFrame, reference_keys: DataFrame) -> DataFrame:
    """Pair each query key with the reference keys that are a single typo away.

    ``is_slip`` flags repeated and transposed letters, which rarely distinguish two real names.
    Differences in digits are never treated as typos.
    """

    def is_equal_under(normalize: Callable[[str], Column]) -> Column:
        return normalize("sought") == normalize("known")

    is_repetition, is_transposition = map(is_equal_under, _TYPO_NORMALIZERS)
    return (
        find_similar_texts(query_keys, reference_keys, _TYPO_NORMALIZERS)
        .where((col("distance") > 0) & is_equal_under(_extract_digits))
        .withColumn("is_slip", is_repetition | is_transposition)
    )


def _collect_match_team_names(sheet_rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the team names in sheets and stored matches per season, with their initial clubs."""
    # The region is the first word of the season label. Clubs change division but rarely region.
    region = regexp_extract("season", r"\p{L}+", 0)
    column_mapping = {"sheet": "season", "spelling": "name", "n_cells": "n_rows"}
    spellings = count_spellings(sheet_rows, by=["sheet"]).withColumnsRenamed(
        column_mapping
    )
    sheet_names = checkpoint(
        _assign_default_clubs(spellings, "sheets", "spelling").withColumn(
            "region", region
        )
    )
    stored_names = (
        explode_by_team(matches)
        .groupBy("season", "team")
        .agg(count("*").alias("n_rows"))
        .withColumns({"name": col("team"), "region": region})
    )
    resolved_names = _apply_resolution_rules(
        _assign_default_clubs(stored_names, "matches"),
        ResolutionRule("same_season", sheet_names, ["team", "season"]),
        ResolutionRule("same_region", sheet_names, ["team", "region"]),
        ResolutionRule("same_cleaned_name", sheet_names.where("team != ''"), ["team"]),
    )
    return resolved_names.union(
        sheet_names.groupBy(*_RESOLVED_NAME_COLUMNS[:-1]).agg(F.sum("n_rows"))
    )


def _merge_misspelled_clubs(
    names: DataFrame, club_counts: DataFrame, typo_pairs: DataFrame
) -> DataFrame:
    """Merge each club into a similarly named one in its season that is far more frequent overall.

    Unless the typo is a repeated or transposed letter, the club must also be rarer in that season:
    a genuinely new club is rare overall too, but plays as often as the season's other clubs.
    """
    season_counts = names.groupBy("club_id", "season").agg(F.sum("n_rows"))
    evidence = (
        typo_pairs.join(club_counts.toDF("sought", "n_sought"), "sought")
        .join(club_counts.withColumn("known", col("club_id")), "known")
        .where(TYPO_FREQUENCY_RATIO * col("n_sought") <= col("n_rows"))
        .join(season_counts.toDF("sought", "season", "sought_here"), "sought")
        .join(season_counts.toDF("known", "season", "known_here"), ["known", "season"])
        .where(col("is_slip") | (2 * col("sought_here") <= col("known_here")))
    )
    candidates = names.withColumn("sought", col("club_id"))
    return _apply_resolution_rules(
        candidates, ResolutionRule("misprint", evidence, ["sought", "season"])
    )


def _collect_offer_names(offers: DataFrame) -> DataFrame:
    name_counts = (
        offers.where(col("team").isNotNull())
        .groupBy(col("team").alias("name"))
        .agg(count("*").alias("n_rows"))
    )
    as_sheet_cell = concat(btrim(fold_ascii(col("name")), lit(" \t")), lit(" ()"))
    return _assign_default_clubs(name_counts, "offers").withColumns(
        {
            "season": lit(None).cast("string"),
            "cleaned": team_name(as_sheet_cell),
            "undoubled": _collapse_repeated_letters("key"),
        }
    )


def _resolve_offers(
    offers: DataFrame, team_names: DataFrame, typo_pairs: DataFrame
) -> DataFrame:
    stored_names = team_names.where("source = 'matches'")
    # Match on truncated names only if they are unresolved: when the sheets provide the full
    # spelling, a different spelling indicates a different club.
    unresolved_names = stored_names.where(
        "method = 'own_name' AND name != ''"
    ).withColumn("cleaned", stored_names.name)
    clubs = team_names.groupBy("key", "club_id").agg(F.sum("n_rows").alias("n_rows"))
    fuzzy_matches = typo_pairs.toDF("key", "known", "distance", "is_slip").join(
        clubs.withColumnRenamed("key", "known"), "known"
    )
    clubs_with_offers = clubs.join(offers, "key", "left_semi").select("club_id")
    near_duplicates = (
        offers.groupBy("undoubled")
        .agg(
            F.min(struct(length("key"), "key"))["key"].alias("club_id"),
            count_distinct("key").alias("n_rows"),
        )
        .where(col("n_rows") > 1)
    )
    return _apply_resolution_rules(
        offers,
        ResolutionRule("same_spelling", team_names.where("source = 'sheets'"), ["key"]),
        ResolutionRule("same_stored_name", stored_names, ["key"]),
        ResolutionRule("cut_name", unresolved_names, ["cleaned"]),
        ResolutionRule("typo", fuzzy_matches.where("is_slip"), ["key"]),
        # Any other edit may indicate a different club, so only match clubs without an offer.
        ResolutionRule(
            "near_name",
            fuzzy_matches.join(clubs_with_offers, "club_id", "left_anti"),
            ["key"],
        ),
        ResolutionRule("twin_offer", near_duplicates, ["undoubled"]),
    )


def _select_canonical_names(names: DataFrame) -> DataFrame:
    """Pick each club's most frequent spelling in its most trusted source, avoiding all caps."""
    spelling_counts = names.groupBy("club_id", "source", "key", "name").agg(
        F.sum("n_rows").alias("n")
    )
    sort_key = struct(
        col("key") != col("club_id"),
        array_position(lit(list(SOURCES)), col("source")),
        col("name") == upper("name"),
        -col("n"),
        "name",
    )
    return spelling_counts.groupBy("club_id").agg(
        F.min(sort_key)["name"].alias("club_name")
    )


def resolve_identities(
    sheet_rows: DataFrame, matches: DataFrame, offers: DataFrame
) -> DataFrame:
    """Resolve names to clubs, returning one row per source, name and season (null for offers).

    ``club_id`` identifies the club and ``club_name`` is its canonical spelling. ``method`` is the
    rule that matched, and ``confidence`` is the share of that rule's evidence supporting the club,
    discounted for typo matches on short names. ``ambiguous`` is true if the rule had several
    candidate clubs. Only row count ratios matter, so duplicating all rows gives the same mapping.
    """
    team_names = checkpoint(_collect_match_team_names(sheet_rows, matches))
    offer_names = checkpoint(_collect_offer_names(offers))
    club_counts = checkpoint(
        team_names.groupBy("club_id").agg(F.sum("n_rows").alias("n_rows"))
    )
    reference_keys = team_names.select("key").distinct()
    rare_clubs = club_counts.where(
        TYPO_FREQUENCY_RATIO * col("n_rows")
        <= club_counts.agg(F.max("n_rows")).first()[0]
    )
    query_keys = (
        offer_names.select("key")
        .join(reference_keys, "key", "left_anti")
        .union(rare_clubs.select("club_id"))
    )
    typo_pairs = checkpoint(_find_typo_pairs(query_keys, reference_keys))
    team_names = checkpoint(
        _merge_misspelled_clubs(team_names, club_counts, typo_pairs)
    )
    names = team_names.union(
        checkpoint(_resolve_offers(offer_names, team_names, typo_pairs))
    )
    length_weight = F.pow(length("key") / AMBIGUOUS_NAME_LENGTH, 2)
    confidence_factor = when(
        col("method").isin(*_TYPO_METHODS), length_weight / (length_weight + 1)
    ).otherwise(1.0)
    return lookup(names, _select_canonical_names(names), ["club_id"], "left").select(
        "source",
        "name",
        "season",
        "club_id",
        "club_name",
        "method",
        (col("confidence") * confidence_factor).alias("confidence"),
        (col("confidence") < 1).alias("ambiguous"),
        "n_rows",
    )
