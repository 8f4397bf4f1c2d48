"""Test club entity resolution and misreported score detection on labelled synthetic data."""

from __future__ import annotations

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pytest

from tests import builders, by_hand
from tests.builders import START, create_df
from tests.support import get_reference_rows
from touchline.plans.quality import queries
from touchline.plans.quality.identity import resolve_identities
from touchline.plans.quality.suspicion import suspicious_results


def test_resolves_truncated_ascii_folded_misspelled_and_ambiguous_names(spark):
    sheet_teams = [
        ("2022 North", "St. Orvadal (1)", "Peña Brisamar (1)"),
        ("2022 South", "Orvadal (1)", "Øster Lundvik (1)"),
        ("2022 Open", "St. Orvadal (2)", "Orvadal (2)"),
        ("2022 Open", "St. Orvadal (3)", "PEÑA BRISAMAR"),
    ]
    match_teams = [
        ("2022 North", "Orvadal", "Pena Brisamar"),
        ("2015 South 2", "Orvadal", "ster Lundvik"),
        ("2022 Open", "Orvadal", "Kestrel Town"),
    ]
    offer_teams = [
        "ST. ORVADAL\t",
        "Pena Brissamar",
        "Alt-Kestrel Town",
        "Unheard Of FC",
    ]
    offer_teams += ["Alt-Orvadal", None]
    sheet_rows = [
        (1, START, "w", season, "", "", a, "", "", b, "")
        for season, a, b in sheet_teams
    ]
    identities_df = resolve_identities(
        create_df(spark, "sheet_rows", sheet_rows),
        create_df(
            spark,
            "league_matches",
            [(1, s, None, a, b, 0, 0, 0, 0) for s, a, b in match_teams],
        ),
        create_df(
            spark,
            "team_offers",
            [(n, name, None, None) for n, name in enumerate(offer_teams)],
        ),
    )
    actual = {
        (row.name, row.season): (row.club_name, row.method, row.ambiguous)
        for row in identities_df.where("source != 'sheets'").collect()
    }
    assert actual == {
        ("Orvadal", "2022 North"): ("St. Orvadal", "same_season", False),
        ("Orvadal", "2015 South 2"): ("Orvadal", "same_region", False),
        ("Orvadal", "2022 Open"): ("St. Orvadal", "same_season", True),
        ("Pena Brisamar", "2022 North"): ("Peña Brisamar", "same_season", False),
        ("ster Lundvik", "2015 South 2"): ("Øster Lundvik", "same_region", False),
        ("Kestrel Town", "2022 Open"): ("Kestrel Town", "own_name", False),
        ("ST. ORVADAL\t", None): ("St. Orvadal", "same_spelling", False),
        ("Pena Brissamar", None): ("Peña Brisamar", "typo", False),
        ("Alt-Kestrel Town", None): ("Kestrel Town", "cut_name", False),
        ("Alt-Orvadal", None): ("Alt-Orvadal", "own_name", False),
        ("Unheard Of FC", None): ("Unheard Of FC", "own_name", False),
    }


def test_resolves_corrupted_names_across_many_clubs(spark):
    rng = random.Random(11)

    def generate_club_name() -> str:
        town = "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiouéö") for _ in range(5)
        )
        return rng.choice(["{} FC", "St. {}", "Unión {}", "{} F.C.", "Øst {}"]).format(
            town
        )

    def add_typo(name: str) -> str:
        pos = rng.choice([n for n in range(len(name) - 1) if name[n : n + 2].isalpha()])
        a, b = name[pos : pos + 2]
        return name[:pos] + rng.choice([a + a + b, b + a, b, "x" + b]) + name[pos + 2 :]

    sheet_rows, matches, ground_truth = [], [], {}
    for region in itertools.product("ABCDE", repeat=2):
        season, clubs = f"2022 {''.join(region)}", [
            generate_club_name() for _ in range(8)
        ]
        for pair in itertools.permutations(clubs, 2):
            raw_names = [
                add_typo(club) if rng.random() < 0.02 else club for club in pair
            ]
            cells = {
                f"Team {n}": by_hand.fold(f"{name} (1)")
                for n, name in enumerate(raw_names, 1)
            }
            (_, _, *parsed_names), _ = by_hand.parse_match({"season": season, **cells})
            home, away = (f"{name} (1)" for name in raw_names)
            sheet_rows.append((1, START, "w", season, "", "", home, "", "", away, ""))
            matches.append((1, season, None, *parsed_names, 0, 0, 0, 0))
            for source, names in (("sheets", raw_names), ("matches", parsed_names)):
                ground_truth.update(
                    {(source, name, season): club for name, club in zip(names, pair)}
                )
        for club in (*clubs, generate_club_name(), generate_club_name()):
            ground_truth[
                "offers", rng.choice([club, club.upper(), add_typo(club)]), None
            ] = club
    offers = [
        (n, name, None, None)
        for n, (_, name, season) in enumerate(ground_truth)
        if not season
    ]

    rows = resolve_identities(
        create_df(spark, "sheet_rows", sheet_rows),
        create_df(spark, "league_matches", matches),
        create_df(spark, "team_offers", offers),
    ).collect()
    assert len({(row.club_id, ground_truth[row[:3]]) for row in rows}) == len(
        {r.club_id for r in rows}
    )
    assert len({row.club_id for row in rows}) <= 1.02 * len(set(ground_truth.values()))
    assert {"misprint", "typo", "near_name", "same_season"} <= {
        row.method for row in rows
    }


def test_similar_offer_names_merge_only_on_likely_typos(spark):
    matches = [(1, "2022", None, "Kestrel Town", "Brisamar 1921", 0, 0, 0, 0)]
    expected_clubs = {
        "Kestrel Town": "Kestrel Town",
        "Kestrel Down": "Kestrel Down",
        "Brisamar 1912": "Brisamar 1912",
        "Lundvik IF": "Lundvik IF",
        "Lunddvik IF": "Lundvik IF",
    }
    identities_df = resolve_identities(
        create_df(spark, "sheet_rows", []),
        create_df(spark, "league_matches", matches),
        create_df(
            spark,
            "team_offers",
            [(n, name, None, None) for n, name in enumerate(expected_clubs)],
        ),
    )
    assert (
        dict(
            identities_df.where("source = 'offers'")
            .select("name", "club_name")
            .collect()
        )
        == expected_clubs
    )


@pytest.mark.parametrize("repeats", [1, 3])
def test_misspellings_merge_at_any_volume_with_lower_confidence_for_short_names(
    spark, repeats
):
    teams = [("Orvadal United", "Lyn")] * 30 + [("Orvadall United", "Lynn")]
    matches = [(1, "2022", None, *pair, 0, 0, 0, 0) for pair in teams * repeats]
    identities_df = resolve_identities(
        create_df(spark, "sheet_rows", []),
        create_df(spark, "league_matches", matches),
        create_df(spark, "team_offers", []),
    )
    assert {
        row.name: (row.club_name, round(row.confidence, 2))
        for row in identities_df.collect()
    } == {
        "Orvadal United": ("Orvadal United", 1.0),
        "Orvadall United": ("Orvadal United", 0.92),
        "Lyn": ("Lyn", 1.0),
        "Lynn": ("Lyn", 0.5),
    }


def test_every_name_resolves_to_exactly_one_identity(spark, data_dir):
    rows = queries.team_identity_resolution(spark, data_dir).collect()
    match_keys = {
        ("matches", r["team"], r["season"])
        for r in get_reference_rows("season_roster", data_dir)
    }
    offer_keys = {
        ("offers", r["team"], None)
        for r in get_reference_rows("current_offers", data_dir)
    }
    sheet_spellings = {
        row["spelling"] for row in get_reference_rows("team_name_audit", data_dir)
    }
    assert len({row[:3] for row in rows}) == len(rows)
    assert {
        row[:3] for row in rows if row.source != "sheets"
    } == match_keys | offer_keys
    assert {row.name for row in rows if row.source == "sheets"} == sheet_spellings
    assert all(None not in row[3:] for row in rows)


def test_every_match_result_has_a_misreport_probability(spark, data_dir):
    rows = queries.suspicious_results(spark, data_dir).collect()
    expected_ids = [
        row["id"]
        for row in get_reference_rows("match_outcome", data_dir)
        if row["winner"]
    ]
    assert sorted(row.id for row in rows) == sorted(expected_ids)
    assert all(0 < row.p_misreported <= 1 for row in rows)
    assert all(row.p_misreported > 0.99 for row in rows if row.final_score_home >= 22)


@pytest.mark.parametrize(
    ("slip", "misreport", "least_auc"),
    [
        ("sides_swapped", lambda h, a: (a, h), 0.8),
        ("goal_too_many", lambda h, a: (h, a + 1), 0.6),
    ],
)
def test_detects_error_patterns_learned_from_lake_corrections(
    spark, slip, misreport, least_auc
):
    rng = np.random.default_rng(3)
    strength = np.exp(np.linspace(-0.8, 0.8, 30))
    matches = []
    documents = []
    misreported_ids = set()
    for n, (home_idx, away_idx) in enumerate(itertools.permutations(range(30), 2)):
        ratio = strength[home_idx] / strength[away_idx]
        true_score = int(rng.poisson(1.5 * ratio)), int(rng.poisson(1.1 / ratio))
        reported_score = misreport(*true_score) if n % 10 == 0 else true_score
        matches.append(
            (
                n,
                "2020",
                date(2020, 9, 5),
                f"T{home_idx}",
                f"T{away_idx}",
                0,
                0,
                *reported_score,
            )
        )
        misreported_ids |= {n} if reported_score != true_score else set()
        for batch_idx, (home, away) in enumerate(
            [misreport(*true_score) if n % 10 == 5 else true_score, true_score]
        ):
            date_cell = builders.format_date_cell(date(2019, 9, 7))
            score_cell = f"{home}-{away}"
            cells = [date_cell, f"T{home_idx} ()", score_cell, None, f"T{away_idx} ()"]
            document = builders.build_match_document("2019", cells)
            loaded_at = START + timedelta(batch_idx)
            documents.append(
                (2 * n + batch_idx, f"b{batch_idx}", document, loaded_at, "LEAGUE")
            )
    input_dfs = create_df(spark, "league_matches", matches), create_df(
        spark, "lake_docs", documents
    )
    scored_pdf = suspicious_results(*input_dfs).toPandas()
    is_misreported = scored_pdf.id.isin(misreported_ids).to_numpy()
    probs = scored_pdf.p_misreported.to_numpy()
    assert (probs[is_misreported, None] > probs[~is_misreported]).mean() >= least_auc
    assert scored_pdf.likely_error[is_misreported].mode()[0] == slip
