"""Test reports against hand-computed results, including ties and nulls. All clubs are fictional."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests import builders
from tests.support import to_multiset
from touchline.plans.lake import queries as lake
from touchline.plans.league import queries as league
from touchline.plans.sponsorship import queries as sponsorship

DAY = date(2020, 9, 5)
LOAD_TIMESTAMPS = [builders.START + timedelta(days=n) for n in range(6)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        tables_with_ids = {
            name: [(n, *row) for n, row in enumerate(rows)]
            for name, rows in tables.items()
        }
        result = query(
            spark, builders.write_tables(tmp_path, **tables_with_ids)
        ).toArrow()
        return to_multiset(tuple(row.values()) for row in result.to_pylist())

    return run_query


def match(season, host, guest, home_goals, away_goals, day=DAY):
    return season, day, host, guest, None, None, home_goals, away_goals


def build_home_and_away_matches(season, host, guest, home_goals, away_goals):
    """Build a match and a 0-0 return match, so that both teams appear in the standings."""
    return [
        match(season, host, guest, home_goals, away_goals),
        match(season, guest, host, 0, 0),
    ]


def result(load_index, score, host="A", season="S", half=None):
    cells = [
        builders.format_date_cell(DAY),
        host and f"{host} (1)",
        score,
        half,
        "B (1)",
    ]
    return (
        f"b{load_index}",
        builders.build_match_document(season, cells),
        LOAD_TIMESTAMPS[load_index],
        "LEAGUE",
    )


def build_offer_row(batch_id, load_index, team, investment, profit):
    return (
        batch_id,
        builders.offer_document([team, investment, profit]),
        LOAD_TIMESTAMPS[load_index],
        "INVEST",
    )


# A and B cost 20 and earn 10 per goal. N has null prices, and its null profit sorts first.
HISTORY_TABLES = {
    "league_matches": [
        *build_home_and_away_matches("2015", "A", "B", 5, 1),
        *build_home_and_away_matches("2016", "B", "A", 3, 3),
        *build_home_and_away_matches("2017", "A", "B", 1, 4),
        *build_home_and_away_matches("2019", "B", "A", 3, 0),
        *build_home_and_away_matches("2020", "A", "N", 9, 1),
        *build_home_and_away_matches("2020 Cup", "A", "B", 1, 0),
        *build_home_and_away_matches("2021", "A", "B", 4, 0),
        *build_home_and_away_matches("2021 Cup", "A", "B", 2, 1),
        *build_home_and_away_matches("Friendly", "B", "A", 7, 0),
    ],
    "team_offers": [
        ("A", 99, 1),
        ("A", 10, 20),
        ("B", 10, 20),
        ("N", None, None),
        (None, 9, 0),
    ],
}
EXPECTED_SPONSORSHIP_ROWS = {
    sponsorship.team_summary: [
        ("A", 5, 5, 30, 10),
        ("B", 3, 3, 50, Decimal("26.67")),
        ("N", 1, 0, None, None),
    ],
    sponsorship.recent_form: [
        ("A", 4, 4, 20, 5),
        ("B", 2, 2, 20, 15),
        ("N", 1, 0, None, None),
    ],
    sponsorship.top_streaks: [
        ("A", 2015, 2016, 2, 2, 20),
        ("A", 2020, 2021, 2, 3, Decimal("3.33")),
        ("B", 2017, 2017, 1, 1, 20),
        ("B", 2019, 2019, 1, 1, 10),
        ("N", 2020, 2020, 1, 1, None),
    ],
    sponsorship.sponsor_recommendation: [
        ("A", 1, 2, Decimal("3.33"), 4, 20),
        ("B", 2, 0, None, 2, 20),
        ("N", 3, 0, None, 1, None),
    ],
    sponsorship.cheapest_qualifier: [
        ("A", "2015", 1, 20, 50, 30),
        ("A", "2016", 1, 20, 30, 10),
        ("B", "2017", 1, 20, 40, 20),
        ("B", "2019", 1, 20, 30, 10),
        ("A", "2020", 1, 20, 90, 70),
        ("A", "2020 Cup", 1, 20, 10, -10),
        ("A", "2021", 1, 20, 40, 20),
        ("A", "2021 Cup", 1, 20, 20, 0),
        ("B", "Friendly", 1, 20, 70, 50),
    ],
}
DIRTY_MATCHES = [
    *[match("S", "A", "B", 2, 1)] * 2,
    match("S", "B", "A", 1, 1, day=None),
    match("S", "A", None, 0, 3),
    match("S", "A", "Bye", 4, None),
    match("S", "C", "C", None, None),
]


@pytest.mark.parametrize("query", EXPECTED_SPONSORSHIP_ROWS)
def test_sponsorship_history(run, query):
    assert run(query, **HISTORY_TABLES) == to_multiset(EXPECTED_SPONSORSHIP_ROWS[query])


def test_roster(run):
    assert run(league.season_roster, league_matches=DIRTY_MATCHES) == to_multiset(
        [
            ("S", "A", 4, 1, True, True),
            ("S", "B", 1, 2, True, True),
            ("S", "Bye", 0, 1, False, False),
            ("S", "C", 1, 1, True, True),
        ]
    )


def test_home_and_away_records(run):
    assert run(league.home_away_records, league_matches=DIRTY_MATCHES) == to_multiset(
        [
            ("S", "A", "HOME", 8, 5, 6, 2, 0, 1, 4),
            ("S", "A", "AWAY", 1, 1, 1, 0, 1, 0, 0),
            ("S", "B", "HOME", 1, 1, 1, 0, 1, 0, 0),
            ("S", "B", "AWAY", 2, 4, 0, 0, 0, 2, 2),
            ("S", "Bye", "AWAY", None, 4, 0, 0, 0, 0, 1),
            ("S", "C", "HOME", None, None, 0, 0, 0, 0, 1),
            ("S", "C", "AWAY", None, None, 0, 0, 0, 0, 1),
        ]
    )


def test_tiebreaks_move_team_into_top_seven(run):
    placeholder_matches = [match("S", team, team, None, None) for team in "ABCDEFGH"]
    margins = zip("ABCDEFG", [1, 2, 2, 2, 2, 2, 5])
    wins = [match("S", team, None, goals, 0) for team, goals in margins]
    assert run(
        league.rank_with_tiebreaks,
        league_matches=[*placeholder_matches, *wins, match("S", "H", "A", 1, 0)],
    ) == to_multiset(
        [
            ("S", "H", 3, 8, 3, 1, 1, True),
            ("S", "G", 3, 7, 0, 5, 2, False),
            *(
                ("S", team, 3, n, 0, 2, n + 1, False)
                for n, team in enumerate("BCDEF", 2)
            ),
            ("S", "A", 3, 1, 0, 0, 8, True),
        ]
    )


def test_portfolio_beats_greedy_selection_and_breaks_ties_by_rank(run):
    # Each team scores one goal. A is the most profitable, but leaves too little budget for another.
    prices = {
        "A": (200_000, 90),
        "B": (125_000, 50),
        "C": (125_000, 50),
        "D": (125_000, 50),
    }
    offers = [(team, cost + profit, cost) for team, (cost, profit) in prices.items()]
    matches = [
        row
        for pair in ("AB", "CD", "EF")
        for row in build_home_and_away_matches("S", *pair, 1, 1)
    ]
    assert run(
        sponsorship.budget_portfolio,
        league_matches=matches + build_home_and_away_matches("T", "E", "F", 1, 1),
        team_offers=[*offers, ("E", 0, 0), ("F", None, 0)],
    ) == to_multiset(
        [
            ("S", "B", 2, 125_000, 50, 250_000, 100),
            ("S", "C", 3, 125_000, 50, 250_000, 100),
        ]
    )


def test_key_violations(run):
    documents = [
        result(0, "1-0"),
        result(0, "P-P"),
        *[result(0, "1-0", host=None)] * 2,
        result(1, "1-0"),
        *[result(1, "1-0", season=None)] * 2,
        *(
            build_offer_row("b0", 0, team, "1", "1")
            for team in ("A ", "A", "a", None, None)
        ),
    ]
    assert run(lake.key_violations, lake_docs=documents) == to_multiset(
        [
            (0, "LEAGUE", "b0", "repeated_key", "S", DAY, "A", "B", None, 2),
            (5, "LEAGUE", "b1", "missing_season", None, None, None, None, None, 2),
            (7, "INVEST", "b0", "repeated_key", None, None, None, None, "A", 2),
        ]
    )


def test_score_revisions(run):
    documents = [
        result(0, "1-0"),
        result(1, "1-0", half="1-0"),
        result(2, "2-0"),
        *(result(3, "9-9"), result(3, "P-P", host="C")),
        result(4, None),
        result(5, "0-0"),
    ]
    assert run(lake.score_revisions, lake_docs=documents) == to_multiset(
        [
            (2, "S", DAY, "A", "B", 1, LOAD_TIMESTAMPS[2], 1, 0, 2, 0, False),
            (6, "S", DAY, "A", "B", 2, LOAD_TIMESTAMPS[5], 2, 0, 0, 0, True),
        ]
    )


def test_price_history(run):
    documents = [
        build_offer_row("a", 0, "A", "$5", None),
        build_offer_row("b", 1, "A ", "5.00", None),
        *(
            build_offer_row("c", 2, "A", "9", "1"),
            build_offer_row("d", 2, "A", "5", None),
        ),
        *(
            build_offer_row("e", 3, "A", "7", "7"),
            build_offer_row("e", 3, "B", "on request", "1"),
        ),
        *(
            build_offer_row("f", 4, "B", None, None),
            build_offer_row("f", 4, None, "1", "1"),
        ),
    ]
    assert run(lake.offer_price_history, lake_docs=documents) == to_multiset(
        [
            ("A", 1, None, 5, LOAD_TIMESTAMPS[0], LOAD_TIMESTAMPS[2]),
            ("A", 2, 1, 5, LOAD_TIMESTAMPS[2], None),
            ("B", 1, None, None, LOAD_TIMESTAMPS[4], None),
        ]
    )
