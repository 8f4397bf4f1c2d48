"""Compare the iterative ratings with direct, dense reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.builders import create_df
from tests.support import to_multiset, collect_row_counts
from touchline.plans.ratings import elo, networks, queries, season_models
from touchline.schemas import FINAL_SCORES, MATCH_KEY
from touchline.sources.tables import read_table


def get_decided_matches(matches):
    """Return season, date, teams and final scores of completed matches between distinct teams."""
    rows = matches.select(*MATCH_KEY, *FINAL_SCORES).collect()
    return [tuple(row) for row in rows if None not in row[2:] and row[2] != row[3]]


def group_rows_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return sorted(groups.items())


def build_team_index(rows):
    return {
        team: n for n, team in enumerate({team for row in rows for team in row[2:4]})
    }


def assert_close(result, expected, n_keys):
    actual = {tuple(row[:n_keys]): list(row[n_keys:]) for row in result.collect()}
    assert actual.keys() == expected.keys() and result.count() == len(expected)
    for key, values in expected.items():
        assert actual[key] == pytest.approx(values, rel=1e-7, abs=1e-7), key


def elo_by_hand(matches):
    played = Counter()
    rating = defaultdict(lambda: 1500.0)
    peak = defaultdict(lambda: 1500.0)
    dated_rows = [row for row in get_decided_matches(matches) if row[1]]
    for _, month_rows in group_rows_by(dated_rows, lambda row: row[1].replace(day=1)):
        prior_rating = rating.copy()
        for _, _, home, away, home_goals, away_goals in month_rows:
            for team, opponent, margin in (
                (home, away, home_goals - away_goals),
                (away, home, away_goals - home_goals),
            ):
                expected = 1 / (
                    1 + 10 ** ((prior_rating[opponent] - prior_rating[team]) / 400)
                )
                rating[team] += 20 * ((np.sign(margin) + 1) / 2 - expected)
                played[team] += 1
        peak.update({team: max(peak[team], value) for team, value in rating.items()})
    return {(team,): [n, rating[team], peak[team]] for team, n in played.items()}


def colley_by_hand(matches):
    expected = {}
    for season, rows in group_rows_by(get_decided_matches(matches), lambda row: row[0]):
        teams = build_team_index(rows)
        pair_counts = np.zeros((len(teams), len(teams)))
        rhs = np.full(len(teams), 2.0)
        for _, _, home, away, home_goals, away_goals in rows:
            for team, opponent, margin in (
                (home, away, home_goals - away_goals),
                (away, home, away_goals - home_goals),
            ):
                pair_counts[teams[team], teams[opponent]] += 1
                rhs[teams[team]] += np.sign(margin) / 2
        played = pair_counts.sum(axis=1)
        rating = np.linalg.solve(np.diag(2 + played) - pair_counts, rhs)
        for team, n in teams.items():
            expected[season, team] = [
                played[n],
                rating[n],
                pair_counts[n] @ rating / played[n],
            ]
    return expected


def goal_rates_by_hand(matches):
    expected = {}
    valid_rows = [row for row in get_decided_matches(matches) if min(row[4:]) >= 0]
    for season, rows in group_rows_by(valid_rows, lambda row: row[0]):
        teams = build_team_index(rows)
        design = np.zeros((2 * len(rows), 2 + 2 * len(teams)))
        goals = []
        for n, (_, _, home, away, *score) in enumerate(rows):
            design[2 * n, [0, 1, 2 + 2 * teams[home], 3 + 2 * teams[away]]] = 1
            design[2 * n + 1, [0, 2 + 2 * teams[away], 3 + 2 * teams[home]]] = 1
            goals += score
        coefs = np.zeros(design.shape[1])
        step = np.ones(1)
        while np.abs(step).max() > 1e-9:
            means = np.exp(design @ coefs)
            hessian = design.T * means @ design + np.eye(len(coefs))
            step = np.linalg.solve(hessian, design.T @ (goals - means) - coefs)
            coefs += step / max(1, 2 * np.abs(step).max())
        for team, n in teams.items():
            factors = np.exp(coefs[[2 + 2 * n, 3 + 2 * n, 0, 1]])
            expected[season, team] = [design[:, 2 + 2 * n].sum(), *factors]
    return expected


def page_rank_by_hand(matches):
    rows = get_decided_matches(matches)
    teams = build_team_index(rows)
    wins = np.zeros((len(teams), len(teams)))
    for _, _, home, away, home_goals, away_goals in rows:
        wins[teams[home], teams[away]] += home_goals > away_goals
        wins[teams[away], teams[home]] += home_goals < away_goals
    edge_weights = np.where(wins.sum(axis=0) > 0, wins, 1.0)
    system = np.eye(len(teams)) - 0.85 * edge_weights / edge_weights.sum(axis=0)
    score = np.linalg.solve(system, np.full(len(teams), 0.15))
    return {
        (team,): [wins[n].sum(), wins[:, n].sum(), score[n]]
        for team, n in teams.items()
    }


@pytest.mark.parametrize(
    ("query", "by_hand", "n_keys"),
    [
        (queries.elo_ratings, elo_by_hand, 1),
        (queries.win_graph_rank, page_rank_by_hand, 1),
        (queries.schedule_adjusted_ratings, colley_by_hand, 2),
        (queries.goal_rate_model, goal_rates_by_hand, 2),
    ],
)
def test_ratings_match_reference(spark, data_dir, query, by_hand, n_keys):
    expected = by_hand(read_table(spark, data_dir, "league_matches"))
    assert_close(query(spark, data_dir), expected, n_keys)


@pytest.mark.parametrize(
    ("rate", "by_hand", "n_keys"),
    [
        (elo.elo_ratings, elo_by_hand, 1),
        (networks.win_graph_rank, page_rank_by_hand, 1),
        (season_models.schedule_adjusted_ratings, colley_by_hand, 2),
        (season_models.goal_rate_model, goal_rates_by_hand, 2),
    ],
)
def test_groups_exceeding_max_task_rows_match_reference(
    spark, awkward_dir, rate, by_hand, n_keys
):
    isolated_match = create_df(
        spark,
        "league_matches",
        [(-99, "Isles", date(2020, 1, 1), "X", "Y", 0, 0, 2, 1)],
    )
    matches = read_table(spark, awkward_dir, "league_matches").union(isolated_match)
    assert_close(rate(matches, max_task_rows=40), by_hand(matches), n_keys)


@pytest.mark.parametrize(
    ("rate", "by_hand", "n_keys", "years"),
    [
        (elo.elo_ratings, elo_by_hand, 1, "202[23]"),
        (networks.win_graph_rank, page_rank_by_hand, 1, ""),
        (season_models.schedule_adjusted_ratings, colley_by_hand, 2, ""),
        (season_models.goal_rate_model, goal_rates_by_hand, 2, ""),
    ],
)
def test_largest_sample_groups_match_reference_when_split_across_tasks(
    spark, given_dir, rate, by_hand, n_keys, years
):
    matches = read_table(spark, given_dir, "league_matches").where(
        col("season").rlike(years)
    )
    assert_close(rate(matches, max_task_rows=300), by_hand(matches), n_keys)


@pytest.mark.parametrize(
    ("rate", "by_hand"),
    [
        (season_models.schedule_adjusted_ratings, colley_by_hand),
        (season_models.goal_rate_model, goal_rates_by_hand),
    ],
)
def test_large_seasons_of_disconnected_leagues_converge_in_few_iterations(
    spark, monkeypatch, rate, by_hand
):
    # Synthetic four-team leagues, plus one outlier score.
    rows = [
        (
            1,
            season,
            None,
            f"T{n}.{home}",
            f"T{n}.{away}",
            0,
            0,
            (n + home) % 5,
            n * away % 3,
        )
        for season, n_leagues in (("2020", 12), ("2021", 7))
        for n in range(n_leagues)
        for home in range(4)
        for away in range(4)
    ]
    outlier_row = (1, "2021", None, "T0.0", "T0.1", 0, 0, 500, 0)
    matches = create_df(spark, "league_matches", [*rows, outlier_row])
    monkeypatch.setattr("touchline.operators.ridge._PART_ROWS", 24)
    monkeypatch.setattr("touchline.operators.ridge.MAX_NEWTON_STEPS", 10)
    monkeypatch.delattr("touchline.operators.ridge._solve")
    assert_close(rate(matches, max_task_rows=30), by_hand(matches), 2)


def test_goal_rates_converge_with_outlier_score(spark, awkward_dir):
    score_with_outliers = when(col("id") < 0, 100_000).otherwise(
        col("final_score_home")
    )
    matches = read_table(spark, awkward_dir, "league_matches").withColumn(
        "final_score_home", score_with_outliers
    )
    assert_close(season_models.goal_rate_model(matches), goal_rates_by_hand(matches), 2)


@pytest.mark.parametrize(
    ("rate", "by_hand"),
    [
        (season_models.schedule_adjusted_ratings, colley_by_hand),
        (season_models.goal_rate_model, goal_rates_by_hand),
    ],
)
def test_season_with_many_teams_matches_reference(spark, rate, by_hand):
    rng = np.random.default_rng(2)
    games = zip(rng.integers(250, size=(2000, 2)), rng.poisson(1.4, (2000, 2)).tolist())
    rows = [
        (1, "Open", None, f"T{a}", f"T{b}", 0, 0, *score) for (a, b), score in games
    ]
    matches = create_df(spark, "league_matches", rows)
    assert_close(rate(matches), by_hand(matches), 2)


@pytest.mark.parametrize("max_task_rows", [40, 1000])
def test_win_graph_rank_on_long_chain_with_cycle(spark, max_task_rows):
    wins = [(n + 1, n) for n in range(150)] + [(113, 150)]
    rows = [
        (1, "2020", None, f"T{home}", f"T{away}", 0, 0, 1, 0) for home, away in wins
    ]
    matches = create_df(spark, "league_matches", rows)
    assert_close(
        networks.win_graph_rank(matches, max_task_rows), page_rank_by_hand(matches), 1
    )


def test_team_networks_match_connected_components(spark, data_dir):
    rows = get_decided_matches(read_table(spark, data_dir, "league_matches"))
    components = {team: frozenset([team]) for team in build_team_index(rows)}
    for home, away in {row[2:4] for row in rows}:
        merged = components[home] | components[away]
        components.update(dict.fromkeys(merged, merged))
    n_matches = Counter(components[row[2]] for row in rows)
    expected = [
        (team, min(teams), len(teams), n_matches[teams])
        for team, teams in components.items()
    ]
    assert collect_row_counts(queries.team_networks(spark, data_dir)) == to_multiset(
        expected
    )
