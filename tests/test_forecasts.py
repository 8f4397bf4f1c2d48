"""Check that the models beat simple baselines on the holdout year without data leakage."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, nullif, pmod, when

from tests.builders import create_df
from tests.support import assert_tables_equal, get_data_dir, get_reference_rows
from touchline.plans.forecasts import latest_year, market, queries
from touchline.schemas import SCORES
from touchline.sources.tables import read_typed_tables

SCALES = ["sf0.01", "sf0.1"]


def split_by_latest_year(name, data_dir, predicate=lambda row: True):
    """Split a reference query's rows into training (earlier years) and test (latest year) sets."""
    year_by_season = {
        row["season"]: row["year"]
        for row in get_reference_rows("season_years", data_dir)
    }
    rows = [
        r
        for r in get_reference_rows(name, data_dir)
        if year_by_season[r["season"]] is not None and predicate(r)
    ]
    holdout_year = max((year_by_season[row["season"]] for row in rows), default=0)
    train_rows = [row for row in rows if year_by_season[row["season"]] < holdout_year]
    return train_rows, [
        row for row in rows if year_by_season[row["season"]] == holdout_year
    ]


def between_two_teams(row):
    return len({row["home_team"], row["away_team"], None}) == 3


def test_outcome_probabilities_cover_holdout_year(spark, data_dir):
    _, test_rows = split_by_latest_year("match_outcome", data_dir, between_two_teams)
    rows = queries.match_outcome_model(spark, data_dir).collect()
    expected = [(row["id"], row["winner"]) for row in test_rows]
    assert sorted((row.id, row.actual) for row in rows) == sorted(expected)
    for row in rows:
        assert all(0 < p < 1 for p in row[1:4]) and math.isclose(sum(row[1:4]), 1)


@pytest.mark.parametrize("scale", SCALES)
def test_outcome_model_beats_class_prior_baseline(spark, scale):
    train_rows, _ = split_by_latest_year(
        "match_outcome", get_data_dir(scale), between_two_teams
    )
    class_counts = Counter(row["winner"] for row in train_rows if row["winner"])
    rows = queries.match_outcome_model(spark, get_data_dir(scale)).dropna().collect()
    log_loss = sum(-math.log(row[f"p_{row.actual.lower()}"]) for row in rows)
    baseline_log_loss = sum(
        -math.log(class_counts[row.actual] / class_counts.total()) for row in rows
    )
    assert log_loss / baseline_log_loss <= 0.995


def test_forecast_is_sensitive_to_old_matches_and_high_scores(spark):
    def get_forecast_rate(*history):
        test_rows = [
            (1, "2023", None, *teams, 0, 0, None, None) for teams in ("AB", "BA")
        ]
        train_rows = [
            (9, year, None, home_team, "C", 0, 0, goals, 0)
            for year, home_team, goals in history
        ]
        offers = create_df(spark, "team_offers", [(1, "A", None, None)])
        matches = create_df(spark, "league_matches", test_rows + train_rows)
        return latest_year.profit_forecast(matches, offers).first().forecast_rate

    assert (
        get_forecast_rate(("2016", "A", 9))
        > get_forecast_rate(("2016", "A", 8))
        > get_forecast_rate(("2016", "D", 8))
    )


def test_outcome_probabilities_are_uniform_without_training_data(spark, given_dir):
    matches, _ = read_typed_tables(spark, given_dir)
    rows = latest_year.match_outcomes(matches.where("season LIKE '2023%'")).collect()
    assert rows and np.allclose([row[1:4] for row in rows], 1 / 3, atol=1e-12)


def test_profit_forecast_covers_holdout_year_returns(spark, data_dir):
    _, test_rows = split_by_latest_year("investment_returns", data_dir)
    offers = {(row["season"], row["team"]): row for row in test_rows}
    fixture_counts = Counter(
        (row["season"], row["team"])
        for row in get_reference_rows("match_sides", data_dir)
    )
    rows = queries.profit_forecast(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(offers)
    for row in rows:
        profit, investment = (
            offers[row[:2]][column] for column in ("profit", "investment")
        )
        assert (
            row.n_fixtures == fixture_counts[row[:2]]
            and 0 <= row.forecast_rate < math.inf
        )
        if profit is None or investment is None:
            assert row.forecast_net_profit is None
        else:
            expected_net_profit = row.forecast_rate * row.n_fixtures * float(
                profit
            ) - float(investment)
            assert row.forecast_net_profit == pytest.approx(expected_net_profit)


@pytest.mark.parametrize("scale", SCALES)
def test_profit_forecast_beats_mean_baseline(spark, scale):
    train_rows, test_rows = split_by_latest_year(
        "match_sides", get_data_dir(scale), lambda r: r["scored"] is not None
    )
    mean_goals = np.mean([row["scored"] for row in train_rows])
    score_counts = Counter((row["season"], row["team"]) for row in test_rows)
    forecasts = queries.profit_forecast(spark, get_data_dir(scale)).collect()
    rows = [row for row in forecasts if score_counts[row[:2]] >= 10]
    squared_error = sum((row.forecast_rate - row.actual_rate) ** 2 for row in rows)
    assert (
        squared_error / sum((mean_goals - row.actual_rate) ** 2 for row in rows) <= 0.9
    )


def test_qualification_model_covers_holdout_year_standings(spark, data_dir):
    _, test_rows = split_by_latest_year("season_rank", data_dir)
    team_counts = Counter(row["season"] for row in test_rows)
    expected = [
        (r["season"], r["team"], team_counts[r["season"]], r["season_rank"] <= 7)
        for r in test_rows
    ]
    rows = queries.qualification_model(spark, data_dir).collect()
    assert sorted((*row[:3], row.qualified) for row in rows) == sorted(expected)
    assert all(
        row.p_qualify == 1 if row.n_teams <= 7 else 0 <= row.p_qualify <= 1
        for row in rows
    )


@pytest.mark.parametrize("scale", SCALES)
def test_qualification_model_beats_uniform_baseline(spark, scale):
    rows = queries.qualification_model(spark, get_data_dir(scale)).collect()
    squared_error = sum((row.p_qualify - row.qualified) ** 2 for row in rows)
    assert (
        squared_error
        / sum((min(1, 7 / row.n_teams) - row.qualified) ** 2 for row in rows)
        <= 0.8
    )


@pytest.mark.parametrize(
    ("forecast", "hidden"),
    [
        (lambda matches, _: latest_year.match_outcomes(matches).drop("actual"), "true"),
        (
            lambda matches, offers: latest_year.profit_forecast(matches, offers).drop(
                "actual_rate"
            ),
            "true",
        ),
        (
            lambda matches, _: latest_year.qualification_chances(matches).drop(
                "qualified"
            ),
            "match_date IS NULL OR match_date >= '2024-01-01'",
        ),
    ],
)
def test_holdout_scores_do_not_leak_into_forecasts(spark, given_dir, forecast, hidden):
    matches, offers = read_typed_tables(spark, given_dir)
    is_holdout = col("season").startswith("2023") & expr(hidden)
    perturbed_df = matches
    for score_col in SCORES:
        random_score = nullif(pmod(F.hash("id", lit(score_col)), lit(5)), lit(4))
        perturbed_df = perturbed_df.withColumn(
            score_col, when(is_holdout, random_score).otherwise(col(score_col))
        )
    assert_tables_equal(
        forecast(perturbed_df, offers).toArrow(), forecast(matches, offers).toArrow()
    )


def assert_least_squares(result_df, offers):
    joined_df = result_df.join(
        offers.groupBy("team").agg(max_by("profit", "id").alias("profit")), "team"
    )
    pdf = joined_df.toPandas().drop(columns="team").astype(float)
    design_matrix = np.column_stack(
        [np.ones(len(pdf)), np.log(pdf[["profit", "mean_goals"]])]
    )
    fitted = np.exp(
        design_matrix
        @ np.linalg.lstsq(design_matrix, np.log(pdf.investment), rcond=1e-10)[0]
    )
    assert np.allclose(pdf.fair_investment, fitted, rtol=1e-9)
    assert np.allclose(pdf.price_ratio, pdf.investment / fitted, rtol=1e-9)


def test_offer_price_model(spark, data_dir):
    goals_by_team = {}
    for row in get_reference_rows("investment_returns", data_dir):
        if (
            row["net_profit"] is not None
            and row["profit"] > 0
            and row["investment"] > 0
        ):
            goals_by_team.setdefault(row["team"], []).append(row["total_score"])
    result_df = queries.offer_price_model(spark, data_dir)
    expected = {
        team: np.mean(totals)
        for team, totals in goals_by_team.items()
        if sum(totals) > 0
    }
    assert dict(result_df.select("team", "mean_goals").collect()) == pytest.approx(
        expected
    )
    assert_least_squares(result_df, read_typed_tables(spark, data_dir)[1])


def test_price_model_handles_constant_profit_feature(spark, given_dir):
    matches, offers = read_typed_tables(spark, given_dir)
    offers = offers.withColumn("profit", lit(1234).cast("decimal(18,2)"))
    assert_least_squares(market.fair_prices(matches, offers), offers)


def test_style_clusters_cover_teams_with_at_least_ten_results(spark, data_dir):
    features_by_team = {}
    for row in get_reference_rows("match_sides", data_dir):
        if row["points"] is not None:
            features = [row["scored"], row["conceded"], row["points"] == 1]
            features_by_team.setdefault(row["team"], []).append(features)
    rows = queries.team_style_clusters(spark, data_dir).collect()
    assert sorted(row.team for row in rows) == sorted(
        t for t in features_by_team if len(features_by_team[t]) >= 10
    )
    for row in rows:
        assert np.allclose(
            row[1:4], np.mean(features_by_team[row.team], axis=0)
        ) and row.cluster in range(5)


@pytest.mark.parametrize("scale", SCALES)
def test_style_clusters_are_compact_and_converged(spark, scale):
    pdf = queries.team_style_clusters(spark, get_data_dir(scale)).toPandas()
    features = pdf[list(market.STYLE_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.cluster).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert len(centroids) == 5
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.cluster].sum() / scaled_features.size <= 0.55
    )


@pytest.mark.parametrize(("goals", "n_clusters"), [(1, 1), (2, 2)])
def test_fewer_distinct_styles_than_clusters(spark, goals, n_clusters):
    rows = [
        (n, "2020", None, f"A{n // 10}", f"B{n // 10}", 0, 0, goals, 1)
        for n in range(40)
    ]
    clustered_df = market.style_clusters(create_df(spark, "league_matches", rows))
    assert (
        clustered_df.count() == 8
        and clustered_df.drop("team").distinct().count() == n_clusters
    )
