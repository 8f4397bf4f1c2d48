"""Check that sketch-based approximations stay within their error bounds."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import pytest

from tests.builders import START, create_df
from tests.support import get_reference_rows, read_table_rows
from touchline.plans.lake import profile
from touchline.plans.lake import queries as lake
from touchline.plans.sponsorship import queries as sponsorship
from touchline.plans.sponsorship import risk
from touchline.schemas import MATCH_KEY


def test_lake_cardinality(spark, data_dir):
    keys_by_period = defaultdict(list)
    for row in get_reference_rows("typed_cells", data_dir):
        if row["origin"] == "lake" and row["complete"]:
            for period in (str(row["arrived"].year), "all"):
                keys_by_period[period].append(tuple(row[name] for name in MATCH_KEY))
    rows = lake.approx_lake_cardinality(spark, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(keys_by_period)
    for row in rows:
        teams = {team for key in keys_by_period[row.period] for team in key[2:]}
        assert row.n_documents == len(keys_by_period[row.period])
        assert row.approx_matches == pytest.approx(
            len(set(keys_by_period[row.period])), rel=0.05, abs=2
        )
        assert row.approx_teams == pytest.approx(len(teams), rel=0.05, abs=2)


def assert_frequent_values(result_df, documents):
    exact_counts = defaultdict(Counter)
    for document in map(json.loads, documents):
        for field in ("season", "Date", "Team 1", "Team 2", "HT", "FT"):
            if isinstance(document, dict) and isinstance(document.get(field), str):
                exact_counts[field][document[field]] += 1
    rows = result_df.collect()
    frequent_items = {(row.field, row.field_value) for row in rows}
    assert len(frequent_items) == len(rows)
    for field, value_counts in exact_counts.items():
        total = value_counts.total()
        assert {
            (field, value) for value, n in value_counts.items() if n >= 0.01 * total
        } <= frequent_items
    for field, value, approx_count, n_values in rows:
        assert (
            n_values == exact_counts[field].total()
            and exact_counts[field][value] >= 0.005 * n_values
        )
        assert abs(approx_count - exact_counts[field][value]) <= 0.005 * n_values


def test_frequent_values(spark, data_dir):
    documents = [
        r["document"]
        for r in read_table_rows(data_dir, "lake_docs")
        if r["model"] == "LEAGUE"
    ]
    assert_frequent_values(lake.approx_frequent_values(spark, data_dir), documents)


def test_finds_value_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    values = (
        ["just enough"] * 600 + ["too rare"] * 299 + [str(n) for n in range(59_101)]
    )
    documents = [json.dumps({"FT": value}) for value in values]
    lake_df = create_df(
        spark,
        "lake_docs",
        [(n, "b", d, START, "LEAGUE") for n, d in enumerate(documents)],
    )
    assert_frequent_values(
        profile.find_frequent_values(lake_df.repartition(3, "id")), documents
    )


def test_profit_quantiles(spark, data_dir):
    year_by_season = {
        row["season"]: row["year"]
        for row in get_reference_rows("season_years", data_dir)
    }
    profits_by_year = defaultdict(list)
    for row in get_reference_rows("investment_returns", data_dir):
        if row["net_profit"] is not None and year_by_season[row["season"]] is not None:
            profits_by_year[year_by_season[row["season"]]].append(row["net_profit"])
    rows = sorted(sponsorship.approx_profit_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(
        product(sorted(profits_by_year), risk.PERCENTILES)
    )
    assert rows == sorted(rows, key=lambda row: (row.season_year, row.net_profit))
    for year, pct, n, net_profit in rows:
        sorted_profits = sorted(profits_by_year[year])
        ranks = range(
            bisect_left(sorted_profits, net_profit) + 1,
            bisect_right(sorted_profits, net_profit) + 1,
        )
        assert n == len(sorted_profits)
        assert any(abs(rank - n * pct / 100) <= 0.01 * n + 1 for rank in ranks)


def test_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("1234567890123456.79")
    matches = [
        (1, "2020", None, "A", "B", 0, 0, 1, 0),
        (2, "2020", None, "B", "A", 0, 0, 0, 0),
    ]
    offers_df = create_df(spark, "team_offers", [(1, "A", amount, Decimal(0))])
    quantiles_df = risk.estimate_profit_quantiles(
        create_df(spark, "league_matches", matches), offers_df
    )
    assert {row.net_profit for row in quantiles_df.collect()} == {amount}
