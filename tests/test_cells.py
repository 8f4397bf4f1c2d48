"""Test the cell cleaning and parsing rules. The malformed cells are synthetic."""

from __future__ import annotations

import json
import random
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import builders, by_hand
from tests.builders import START, create_df
from tests.support import get_executed_plan
from touchline.functions import cells, folding
from touchline.functions.amounts import avg_rounded_to_cents
from touchline.plans.lake.parsing import parse_matches, parse_offers
from touchline.plans.lake.profile import key_profile

CASES = {
    "fold": (
        folding.fold_ascii,
        {
            "Peñón": "Penon",
            "Ørn": "rn",
            "ß": "",
            "½": "12",
            "\N{NO-BREAK SPACE}": " ",
            None: None,
        },
    ),
    "date": (
        cells.match_date,
        {
            "(Sat) 5 Sep 2020 (W36)": date(2020, 9, 5),
            "x (Sáb)\t 05  SEP 2020  y": date(2020, 9, 5),
            "5 Sep 2020": None,
            "(Sat) 5 Sep 2020": None,
            "(Sat) 31 Feb 2020 (W9)": None,
            "(Sat) 5 Sept 2020 (W36)": None,
            "(Sat) 5 Sep 20 (W36)": None,
            "(Sat) 5 Sep 0000 (W36)": None,
        },
    ),
    "team": (
        cells.team_name,
        {
            "Norte CF (12)": "Norte CF",
            " Peña_1  () (2)": "Peña_1",
            "St. Ives (2)": "Ives",
            "Norte (B) Sur (2)": "Sur",
            "Norte F.C.  (2)": "",
            "Norte F.C. (2)": None,
            "Norte CF": None,
            "long " * 40_000: None,
        },
    ),
    "score": (
        cells.score_pair,
        {
            "10-2": (10, 2),
            "2 - 1 ": (2, 1),
            "2\N{NO-BREAK SPACE}-\t+1": (2, 1),
            "1-2-3": (1, 2),
            **dict.fromkeys(
                ["3", "2:1", "1.5-2", "2\x01-1", "P-P", "1- ", "1-2147483648", None]
            ),
        },
    ),
    "money": (
        cells.money,
        {
            "$1,234.505 ": Decimal("1234.51"),
            "-$5.005": Decimal("-5.01"),
            "0." + "0049" + "9" * 60: Decimal("0.00"),
            "0" * 50 + "7": Decimal("7.00"),
            "9999999999999999.994": Decimal("9999999999999999.99"),
            "9999999999999999.995": None,
            "($5.00)": None,
            "1e3": None,
            "": None,
        },
    ),
}


def create_lake_df(spark, model, documents):
    return create_df(
        spark, "lake_docs", [(n, "b", d, START, model) for n, d in enumerate(documents)]
    )


@pytest.mark.parametrize("name", CASES)
def test_cleaning_rule_returns_expected_values(spark, name):
    rule, expected = CASES[name]
    cells_df = create_df(spark, "cell string", [(cell,) for cell in expected])
    assert dict(cells_df.select("cell", rule(col("cell"))).collect()) == expected


def mutations(cell):
    """Return variants of the cell with up to two characters replaced, deleted or inserted."""
    rng, variants = random.Random(7), {cell}
    for _ in range(4000):
        text = cell
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *" \t()-.0x3é"])
            text = text[:pos] + replacement + text[pos + rng.randrange(2) :]
        variants.add(text)
    return variants


def test_mutated_cells_match_reference_parser(spark):
    valid_cells = {
        "Date": "(Sat) 5 Sep 2020 (W36)",
        "Team 1": "Al CF (12)",
        "FT": "10-2",
    }
    documents = [
        {"season": "2020", header: text}
        for header in valid_cells
        for text in mutations(valid_cells[header])
    ]
    parsed_df = parse_matches(
        create_lake_df(spark, "LEAGUE", map(json.dumps, documents)), keep=["id"]
    )
    for n, *values, malformed in parsed_df.collect():
        try:
            key, scores = by_hand.parse_match(documents[n])
        except ValueError:
            assert malformed, documents[n]
        else:
            assert values == [*key, *scores] and not malformed, documents[n]


def test_ascii_folding_matches_reference_for_assigned_characters(spark):
    characters = [
        c
        for c in map(chr, range(0x30000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts_df = create_df(spark, "text string", [(f"a{c}",) for c in characters])
    folded_rows = texts_df.select("text", folding.fold_ascii(col("text"))).collect()
    assert [text for text, actual in folded_rows if actual != by_hand.fold(text)] == []


_NAMES = st.from_regex(r"[A-Za-z0-9]+( [A-Za-z0-9]+)*", fullmatch=True)
_MATCHES = st.tuples(
    st.dates(date(1000, 1, 1)), _NAMES, _NAMES, *[st.integers(0, 2**31 - 1)] * 4
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(_MATCHES, min_size=5, max_size=30))
def test_format_and_parse_round_trip(spark, matches):
    documents = [
        builders.build_match_document(
            "2020",
            [
                builders.format_date_cell(day),
                f"{home} (1)",
                f"{c}-{d}",
                f"{a}-{b}",
                f"{away} ()",
            ],
        )
        for day, home, away, a, b, c, d in matches
    ]
    parsed_df = parse_matches(create_lake_df(spark, "LEAGUE", documents), keep=["id"])
    assert sorted(parsed_df.collect()) == [
        (n, "2020", *m, False) for n, m in enumerate(matches)
    ]


def test_parse_offers_handles_json_edge_cases(spark):
    expected = {
        '{"Profit per goal": 1234567890123456.785}': (
            None,
            Decimal("1234567890123456.79"),
            False,
        ),
        '{"Team": 1860, "profit per goal": "1"}': ("1860", None, False),
        '{"Team": "A", "Team": " \\u00c9\\t ", "Profit per goal": ""}': (
            "É\t",
            None,
            True,
        ),
        '{"Team": "A", "Team": null}': (None, None, False),
        '[{"Team": "A"}]': (None, None, False),
        "{'Team': 'A'}": (None, None, False),
        '{"Team": "A", ': (None, None, False),
        "": (None, None, False),
    }
    parsed_df = parse_offers(create_lake_df(spark, "INVEST", expected)).orderBy("id")
    assert parsed_df.select("team", "profit", "malformed").collect() == list(
        expected.values()
    )


@pytest.mark.parametrize(("model", "key"), [("LEAGUE", "season"), ("INVEST", "Team")])
def test_parsing_preserves_numeric_literals_and_rejects_trailing_content(
    spark, model, key
):
    expected = {
        '{"K":2020.10}': "2020.10",
        ' {"x": "a:1.5\\"}", "K" : 100.0 }\n': "100.0",
        '{"x": [1.0, {}], "K": -1E+2}': "-1E+2",
        '{"K": "} :0.10"}': "} :0.10",
        '{"K": 1.2.3}': None,
        '{"K":"a"} x': None,
        '{"K":"a"}{"K":"b"}': None,
        '{"K":"a"},0]': None,
    }
    lake_df = create_lake_df(
        spark, model, [text.replace('"K"', f'"{key}"') for text in expected]
    )
    parsed_df = (parse_matches if model == "LEAGUE" else parse_offers)(lake_df).orderBy(
        "id"
    )
    assert [row[key.lower()] for row in parsed_df.collect()] == list(expected.values())


def test_key_profile_uses_last_value_of_duplicate_key(spark):
    documents = [
        '{"a": "long text", "b": 1, "a": null}',
        '{"a": 2, "\\u0061": "é"}',
        "[]",
    ]
    profile_df = key_profile(create_lake_df(spark, None, documents)).drop(
        "first_seen", "last_seen"
    )
    expected = [("a", 2, 1, 1, 0, 1), ("b", 1, 2, 0, 1, None)]
    assert sorted(profile_df.drop("model").collect()) == expected


def test_filters_on_parsed_columns_do_not_reparse(spark):
    parsed_df = parse_matches(create_lake_df(spark, "LEAGUE", ["{}"]).repartition(2))
    base_plan = get_executed_plan(parsed_df)
    filtered_plan = get_executed_plan(parsed_df.dropna().where("NOT malformed"))
    assert filtered_plan.count("from_json(StructField") == 1
    assert filtered_plan.count("from_json") == base_plan.count("from_json")
    assert filtered_plan.count("regexp_extract_all") == base_plan.count(
        "regexp_extract_all"
    )


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("0.01", 3, "0.00"),
        ("500.00", 100_001, "0.00"),
    ],
)
def test_average_avoids_double_rounding(spark, total, count, mean):
    subtotals_df = create_df(
        spark, "amount decimal(38,2), n bigint", [(Decimal(total), count)]
    )
    assert subtotals_df.agg(avg_rounded_to_cents("amount", F.sum("n"))).first()[
        0
    ] == Decimal(mean)
