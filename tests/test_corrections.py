"""Test search, date recovery, batch withdrawal, repair and live views against hand-computed rows.

All clubs and corrupted documents are synthetic.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.builders import START, create_df, build_match_document, offer_document
from tests.support import to_multiset, collect_row_counts, read_table_rows
from touchline import cli
from touchline.functions.cells import DATE_FORMATS
from touchline.plans.curated import tables
from touchline.plans.curated.load import rebuild
from touchline.plans.curated.refresh import Refresh, publish_lake_catalogue, refresh
from touchline.plans.curated.repair import (
    QUARANTINED_MATCHES,
    find_rows_to_quarantine,
    repair_matches,
)
from touchline.plans.lake import queries
from touchline.plans.lake.parsing import OFFER_MODEL
from touchline.plans.lake.recovery import recover_dates
from touchline.plans.lake.search import find_documents
from touchline.sources.layouts import LAKE, MATCHES, OFFERS
from touchline.sources.live_views import create_live_view

DAY = date(2020, 9, 5)


def create_lake_df(spark, *batches):
    rows = [
        (
            f"b{n}",
            text,
            START + timedelta(days=n),
            "INVEST" if '"Team"' in text else "LEAGUE",
        )
        for n, documents in enumerate(batches)
        for text in documents
    ]
    return create_df(spark, "lake_docs", [(n, *row) for n, row in enumerate(rows)])


def result(date_cell="(Sat) 5 Sep 2020 (W36)", final=None, half=None, home="Alba"):
    return build_match_document(
        "2020", [date_cell, f"{home} (1)", final, half, "Brae (1)"]
    )


def test_search_compares_parsed_json_values_not_raw_text(spark):
    patterns = {
        "one": {"n": 1},
        "text": {"n": "1"},
        "null": {"n": None},
        "both": {"N": True, "a.`b": "é (x)"},
    }
    cases = {
        '{"n":1}': ["one"],
        ' { "x": [{"n": 2}], "n" : 10e-1 } ': ["one"],
        '{"n":1.000}': ["one"],
        '{"n":-1}': [],
        '{"n":10}': [],
        '{"n":1.' + "0" * 50 + "1}": [],
        r'{"\u006e":"\u0031"}': ["text"],
        '{"n":1,"n":null}': ["null"],
        '{"n":null,"n":"null"}': [],
        '{"x":{"n":1}}': [],
        '{"a.`b":"é (x)","N":true,"n":1}': ["one", "both"],
        r'{"a.`b":"\u00e9 (x)","N":true}': ["both"],
        '{"a.`b":"é (x)","N":"true"}': [],
        '{"N":{"k":1,"k":2},"n":1}': ["one"],
    }
    invalid_documents = [
        '[{"n":1}]',
        '{"n":1} x',
        '{"n":1,',
        "{'n':1}",
        '{"n":01}',
        "null",
        "",
    ]
    lake_df = create_lake_df(spark, [*cases, *invalid_documents])
    expected = to_multiset(
        (name, document) for document, names in cases.items() for name in names
    )
    assert (
        collect_row_counts(
            find_documents(lake_df, patterns).select("pattern", "document")
        )
        == expected
    )
    assert collect_row_counts(
        find_documents(lake_df, {"any": {}}).select("document")
    ) == to_multiset(zip(cases))
    assert find_documents(lake_df, {}).isEmpty()


def test_search_matches_brute_force_scan(spark, data_dir):
    def has_value(document, key, value):
        return (
            key in document
            and document[key] == value
            and not isinstance(document[key], bool)
        )

    expected = to_multiset(
        (name, row["id"])
        for row in read_table_rows(data_dir, "lake_docs")
        if isinstance(document := json.loads(row["document"]), dict)
        for name, pattern in queries.SUSPICIOUS_CELL_PATTERNS.items()
        if all(has_value(document, *entry) for entry in pattern.items())
    )
    assert (
        collect_row_counts(
            queries.search_documents(spark, data_dir).select("pattern", "id")
        )
        == expected
    )


def test_recovered_dates_unblock_batch_or_create_duplicate_keys(spark):
    single_row_cases = {
        "(Sat) 5 SEPTEMBER  2020 (W36)": (DAY, "day_first", False, True),
        "(Sat) 5 Sep 2020": (DAY, "day_first", False, True),
        " sep 05, 2020": (DAY, "month_first", True, True),
        "2020-9-5 18:30:00": (DAY, "iso", True, True),
        "(Sat) 9/5/2020 (W36)": (DAY, "slashed", False, True),
        "(Sat) 31 February 2020 (W9)": (None, None, False, False),
        "5 Sept 2020": (None, None, True, True),
        "0000-01-01": (None, None, True, True),
    }
    batches = [
        *([result(cell)] for cell in single_row_cases),
        [result(), result(None), result("5 Sep 2020")],
    ]
    actual_df = recover_dates(create_lake_df(spark, *batches), list(DATE_FORMATS)).drop(
        "id", "id_file"
    )
    expected = {**single_row_cases, "5 Sep 2020": (DAY, "day_first", True, False)}
    assert collect_row_counts(actual_df) == to_multiset(
        (cell, *row) for cell, row in expected.items()
    )


def test_refresh_selects_same_batches_from_catalogue_and_full_scan(spark, warehouse):
    later_timestamp = START + timedelta(days=9)
    offer = offer_document(["Alba", "$1", "$2"])
    rows = [
        (1, "slow", result(), START, "LEAGUE"),
        *[(2, "slow", None, later_timestamp, "LEAGUE")] * 2,
        (3, "a tie", result(), later_timestamp, "LEAGUE"),
        (4, "untimed", result(), None, "LEAGUE"),
        (5, "untimed", offer, None, "INVEST"),
        (6, "without model", offer, later_timestamp, None),
    ]
    null_batch_row = (7, None, offer, later_timestamp, "INVEST")
    with pytest.raises(ValueError, match="catalogued"):
        Refresh(warehouse, create_df(spark, "lake_docs", rows), catalogued=True)
    for documents, expected_ids in (
        (rows, [1, 2, 2, 5]),
        ([*rows, null_batch_row], [1, 2, 2]),
        ([], []),
    ):
        lake_df = create_df(spark, "lake_docs", documents)
        publish_lake_catalogue(warehouse, lake_df)
        for catalogued in (False, True):
            batches = Refresh(
                warehouse, lake_df, catalogued=catalogued
            ).batches.values()
            assert (
                sorted(row.id for batch in batches for row in batch.collect())
                == expected_ids
            )


def test_withdrawal_restores_previous_values_and_persists_across_loads(
    spark, warehouse
):
    undated_match = result(None, "1-1")
    lake_df = create_lake_df(
        spark,
        [result(final="1-0"), undated_match, offer_document(["Alba", "$1", "$2"])],
        [
            result(final="0-9"),
            undated_match,
            result(home="Cove"),
            offer_document(["Alba", "$7", None]),
        ],
        [result(half="1-0")],
    )
    txn = warehouse.begin()
    txn.append(LAKE, lake_df)
    txn.publish()
    matches = [
        (50, "2020", DAY, "Alba", "Brae", 1, 0, 0, 9),
        *((n, "2020", None, "Alba", "Brae", None, None, 1, 1) for n in (51, 52)),
        (53, "2020", DAY, "Cove", "Brae", None, None, None, None),
    ]
    offers_df = create_df(spark, "team_offers", [(9, "Alba", Decimal(2), Decimal(7))])
    tables.import_tables(
        warehouse, create_df(spark, "league_matches", matches), offers_df
    )

    for version in (3, 4):
        assert cli.main([warehouse.root, "withdraw", "b1", "unknown"]) == 0
        assert warehouse.version() == version
        assert collect_row_counts(warehouse.read(MATCHES)) == to_multiset(
            [(*matches[0][:7], 1, 0, "HOME"), (*matches[1], "DRAW")]
        )
    assert collect_row_counts(warehouse.read(OFFERS)) == to_multiset(
        [(9, "Alba", 2, 1)]
    )
    for load in (refresh, rebuild):
        load(warehouse, models=[OFFER_MODEL])
        assert collect_row_counts(warehouse.read(OFFERS).drop("id")) == to_multiset(
            [("Alba", 2, 1)]
        )
    assert collect_row_counts(warehouse.read(LAKE)) == collect_row_counts(lake_df)


def test_repair_keeps_valid_rows_and_quarantines_all_invalid_rows(spark, warehouse):
    null_scores, scores = (None,) * 4, (0, 0, 2, 1)
    valid_rows = [
        (1, "2020", None, "Alba", "Cove", *scores),
        (2, "2020", DAY, "Alba", "Brae", *scores),
    ]
    invalid_rows = [
        (3, "2020", None, "Alba", "Cove", *scores, "copy"),
        (
            4,
            "2020",
            DAY - timedelta(days=7),
            "Alba",
            "Brae",
            *null_scores,
            "stale_fixture",
        ),
        (5, "2020", None, "Cove", "Cove", *scores, "plays_itself"),
        (6, "2020", None, "Cove", "Cove", *scores, "copy,plays_itself"),
    ]
    repair_matches(
        warehouse,
        create_df(
            spark, "league_matches", valid_rows + [row[:-1] for row in invalid_rows]
        ),
    )
    assert collect_row_counts(warehouse.read(MATCHES).drop("winner")) == to_multiset(
        valid_rows
    )
    assert collect_row_counts(warehouse.read(QUARANTINED_MATCHES)) == to_multiset(
        invalid_rows
    )
    assert find_rows_to_quarantine(warehouse.read(MATCHES)).isEmpty()


def test_live_view_on_empty_warehouse_tracks_committed_file_changes(spark, warehouse):
    create_live_view(warehouse, OFFERS)
    assert spark.table("offers").isEmpty() and not warehouse.unused_folders(OFFERS)
    offers_df = create_df(
        spark, "team_offers", [(n, f"Club {n}", None, None) for n in range(30)]
    )
    txn = warehouse.begin()
    txn.append(OFFERS, offers_df.repartition(3))
    assert spark.table("offers").isEmpty()
    txn.publish()
    assert collect_row_counts(spark.table("offers")) == collect_row_counts(offers_df)
    txn = warehouse.begin()
    txn.retire(OFFERS, txn.files_with(OFFERS, [""], lambda df: df.where("id = 7")))
    txn.publish()
    assert (
        collect_row_counts(spark.table("offers"))
        == collect_row_counts(warehouse.read(OFFERS))
        != collect_row_counts(offers_df)
    )
