"""End-to-end tests on a small fictional league, from files to reports, including corrections."""

from __future__ import annotations

import csv
import shutil
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests import builders
from tests.builders import create_df
from tests.support import to_multiset, collect_row_counts
from touchline import cli, reports
from touchline.plans.curated import tables
from touchline.plans.curated.load import load_folder, rebuild
from touchline.plans.curated.refresh import Refresh, refresh
from touchline.plans.lake.ingest import append_batch
from touchline.plans.lake.parsing import MATCH_MODEL
from touchline.plans.league.standings import season_standings
from touchline.plans.sponsorship.returns import best_investment, best_qualifier
from touchline.sources.layouts import LAKE, MATCHES, OFFERS, REJECTED_BATCHES, STANDINGS
from touchline.sources.warehouse import Warehouse

SHEETS = {
    "2020-21": [
        builders.MATCH_HEADER,
        ["(Sat) 5 Sep 2020 (W36)", "Peñón FC (1)", "3-1", "1-0", "Río Alto (1)"],
        ["(Sun) 13 Sep 2020 (W37)", "Río Alto (2)", "2-2", "0-1", "Norte CF (1)"],
        ["(Sat) 19 Sep 2020 (W38)", "Norte CF (2)", "0-1", "0-0", "Peñón FC (2)"],
        ["(Sat) 26 Sep 2020 (W39)", "Peñón FC (3)", None, None, "Norte CF (3)"],
        ["(Sat) 3 Oct 2020 (W40)", "Río Alto (3)", "4-0", "2-0", "Sur UD (1)"],
    ],
    "2021-22": [
        builders.MATCH_HEADER,
        ["(Sat) 4 Sep 2021 (W35)", "Norte CF (1)", "1-1", "1-1", "Río Alto (1)"],
        [None, "Río Alto (2)", "0-2", "0-0", "Norte CF (2)"],
    ],
}
OFFER_ROWS = [
    ["Penon FC ", "$10,000.00 ", "$3,000.00 "],
    ["Rio Alto ", "$5,000.00 ", "$1,500.50 "],
    ["Norte CF", "$8,000.00 ", "$1,000.00 "],
    ["Este SD ", "$1,000.00 ", "$9,000.00 "],
]
OPENING_MATCH_ROW = [
    "(Sat) 5 Sep 2020 (W36)",
    "Penon FC (1)",
    None,
    "2-0",
    "Rio Alto (1)",
]
LATE_RESULT_ROW = [
    "(Sat) 26 Sep 2020 (W39)",
    "Penon FC (3)",
    "0-2",
    None,
    "Norte CF (3)",
]
UNDATED_MATCH_ROW = [None, "Rio Alto (2)", "0-2", "0-0", "Norte CF (2)"]


@pytest.fixture(scope="module")
def drop(tmp_path_factory):
    folder = tmp_path_factory.mktemp("drop")
    (folder / "results.xlsx").write_bytes(builders.build_workbook(SHEETS))
    (folder / "prices.csv").write_bytes(builders.build_offers_csv(OFFER_ROWS).encode())
    return folder


@pytest.fixture(scope="module")
def loaded(spark, drop, tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded")
    assert cli.main([str(root), "load", str(drop)]) == 0
    return Warehouse(spark, root)


@pytest.fixture
def league(loaded, warehouse):
    return tables.import_tables(warehouse, loaded.read(MATCHES), loaded.read(OFFERS))


def ingest_batch(warehouse, matches=(), offers=(), season="2020-21"):
    txn = warehouse.begin()
    loaded_at = builders.START + timedelta(days=warehouse.version())
    batches = {
        "LEAGUE": [
            (builders.build_match_document(season, cells),) for cells in matches
        ],
        "INVEST": [(builders.offer_document(cells),) for cells in offers],
    }
    for model, rows in batches.items():
        append_batch(
            txn,
            create_df(warehouse.spark, "document string", rows),
            model,
            None,
            loaded_at,
        )
    txn.publish()


def get_stored_match(warehouse, match_date):
    (row,) = warehouse.read(MATCHES).where(f"match_date = '{match_date}'").collect()
    return row


def test_standings(loaded):
    assert collect_row_counts(season_standings(loaded.read(MATCHES))) == to_multiset(
        [
            ("2020-21", "Penon FC", 6, 3, 1, 0, 2, 0, 4, Decimal("66.67")),
            ("2020-21", "Rio Alto", 4, 3, 5, 1, 1, 1, 7, Decimal("33.33")),
            ("2020-21", "Norte CF", 1, 3, 3, 1, 0, 1, 2, Decimal("0.00")),
            ("2021-22", "Norte CF", 4, 1, 1, 1, 1, 0, 3, Decimal("100.00")),
            ("2021-22", "Rio Alto", 1, 1, 3, 1, 0, 1, 1, Decimal("0.00")),
        ]
    )


def test_win_ratio_is_rounded_exactly(spark):
    rows = [
        (n, "S", builders.START.date(), "A", "B", 0, 0, int(n < 23), 0)
        for n in range(159)
    ]
    rows.append((999, "S", builders.START.date(), "B", "A", 0, 0, 0, 0))
    standings = season_standings(create_df(spark, "league_matches", rows))
    assert standings.where("team = 'A'").first().win_ratio == Decimal("14.38")


def test_selects_best_investments_and_qualifiers(loaded):
    typed_tables = loaded.read(MATCHES), loaded.read(OFFERS)
    assert collect_row_counts(best_investment(*typed_tables)) == to_multiset(
        [
            ("Rio Alto", "2020-21", 2, 5000, Decimal("10503.50"), Decimal("5503.50")),
            ("Rio Alto", "2021-22", 2, 5000, Decimal("1500.50"), Decimal("-3499.50")),
        ]
    )
    assert best_investment(*typed_tables, max_rank=1).isEmpty()
    champions = best_qualifier(*typed_tables, max_rank=1).select("team", "net_profit")
    assert collect_row_counts(champions) == to_multiset(
        [("Penon FC", 2000), ("Norte CF", -5000)]
    )


def test_corrections_preserve_ids_non_null_values_and_other_partitions(league):
    ids = collect_row_counts(league.read(MATCHES).select("id"))
    folders = league.begin().folders(MATCHES)
    ingest_batch(league, [OPENING_MATCH_ROW, LATE_RESULT_ROW])
    assert refresh(league).accepted
    assert collect_row_counts(league.read(MATCHES).select("id")) == ids
    assert get_stored_match(league, "2020-09-05")[5:] == (2, 0, 3, 1, "HOME")
    assert get_stored_match(league, "2020-09-26").winner == "AWAY"
    rewritten = [
        name
        for name, writes in league.begin().folders(MATCHES).items()
        if writes != folders[name]
    ]
    assert rewritten == ["season_year=2020/match_year=2020"]


def test_refresh_and_rebuild_update_stored_standings(league):
    tables.store_standings(league)
    folders = league.begin().folders(STANDINGS)
    ingest_batch(league, [LATE_RESULT_ROW])
    refresh(league)
    assert collect_row_counts(league.read(STANDINGS)) == collect_row_counts(
        season_standings(league.read(MATCHES))
    )
    assert (
        league.begin().folders(STANDINGS)["season_year=2021"]
        == folders["season_year=2021"]
    )
    rebuild(league)
    assert league.read(MATCHES).count() == 1 and league.read(STANDINGS).isEmpty()


def test_refresh_applies_only_latest_batch(league):
    ingest_batch(league, [LATE_RESULT_ROW])
    ingest_batch(league, [OPENING_MATCH_ROW])
    refresh(league)
    assert get_stored_match(league, "2020-09-05").half_score_home == 2
    assert get_stored_match(league, "2020-09-26").winner is None


@pytest.mark.parametrize(("nulls_match", "n_rows"), [(False, 8), (True, 7)])
def test_resent_undated_match_is_deduplicated_only_with_null_safe_keys(
    league, nulls_match, n_rows
):
    ingest_batch(league, [UNDATED_MATCH_ROW], season="2021-22")
    refresh(league, nulls_match=nulls_match)
    assert league.read(MATCHES).select("id").distinct().count() == n_rows


@pytest.mark.parametrize(
    ("matches", "offers", "refused"),
    [
        ([OPENING_MATCH_ROW, OPENING_MATCH_ROW], [["Sur UD", "1", "1"]], "LEAGUE"),
        ([LATE_RESULT_ROW], [["Sur UD", "abc", "1"]], "INVEST"),
    ],
)
def test_rejected_batch_leaves_both_tables_unchanged(league, matches, offers, refused):
    before = [collect_row_counts(league.read(table)) for table in (MATCHES, OFFERS)]
    ingest_batch(league, matches, offers)
    assert cli.main([league.root, "refresh"]) == 1
    assert [
        collect_row_counts(league.read(table)) for table in (MATCHES, OFFERS)
    ] == before
    assert [row.model for row in league.read(REJECTED_BATCHES).collect()] == [refused]


def test_null_profit_ranks_first(league):
    unscored_home_match = [
        "(Sat) 10 Oct 2020 (W41)",
        "Sur UD (2)",
        None,
        None,
        "Norte CF (4)",
    ]
    ingest_batch(league, [unscored_home_match], [["Sur UD", "1", "1"]])
    refresh(league)
    best = (
        best_investment(league.read(MATCHES), league.read(OFFERS))
        .orderBy("season")
        .first()
    )
    assert (best.team, best.net_profit) == ("Sur UD", None)


def test_sql_views_reflect_refresh_only_after_publish(spark, league):
    def get_total_points():
        return spark.sql(
            "SELECT sum(total_points) FROM season_table(:s)", {"s": "2020-21"}
        ).first()[0]

    tables.register_views(league)
    ingest_batch(league, [LATE_RESULT_ROW])
    refresh_run = Refresh(league)
    refresh_run.merge(MATCH_MODEL)
    assert get_total_points() == 11
    refresh_run.publish()
    assert get_total_points() == 14


def test_sql_views_reflect_commits_from_another_writer(spark, league):
    points_query = "SELECT sum(total_points) FROM season_table('2020-21')"
    tables.register_views(league)
    writer = Warehouse(spark.newSession(), league.root)
    pre_refresh_df = spark.sql(points_query)
    ingest_batch(writer, [LATE_RESULT_ROW])
    refresh(writer)
    assert (pre_refresh_df.first()[0], spark.sql(points_query).first()[0]) == (11, 14)
    tables.import_tables(writer, writer.read(MATCHES).limit(0))
    assert spark.sql(points_query).first()[0] is None


@pytest.mark.parametrize(
    ("options", "status"), [([], 1), (["--date-format", "d MMMM yyyy"], 0)]
)
def test_custom_date_format_is_parsed_only_when_configured(league, options, status):
    ingest_batch(league, [["(Sat) 26 September  2020 (W39)", *LATE_RESULT_ROW[1:]]])
    assert cli.main([league.root, *options, "refresh"]) == status
    assert get_stored_match(league, "2020-09-26").winner == (None if status else "AWAY")


def test_incremental_load_preserves_tables_and_reports_invalid_files(league, tmp_path):
    folder = tmp_path / "second drop"
    folder.mkdir()
    (folder / "late.xlsx").write_bytes(
        builders.build_workbook({"2020-21": [SHEETS["2020-21"][0], LATE_RESULT_ROW]})
    )
    (folder / "broken.xlsx").write_bytes(b"no workbook")
    (folder / "vague.csv").write_text(
        builders.build_offers_csv([["Sur UD", "on request", "1"]])
    )
    assert {
        Path(r.file_path).name: r[-2:] for r in load_folder(league, folder).collect()
    } == {
        "broken.xlsx": ("unreadable", "BadZipFile: File is not a zip file"),
        "vague.csv": ("malformed", None),
    }
    assert [league.read(table).count() for table in (LAKE, MATCHES, OFFERS)] == [
        2,
        7,
        4,
    ]
    assert get_stored_match(league, "2020-09-26").winner == "AWAY"


def test_cli_export_report_and_sql_commands(loaded, tmp_path, capsys):
    assert cli.main([loaded.root, "export", "--to", str(tmp_path)]) == 1
    assert not list(tmp_path.iterdir())
    assert cli.main([loaded.root, "export", " 2021-22", "--to", str(tmp_path)]) == 0
    (part_file,) = (tmp_path / "season2021-22.csv").glob("part-*.csv")
    teams = [row["team"] for row in csv.DictReader(part_file.read_text().splitlines())]
    assert teams == ["Norte CF", "Rio Alto"]
    capsys.readouterr()
    for command in (
        ["report", "recommendation"],
        ["sql", "SELECT * FROM season_table('2021-22')"],
    ):
        assert cli.main([loaded.root, *command]) == 0
        assert "Rio Alto" in capsys.readouterr().out


def test_check_command_does_not_modify_warehouse(spark, warehouse, drop, tmp_path):
    assert (
        cli.main([warehouse.root, "check", str(drop), "--save", str(tmp_path / "out")])
        == 0
    )
    check_results = spark.read.parquet(str(tmp_path / "out")).collect()
    actual = {
        Path(row.file_path).name: (row.status, row.n_rows) for row in check_results
    }
    assert actual == {"results.xlsx": ("ok", 7), "prices.csv": ("ok", 4)}
    assert warehouse.version() == 0


def test_watch_loads_each_file_once_and_matches_rebuild(warehouse, drop, tmp_path):
    def collect_typed_rows():
        return [
            collect_row_counts(warehouse.read(table).drop("id"))
            for table in (MATCHES, OFFERS)
        ]

    folder = shutil.copytree(drop, tmp_path / "drop")
    assert cli.main([warehouse.root, "watch", str(folder)]) == 0
    late_workbook = builders.build_workbook(
        {"2020-21": [builders.MATCH_HEADER, LATE_RESULT_ROW]}
    )
    (folder / "late.xlsx").write_bytes(late_workbook)
    assert cli.main([warehouse.root, "watch", f"{folder}/"]) == 0
    assert [warehouse.read(table).count() for table in (LAKE, MATCHES, OFFERS)] == [
        12,
        7,
        4,
    ]
    assert get_stored_match(warehouse, "2020-09-26").winner == "AWAY"
    before = collect_typed_rows()
    for command in ("compact", "rebuild"):
        assert cli.main([warehouse.root, command]) == 0
    assert collect_typed_rows() == before


@pytest.mark.parametrize("name", reports.REPORTS)
def test_every_report_runs_against_warehouse(loaded, name):
    assert reports.summary(name).endswith(".")
    assert reports.run_report(loaded, name).toArrow().num_columns > 1
