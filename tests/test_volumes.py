"""Tests for how many rows the jobs shuffle, rewrite and process per task.

All clubs, matches and documents here are synthetic test data.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    START,
    build_arrow_table,
    format_date_cell,
    create_df,
    build_match_document,
    write_tables,
)
from tests.support import CLUSTER_LIKE_CONF, to_multiset, collect_row_counts, settings
from touchline.operators.lineage import checkpoint
from touchline.plans.curated import tables
from touchline.plans.curated.load import rebuild_table
from touchline.plans.curated.queries import refresh_restart
from touchline.plans.curated.withdrawal import withdraw_batches
from touchline.plans.lake import batches, queries
from touchline.plans.lake.history import LoadHistory, standings_as_loaded
from touchline.plans.lake.parsing import MATCH_MODEL
from touchline.plans.lake.recovery import recover_dates
from touchline.plans.quality.identity import resolve_identities
from touchline.sources.layouts import MATCHES
from touchline.sources.tables import table_path

DAY = date(2020, 9, 5)


@contextmanager
def stages_run(spark):
    """Yield a list that is filled, on exit, with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setJobGroup(job_group, "")
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages.extend(
        store.lastStageAttempt(n) for n in stage_ids if tracker.getStageInfo(n)
    )


def count_shuffle_records(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


def match(n, goals=1):
    return (n, "2020", DAY, f"Club {n}", "Brae", None, None, goals, 0)


def test_merge_shuffles_existing_rows_once_and_rerun_skips_rewrite(spark, warehouse):
    existing_rows = [match(n) for n in range(5000)]
    tables.import_tables(
        warehouse, create_df(spark, "league_matches", [*existing_rows, match(0)])
    )
    batch_df = checkpoint(
        create_df(spark, "league_matches", [match(0, goals=7), match(1)])
    )
    expected = to_multiset([match(0, goals=7), match(0, goals=7), *existing_rows[1:]])

    def run_merge():
        txn = warehouse.begin()
        with stages_run(spark) as stages:
            tables.merge_into(txn, MATCH_MODEL, batch_df)
        txn.publish()
        assert collect_row_counts(warehouse.read(MATCHES).drop("winner")) == expected
        return count_shuffle_records(stages), set(warehouse.read(MATCHES).inputFiles())

    (shuffle_count, files), (rerun_shuffle_count, rerun_files) = (
        run_merge(),
        run_merge(),
    )
    assert 5000 <= shuffle_count < 5100
    assert rerun_shuffle_count < 100 and rerun_files == files


def test_merge_samples_rewritten_files_only_once(spark, warehouse):
    existing_rows = [match(n) for n in range(5000)]
    tables.import_tables(warehouse, create_df(spark, "league_matches", existing_rows))
    batch_df = checkpoint(create_df(spark, "league_matches", [match(0, goals=7)]))
    txn = warehouse.begin()
    with settings(spark, CLUSTER_LIKE_CONF), stages_run(spark) as stages:
        tables.merge_into(txn, MATCH_MODEL, batch_df)
    assert collect_row_counts(txn.read(MATCHES).drop("winner")) == to_multiset(
        [match(0, goals=7), *existing_rows[1:]]
    )
    # Three scans: change detection, sampling for range partitioning, and the rewrite itself.
    assert sum(stage.inputRecords() for stage in stages) == 3 * len(existing_rows)


def test_file_rewrite_preserves_duplicates_and_null_keys(
    spark, cluster_like, warehouse
):
    null_team_row = (7, "2020", DAY, None, "Brae", None, None, None, None)
    null_season_row = (8, None, None, "Club 8", "Brae", None, None, 1, 0)
    unchanged_rows = [match(1), match(1), null_team_row, null_team_row, null_season_row]
    tables.import_tables(
        warehouse,
        create_df(spark, "league_matches", [match(0), match(0), *unchanged_rows]),
    )
    batch_df = checkpoint(
        create_df(spark, "league_matches", [match(0, goals=7), match(2), null_team_row])
    )
    txn = warehouse.begin()
    tables.merge_into(txn, MATCH_MODEL, batch_df)
    merged_df = txn.read(MATCHES).drop("winner")
    assert collect_row_counts(merged_df.where("id <= 8")) == to_multiset(
        [match(0, goals=7), match(0, goals=7), *unchanged_rows]
    )
    assert collect_row_counts(merged_df.where("id > 8").drop("id")) == to_multiset(
        [match(2)[1:], null_team_row[1:]]
    )


def build_lake_rows(*loads):
    """Build lake rows with one batch per list of (home club number, home goals) pairs."""
    rows = [
        (
            f"b{n}",
            [
                format_date_cell(DAY),
                f"Club {club_number} (1)",
                f"{goals}-0",
                None,
                "Brae (1)",
            ],
            n,
        )
        for n, load in enumerate(loads)
        for club_number, goals in load
    ]
    return [
        (
            n,
            batch_id,
            build_match_document("2020", cells),
            START + timedelta(days=day_offset),
            "LEAGUE",
        )
        for n, (batch_id, cells, day_offset) in enumerate(rows)
    ]


def test_refresh_restart_scans_full_lake_once(spark, tmp_path):
    lake_rows = build_lake_rows([(n, 1) for n in range(5000)], [(0, 7)])
    data_dir = write_tables(tmp_path, league_matches=[match(0)], team_offers=[])
    path = table_path(data_dir, "lake_docs")
    pq.write_table(build_arrow_table("lake_docs", lake_rows), path, row_group_size=1000)
    with stages_run(spark) as stages:
        totals_df = refresh_restart(spark, data_dir).where("entity = 'match'")
        actual = collect_row_counts(totals_df.select("stage", "n_rows", "value_total"))
    assert actual == to_multiset(
        [("stopped", 1, 1), ("restarted", 1, 7), ("repeated", 1, 7)]
    )
    assert 5000 < sum(stage.inputRecords() for stage in stages) < 5100


def test_withdrawal_does_not_shuffle_unaffected_documents(
    spark, warehouse, monkeypatch
):
    loads = (
        [(n, 1) for n in range(20_000)],
        [(n, 9) for n in range(200)],
        [(5, 2), (5, 3)],
    )
    history = LoadHistory.of(
        create_df(spark, "lake_docs", build_lake_rows(*loads)), MATCH_MODEL
    )
    validation_df = batches.validate_batches(history.documents, MATCH_MODEL)
    assert collect_row_counts(
        history.batches.select(validation_df.columns)
    ) == collect_row_counts(validation_df)
    txn = warehouse.begin()
    rebuild_table(txn, history)
    txn.publish()

    # Lower the limit so that the withdrawn keys are too large to broadcast.
    monkeypatch.setattr("touchline.operators.joins.MAX_BROADCAST_BYTES", 10_000)
    bad_batches_df = create_df(
        spark, "model string, id_file string", [("LEAGUE", "b1")]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}), stages_run(
        spark
    ) as stages:
        withdraw_batches(warehouse, bad_batches_df, [history])
    assert collect_row_counts(warehouse.read(MATCHES).drop("winner")) == to_multiset(
        map(match, range(20_000))
    )
    assert 20_000 <= count_shuffle_records(stages) < 25_000


def build_match_lake_row(
    n, batch_id, loaded_at, date_cell, home_team, away_team, final_score
):
    """Build a lake row for a match in the 2020 season, given its raw date cell."""
    document = build_match_document(
        "2020",
        [
            date_cell,
            f"{home_team} (1)",
            final_score,
            None,
            away_team and f"{away_team} (1)",
        ],
    )
    return n, batch_id, document, loaded_at, "LEAGUE"


def test_as_of_and_current_standings_share_one_shuffle_that_splits_large_season(
    spark, monkeypatch
):
    second_load_at = START + timedelta(days=1)
    clubs = ("Alba", "Brae")
    rows = [
        build_match_lake_row(
            n,
            batch_id,
            loaded_at,
            format_date_cell(DAY + timedelta(days=n)),
            *teams,
            final_score,
        )
        for batch_id, loaded_at, final_score in (
            ("b0", START, "1-1"),
            ("b1", second_load_at, "1-0"),
        )
        for n, teams in enumerate([clubs, clubs[::-1]] * 1000)
    ]
    history = LoadHistory.of(create_df(spark, "lake_docs", rows), MATCH_MODEL)
    monkeypatch.setattr(LoadHistory, "of", lambda lake, model: history)
    monkeypatch.setattr("touchline.operators.lineage.ROWS_PER_TASK", 1000)
    with stages_run(spark) as stages:
        actual = collect_row_counts(standings_as_loaded(None, second_load_at))
    assert actual == to_multiset(
        ("2020", club, 2000, rank, 3000, rank, "restated")
        for rank, club in enumerate(clubs, 1)
    )
    (shuffle_write_stage,) = (
        stage for stage in stages if stage.shuffleWriteRecords() >= 2000
    )
    (shuffle_read_stage,) = (
        stage for stage in stages if stage.shuffleReadRecords() >= 2000
    )
    assert shuffle_write_stage.shuffleWriteRecords() == len(rows)
    # Each task with a partition of the season aggregates two clubs at two points in time.
    assert shuffle_read_stage.shuffleWriteRecords() >= 15 * 4


def test_as_of_standings_handle_null_keys_duplicate_ids_and_empty_input(
    spark, cluster_like
):
    second_load_at = START + timedelta(days=1)
    date_cell = format_date_cell(DAY)
    rows = [
        build_match_lake_row(1, "b0", START, date_cell, "Alba", "Brae", "1-0"),
        *(
            build_match_lake_row(n, "b0", START, None, "Brae", "Alba", "1-1")
            for n in (2, 2, 3)
        ),
        build_match_lake_row(4, "b1", second_load_at, date_cell, "Alba", "Brae", None),
        build_match_lake_row(5, "b1", second_load_at, date_cell, "Cove", None, "1-0"),
        build_match_lake_row(6, "untimed", None, date_cell, "Brae", "Cove", "0-0"),
        build_match_lake_row(7, None, START, date_cell, "Brae", "Alba", "9-0"),
        *(
            build_match_lake_row(n, "refused", START, date_cell, "Brae", "Alba", "9-0")
            for n in (8, 9)
        ),
        (10, "blank", None, START, "LEAGUE"),
    ]
    assert collect_row_counts(
        standings_as_loaded(create_df(spark, "lake_docs", rows), second_load_at)
    ) == to_multiset(
        [
            ("2020", "Alba", 5, 1, 5, 1, "same"),
            ("2020", "Brae", 2, 2, 3, 3, "restated"),
            ("2020", "Cove", None, None, 4, 2, "new"),
        ]
    )
    assert standings_as_loaded(
        create_df(spark, "lake_docs", []), second_load_at
    ).isEmpty()


def test_date_recovery_shuffles_one_hash_per_document_for_both_validations(spark):
    rows = build_lake_rows([(n, 1) for n in range(5000)])
    duplicate_doc = build_match_document(
        "2020", ["2020-09-05", "Club 7 (1)", "1-0", None, "Brae (1)"]
    )
    lake_df = create_df(
        spark, "lake_docs", [*rows, (5000, "b0", duplicate_doc, START, "LEAGUE")]
    )
    with stages_run(spark) as stages:
        actual = collect_row_counts(recover_dates(lake_df, ["iso"]))
    assert actual == to_multiset([(5000, "b0", "2020-09-05", DAY, "iso", True, False)])
    assert count_shuffle_records(stages) < 5100


@pytest.mark.parametrize("planning", [{}, CLUSTER_LIKE_CONF])
def test_date_recovery_handles_null_keys_duplicate_ids_and_empty_input(spark, planning):
    standard_doc, iso_date_doc, null_team_doc = (
        build_match_document("2020", [date_cell, home_cell, "1-0", None, "Brae (1)"])
        for date_cell, home_cell in (
            (format_date_cell(DAY), "Cove (1)"),
            (str(DAY), "Alba (1)"),
            (str(DAY), None),
        )
    )
    cases = {
        "sound": ([standard_doc, iso_date_doc], True, True),
        "copied": ([iso_date_doc, iso_date_doc], True, False),
        "hostless": ([null_team_doc, null_team_doc], True, True),
        "repeating": ([standard_doc, standard_doc, iso_date_doc], False, False),
        "blank": ([None, iso_date_doc], False, False),
    }
    rows = [
        (1, batch_id, document, None, "LEAGUE")
        for batch_id, case in cases.items()
        for document in case[0]
    ]
    lake_df = create_df(
        spark, "lake_docs", [*rows, (2, None, iso_date_doc, START, "LEAGUE")]
    )
    with settings(spark, planning):
        assert collect_row_counts(recover_dates(lake_df, ["iso"])) == to_multiset(
            (1, batch_id, str(DAY), DAY, "iso", *cases[batch_id][1:])
            for _, batch_id, document, _, _ in rows
            if document in (iso_date_doc, null_team_doc)
        )
        assert recover_dates(lake_df.limit(0), ["iso"]).isEmpty()


def test_fuzzy_match_signature_count_is_linear_in_name_length(spark):
    prefix = "amalgamatedferrymenlamplightersandnightportersrecreationsocietyof"
    clubs = [f"{prefix}{n}town" for n in range(100)]
    expected_club_ids = {
        f"{prefix}1twon": clubs[1],
        f"{prefix}2ttownn": clubs[2],
        f"{prefix}3tow": clubs[3],
        f"{prefix}4team": f"{prefix}4team",
    }
    matches = [
        (n, "2020", DAY, club, clubs[n - 1], 0, 0, 0, 0) for n, club in enumerate(clubs)
    ]
    with stages_run(spark) as stages:
        identities_df = resolve_identities(
            create_df(spark, "sheet_rows", []),
            create_df(spark, "league_matches", matches),
            create_df(
                spark,
                "team_offers",
                [(n, name, None, None) for n, name in enumerate(expected_club_ids)],
            ),
        )
    assert (
        dict(
            identities_df.where("source = 'offers'").select("name", "club_id").collect()
        )
        == expected_club_ids
    )
    assert 0 < count_shuffle_records(stages) < 2 * sum(map(len, clubs))


def test_lake_copy_and_validation_parallelism_scales_with_row_count(
    spark, tmp_path, monkeypatch
):
    lake_rows = build_lake_rows([(n, 1) for n in range(4000)])
    data_dir = write_tables(tmp_path, lake_docs=lake_rows, sheet_rows=[])
    monkeypatch.setattr("touchline.operators.lineage.ROWS_PER_TASK", 200)
    with stages_run(spark) as stages:
        totals = collect_row_counts(queries.lake_append(spark, data_dir))
    assert totals == to_multiset([("existing", 4000, 1, 1, 4000, None)])
    large_stages = [
        s for s in stages if max(s.outputRecords(), s.shuffleReadRecords()) >= 4000
    ]
    assert len(large_stages) == 2 and all(
        stage.numTasks() >= 20 for stage in large_stages
    )


def test_key_count_parallelism_scales_with_document_count(spark, monkeypatch):
    load = [*((n, 1) for n in range(4000)), (7, 2), *[(9, 1)] * 1000]
    lake_df = create_df(spark, "lake_docs", build_lake_rows(load, [(7, 1), (9, 1)]))
    monkeypatch.setattr("touchline.operators.lineage.ROWS_PER_TASK", 200)
    monkeypatch.setattr(batches, "_PROBE_RATE", 5, raising=False)
    with stages_run(spark) as stages:
        actual = collect_row_counts(
            batches.key_violations(lake_df).select(
                "first_id", "home_team", "n_documents"
            )
        )
    assert actual == to_multiset([(7, "Club 7", 2), (9, "Club 9", 1001)])
    count_stages = [stage for stage in stages if stage.shuffleReadRecords() >= 4000]
    assert count_stages and all(stage.numTasks() >= 25 for stage in count_stages)
