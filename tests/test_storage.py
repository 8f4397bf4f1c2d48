"""Tests for warehouse storage, compaction, exports and the SQL interface."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, input_file_name, lit, raise_error, when

from tests.builders import create_df
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_reference,
    get_reference_rows,
    get_executed_plan,
    collect_row_counts,
    settings,
)
from touchline.plans.curated import cleanup, feed, tables
from touchline.plans.curated.refresh import refresh
from touchline.plans.lake.compaction import (
    CompactionError,
    compact_partitions,
    monthly_volume,
)
from touchline.plans.lake.history import LoadHistory
from touchline.plans.lake.parsing import MATCH_MODEL, MODELS
from touchline.plans.lake.retention import batch_retention
from touchline.plans.league import export, serving
from touchline.plans.sponsorship import queries as sponsorship
from touchline.schemas import LEAGUE
from touchline.sources.layouts import LAKE, MATCHES, OFFERS, STANDINGS
from touchline.sources.tables import read_table, read_typed_tables
from touchline.sources.warehouse import Transaction


@pytest.fixture
def matches(spark, awkward_dir):
    return read_table(spark, awkward_dir, "league_matches")


@pytest.fixture
def fragmented(spark, warehouse, awkward_dir):
    txn = warehouse.begin()
    for split_df in read_table(spark, awkward_dir, "lake_docs").randomSplit(
        [1.0] * 3, seed=1
    ):
        txn.append(LAKE, split_df)
    txn.publish()
    return warehouse


def test_stale_transaction_cannot_publish(spark, warehouse, awkward_dir):
    _, offers = read_typed_tables(spark, awkward_dir)
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.append(OFFERS, offers)
    second_txn.append(OFFERS, offers.limit(1))
    assert warehouse.read(OFFERS).isEmpty()
    first_txn.publish()
    with pytest.raises(FileExistsError):
        second_txn.publish()
    assert collect_row_counts(warehouse.read(OFFERS)) == collect_row_counts(offers)
    assert len(warehouse.unused_folders(OFFERS)) == 1


def test_hot_key_is_written_by_multiple_tasks(spark, cluster_like, warehouse):
    hot_key_rows = [(n, "2023-24", None, None, None, 0, 0, 0, 0) for n in range(3000)]
    tables.import_tables(warehouse, create_df(spark, "league_matches", hot_key_rows))
    rows_per_file = warehouse.read(MATCHES).groupBy(input_file_name()).count().collect()
    assert (
        sum(n for _, n in rows_per_file) == 3000
        and max(n for _, n in rows_per_file) < 1000
    )


def test_lookups_prune_partitions(warehouse, matches):
    tables.import_tables(warehouse, matches)
    assert collect_row_counts(
        warehouse.read(MATCHES).drop("winner")
    ) == collect_row_counts(matches)
    for path in Path(warehouse.root).glob("matches/*/*/*/*.parquet"):
        if "season_year=2023" not in path.parts and "match_year=2021" not in path.parts:
            path.write_bytes(b"spoilt for the test: reading this file would fail")
    season_matches = tables.read_season_matches(warehouse, "2023-24")
    january_matches = tables.read_matches_between(
        warehouse, date(2021, 1, 1), date(2021, 1, 31)
    )
    assert season_matches.count() == matches.where("season = '2023-24'").count()
    assert (
        january_matches.count()
        == matches.where("trunc(match_date, 'month') = '2021-01-01'").count()
    )
    assert "EqualTo(season,2023-24)" in get_executed_plan(season_matches)


def test_compaction_reduces_file_count_and_preserves_rows(
    spark, fragmented, awkward_dir
):
    n_files = len(fragmented.read(LAKE).inputFiles())
    assert compact_partitions(fragmented) and not compact_partitions(fragmented)
    lake = fragmented.read(LAKE)
    assert len(lake.inputFiles()) < n_files
    for file in lake.inputFiles():
        load_times = pq.read_table(file)["timestamp_inserted"].to_pylist()
        assert load_times == sorted(load_times)
    assert collect_row_counts(lake) == collect_row_counts(
        read_table(spark, awkward_dir, "lake_docs")
    )
    assert_matches_reference(monthly_volume(lake), "monthly_volume", awkward_dir)


@pytest.mark.parametrize("compacted", [False, True])
def test_refresh_reads_only_partitions_of_latest_batch(
    spark, warehouse, given_dir, compacted
):
    latest_ids = [
        r["id"]
        for r in get_reference_rows("latest_batch", given_dir)
        if r["model"] == LEAGUE
    ]
    backdated_ts = when(col("id") == latest_ids[0], lit("2015-06-01").cast("timestamp"))
    lake = read_table(spark, given_dir, "lake_docs")
    txn = warehouse.begin()
    lake = lake.withColumn(
        "timestamp_inserted", backdated_ts.otherwise(lake.timestamp_inserted)
    )
    for remainder in (0, 1):
        txn.append(LAKE, lake.where(col("id") % 2 == remainder))
    txn.publish()
    assert not compacted or compact_partitions(warehouse)

    batch_partitions = {f"model_group=LEAGUE/load_year={year}" for year in (2015, 2024)}
    for path in Path(warehouse.root).glob("lake/*/*/*/*.parquet"):
        if "/".join(path.parts[-3:-1]) not in batch_partitions:
            path.write_bytes(b"spoilt for the test: reading this file would fail")
    batch = refresh(warehouse, models=[MATCH_MODEL]).batches[MATCH_MODEL]
    assert sorted(row.id for row in batch.collect()) == sorted(latest_ids)


def test_small_merges_rewrite_individual_files_and_preserve_clustering(
    spark, warehouse
):
    def build_match_row(n, goals):
        return (
            n,
            f"2023 {n % 50}",
            date(2023, 1 + n % 12, 1),
            f"A{n}",
            "B",
            0,
            0,
            goals,
            0,
        )

    initial_matches = create_df(
        spark, "league_matches", [build_match_row(n, 0) for n in range(2000)]
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        tables.import_tables(warehouse, initial_matches)
    for n in range(10):
        txn = warehouse.begin()
        upserts = create_df(
            spark,
            "league_matches",
            [build_match_row(7 * n, 1), build_match_row(5000 + n, 1)],
        )
        assert tables.merge_into(txn, MATCH_MODEL, upserts).count() < 600
        txn.publish()
    stored = warehouse.read(MATCHES)
    totals = stored.selectExpr(
        "count(*)", "count(DISTINCT id)", "sum(final_score_home)"
    ).first()
    assert totals == (2010, 2010, 20)
    for file in stored.inputFiles():
        sort_keys = [
            (row["season"], row["match_date"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_compaction_that_loses_rows_is_not_published(fragmented, monkeypatch):
    original_replace = Transaction.replace
    version = fragmented.version()

    def replace_with_row_loss(txn, table, rows, partitions):
        original_replace(txn, table, rows.limit(9), partitions)

    monkeypatch.setattr(Transaction, "replace", replace_with_row_loss)
    with pytest.raises(CompactionError):
        compact_partitions(fragmented)
    assert fragmented.version() == version


def test_merge_feed_is_idempotent(spark, warehouse, matches, awkward_dir):
    sheet_rows = read_table(spark, awkward_dir, "sheet_rows")
    feed.merge_feed(tables.import_tables(warehouse, matches), sheet_rows)
    after_first_merge = collect_row_counts(warehouse.read(MATCHES))
    quarantined = warehouse.read(feed.QUARANTINED_ROWS)
    feed.merge_feed(warehouse, sheet_rows)
    assert collect_row_counts(warehouse.read(MATCHES)) == after_first_merge
    assert quarantined.drop("reason").exceptAll(sheet_rows).isEmpty()
    assert collect_row_counts(quarantined.select("row_id", "reason")) == Counter(
        (row["id"], "malformed" if row["malformed"] else "incomplete_key")
        for row in get_reference_rows("typed_cells", awkward_dir)
        if row["origin"] == "feed" and (row["malformed"] or not row["complete"])
    )


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.tag)
def test_replaying_retained_batches_matches_full_replay(spark, given_dir, model):
    def replay_documents(documents):
        return collect_row_counts(
            LoadHistory.of(documents, model).replay().select(*model.key, *model.values)
        )

    lake = read_table(spark, given_dir, "lake_docs").where(col("model") == model.tag)
    batches = batch_retention(lake)
    assert not batches.where("status = 'superseded'").isEmpty()
    retained_documents = lake.join(
        batches.where("status = 'needed'"), "id_file", "left_semi"
    )
    assert replay_documents(retained_documents) == replay_documents(lake)


def test_deduplication_is_idempotent(warehouse, matches):
    assert not cleanup.deduplicate_matches(warehouse, matches).isEmpty()
    assert cleanup.deduplicate_matches(warehouse).isEmpty()


def test_standings_view_includes_appended_files(spark, matches, awkward_dir, tmp_path):
    path = str(tmp_path / "matches")
    matches.where("id < 1000").write.parquet(path)
    serving.register_standings(spark, serving.parquet_table_name(path))
    assert not spark.table("season_standings").isEmpty()
    matches.where("id >= 1000").write.parquet(path, mode="append")
    assert_matches_reference(
        spark.sql("SELECT * FROM season_standings"), "season_standings", awkward_dir
    )
    for label in ("Cup's", "2023-24 ", "' OR 1=1 --"):
        standings = spark.sql("SELECT * FROM season_table(:label)", {"label": label})
        assert collect_row_counts(standings) == collect_row_counts(
            serving.season_table(matches, label)
        )


def test_rerun_overwrites_investment_returns_table(spark, given_dir, awkward_dir):
    for data_dir in (given_dir, awkward_dir):
        sponsorship.investment_returns(spark, data_dir)
        assert_matches_reference(
            spark.table("investment_returns"), "investment_returns", data_dir
        )


@pytest.mark.parametrize(
    "label", ["2022-23 É, 100%", "Cup's", "a:b=*[1]{x}", "unknown"]
)
def test_repeated_export_supersedes_previous_export(spark, matches, tmp_path, label):
    (path,) = {export.export_season(matches, f"\t{label} ", tmp_path) for _ in range(2)}
    assert collect_row_counts(export.read_export(spark, path)) == collect_row_counts(
        serving.season_table(matches, label)
    )
    (part_file,) = Path(path).glob("part-*.csv")
    assert part_file.read_text().splitlines()[0].split(",") == STANDINGS.columns
    assert len(list(tmp_path.glob("_superseded/*/*/part-*.csv"))) == 1


def test_exports_season_with_long_label(spark, matches, tmp_path):
    label = "2016-17 Orvadal Regional Cup North"
    relabeled = matches.withColumn("season", lit(label))
    exported = collect_row_counts(
        export.read_export(spark, export.export_season(relabeled, label, tmp_path))
    )
    assert exported and exported == collect_row_counts(
        serving.season_table(relabeled, label)
    )


def test_failed_export_preserves_previous_export(spark, matches, tmp_path):
    path = export.export_season(matches, "2017", tmp_path)
    failing_df = matches.withColumn(
        "final_score_home", raise_error("staged for the test").cast("int")
    )
    with pytest.raises(SparkRuntimeException):
        export.export_season(failing_df, "2017", tmp_path)
    assert collect_row_counts(export.read_export(spark, path)) == collect_row_counts(
        serving.season_table(matches, "2017")
    )


@pytest.mark.parametrize("label", [None, "", " \t", "../up", "a\\b", "a\nb"])
def test_invalid_label_raises_and_writes_nothing(matches, tmp_path, label):
    with pytest.raises(export.InvalidLabel):
        export.export_season(matches, label, tmp_path)
    assert not list(tmp_path.iterdir())


def test_export_does_not_overwrite_unrelated_files(matches, tmp_path):
    (tmp_path / "season2017.csv").mkdir()
    unrelated_file = tmp_path / "season2017.csv" / "notes.txt"
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        export.export_season(matches, "2017", tmp_path)
    assert unrelated_file.exists()


def test_export_requests_replace_only_requested_seasons(
    spark, cluster_like, matches, awkward_dir, tmp_path
):
    requests = read_table(spark, awkward_dir, "season_requests")
    outcomes = (
        export.process_export_requests(matches, requests, tmp_path)
        .dropna(subset="n_rows")
        .collect()
    )
    export.process_export_requests(
        matches.limit(0), requests.where("season = '2017'"), tmp_path
    )
    actual = Counter()
    expected = {row.label: row.n_rows for row in outcomes}
    for label in expected:
        for part_file in Path(
            export.find_requested_export(spark, tmp_path, label)
        ).glob("part-*.csv"):
            header, *rows = csv.reader(part_file.read_text().splitlines())
            assert header == STANDINGS.columns
            actual[label] += len(rows)
    assert dict(actual) == {**expected, "2017": 0}
    assert len(list(tmp_path.glob("requested/*/export=*"))) == len(expected) + 1
    assert export.find_requested_export(spark, tmp_path, "never asked for") is None
