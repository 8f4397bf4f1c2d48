"""Tests for cluster conditions: task retries, and skewed keys that hold a third of the rows."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, explode, lit, sequence

from tests.support import (
    assert_matches_reference,
    get_executed_plan,
    collect_row_counts,
    settings,
)
from touchline.plans.curated import tables
from touchline.plans.curated.feed import merge_feed
from touchline.plans.lake.ingest import append_batch, land_files
from touchline.plans.league.form import rolling_form
from touchline.plans.league.ranking import season_rank
from touchline.plans.quality.matches import stale_fixtures
from touchline.schemas import INVEST, LEAGUE
from touchline.sources.layouts import DELIVERIES, LAKE, MATCHES
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse


@pytest.fixture
def flaky(spark, tmp_path):
    """Makes every task that reads a frame die, staged for the test, after its first rows."""
    failure_marker_dir = tmp_path / "deaths"
    failure_marker_dir.mkdir()

    def fail_first_attempt(batches):
        task = TaskContext.get()
        for batch in batches:
            yield batch
            if task.attemptNumber() == 0:
                (failure_marker_dir / str(task.taskAttemptId())).touch()
                raise OSError("executor loss staged for the test")

    spark.sparkContext.setLogLevel("OFF")
    yield lambda df: df.repartition(3).mapInArrow(fail_first_attempt, df.schema)
    spark.sparkContext.setLogLevel("ERROR")
    assert any(failure_marker_dir.iterdir())


def test_ranks_are_correct_after_task_retries(spark, cluster_like, flaky, awkward_dir):
    matches = flaky(read_table(spark, awkward_dir, "league_matches"))
    assert_matches_reference(season_rank(matches), "season_rank", awkward_dir)


def test_retried_append_writes_each_row_once_with_unique_id(
    spark, warehouse, flaky, given_dir
):
    documents = read_table(spark, given_dir, "lake_docs").select("document")
    txn = warehouse.begin()
    append_batch(txn, flaky(documents), LEAGUE)
    txn.publish()
    lake = warehouse.read(LAKE)
    assert collect_row_counts(lake.select("document")) == collect_row_counts(documents)
    assert lake.select("id").distinct().count() == documents.count()
    assert lake.select("id_file", "timestamp_inserted").distinct().count() == 1


def test_retried_ingestion_matches_recorded_document_counts(
    spark, warehouse, flaky, given_dir
):
    txn = warehouse.begin()
    land_files(txn, flaky(read_table(spark, given_dir, "offer_files")), INVEST)
    txn.publish()
    recorded_counts = (
        warehouse.read(DELIVERIES)
        .where("problem IS NULL")
        .select("id_file", "n_documents")
    )
    assert collect_row_counts(
        warehouse.read(LAKE).groupBy("id_file").count()
    ) == collect_row_counts(recorded_counts)


def test_retried_merge_matches_merge_without_failures(
    spark, flaky, awkward_dir, tmp_path
):
    matches, feed = (
        read_table(spark, awkward_dir, n) for n in ("league_matches", "sheet_rows")
    )
    baseline, retried = (
        Warehouse(spark, tmp_path / name) for name in ("calm", "troubled")
    )
    merge_feed(tables.import_tables(baseline, matches), feed)
    merge_feed(retried, flaky(feed), base=flaky(matches))
    merged = retried.read(MATCHES)
    assert collect_row_counts(merged.drop("id")) == collect_row_counts(
        baseline.read(MATCHES).drop("id")
    )
    assert merged.select("id").distinct().count() == merged.count()


@pytest.mark.parametrize("report", [rolling_form, stale_fixtures])
def test_skewed_join_key_is_split_across_tasks(spark, given_dir, report):
    matches = read_table(spark, given_dir, "league_matches")
    stale_match = matches.where(col("id") == stale_fixtures(matches).first().id)
    duplicates = stale_match.withColumn("id", explode(sequence(lit(-8000), lit(-1))))
    skewed = matches.union(duplicates).repartition(8)
    expected = collect_row_counts(report(skewed))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 200,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        result = report(skewed)
        assert (
            "skew=true" in get_executed_plan(result)
            and collect_row_counts(result) == expected
        )
