"""Check physical plan properties that result comparisons on small datasets would miss."""

from __future__ import annotations

import pytest

from tests.support import get_executed_plan, settings
from tests.test_definitions import QUERIES_WITH_REFERENCE_SQL
from touchline.plans.curated import queries as curated
from touchline.plans.lake import queries as lake
from touchline.plans.league import queries as league
from touchline.plans.quality import queries as quality
from touchline.plans.sponsorship import queries as sponsorship

REPORT_NAMES = [
    n
    for n, q in QUERIES_WITH_REFERENCE_SQL.items()
    if q.__module__ in (league.__name__, sponsorship.__name__)
]


@pytest.fixture
def pinned_plans(spark, monkeypatch):
    """Capture each checkpointed DataFrame's plan, which is truncated from downstream plans."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return plans


def test_standings_use_one_column_pruned_scan_and_one_shuffle(spark, given_dir):
    plan = get_executed_plan(league.season_standings(spark, given_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "half_score" not in plan and "partial_sum" in plan


def test_table_function_pushes_down_season_filter(spark, given_dir):
    league.season_standings(spark, given_dir)
    assert "EqualTo(season,2023-24)" in get_executed_plan(
        spark.sql("SELECT * FROM season_table('2023-24')")
    )


def test_best_investment_scans_matches_once_and_is_sorted(
    spark, cluster_like, given_dir
):
    report_df = sponsorship.best_investment(spark, given_dir)
    plan = get_executed_plan(report_df)
    assert plan.count("FileScan") == 2 and "ReusedExchange" in plan
    assert plan.count(", Partial") == 2
    seasons = [row.season for row in report_df.collect()]
    assert seasons == sorted(seasons)


def test_match_quality_audit_has_no_shuffle(spark, given_dir):
    assert "Exchange" not in get_executed_plan(
        quality.match_quality_audit(spark, given_dir)
    )


def test_season_lookup_filters_before_aggregating(spark, given_dir):
    plan = get_executed_plan(league.season_lookup(spark, given_dir))
    assert plan.index("partial_sum") < plan.index("LeftSemi")


def test_full_load_checkpoints_each_model_once(spark, given_dir, pinned_plans):
    spark.sparkContext.setJobGroup("full load", "")
    try:
        curated.full_load(spark, given_dir).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(pinned_plans) == 2
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("full load")) <= 27


def test_ingested_documents_are_read_without_shuffle(spark, given_dir):
    assert "Exchange" not in get_executed_plan(
        lake.ingest_offer_files(spark, given_dir)
    )


def test_upsert_scans_target_scores_once(spark, given_dir, pinned_plans):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(curated.upsert_matches(spark, given_dir))
    assert "Join" not in plan
    assert "".join([*pinned_plans, plan]).count("half_score_home:int") == 1


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_reports_avoid_python_udfs_and_non_equi_joins(
    spark, cluster_like, awkward_dir, pinned_plans, name
):
    plan = get_executed_plan(
        QUERIES_WITH_REFERENCE_SQL[name](spark, awkward_dir)
    ) + "".join(pinned_plans)
    assert "FileScan" in plan
    assert not [node for node in ("Python", "Cartesian", "NestedLoop") if node in plan]
