"""Check that each query with a reference SQL definition returns the same rows as that SQL."""

from __future__ import annotations

import inspect

import pytest

from tests.support import assert_matches_reference, get_reference_rows
from touchline.definitions import list_definition_names
from touchline.plans.curated import queries as curated
from touchline.plans.lake import queries as lake
from touchline.plans.league import queries as league
from touchline.plans.quality import queries as quality
from touchline.plans.sponsorship import queries as sponsorship
from touchline.streaming import queries as streaming

QUERIES_WITH_REFERENCE_SQL = {
    name: query
    for module in (lake, curated, league, sponsorship, quality, streaming)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in list_definition_names()
}


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_reference(
        QUERIES_WITH_REFERENCE_SQL[name](spark, data_dir), name, data_dir
    )


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_dir):
    assert [
        name
        for name in QUERIES_WITH_REFERENCE_SQL
        if not get_reference_rows(name, awkward_dir)
    ] == []


@pytest.mark.parametrize("as_bulk_load", [False, True])
def test_refresh_matches_reference_sql_ignoring_generated_ids(
    spark, data_dir, monkeypatch, as_bulk_load
):
    if as_bulk_load:
        monkeypatch.setattr("touchline.operators.joins.MAX_BROADCAST_BYTES", -1)
    curated_df = curated.refresh_curated(spark, data_dir)
    assert_matches_reference(curated_df.drop("id"), "refreshed_tables", data_dir)
    assert (
        curated_df.select("entity", "id").dropna().distinct().count()
        == curated_df.count()
    )
