"""Streaming results match batch results regardless of micro-batch splits, restarts or replays."""

from __future__ import annotations

import os
import time
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import col

from tests import builders, by_hand
from tests.support import (
    assert_matches_reference,
    to_multiset,
    get_reference_rows,
    collect_row_counts,
)
from touchline.plans.lake.ingest import summarize_landed_files
from touchline.sources.layouts import DELIVERIES
from touchline.sources.tables import read_table, stream_table, table_path
from touchline.sources.warehouse import Transaction, Table, Warehouse
from touchline.streaming import deliveries, files, lake, results
from touchline.streaming.summaries import MAX_APPENDS, AggregateTable


class StreamingHarness:
    """Add files to a source table one at a time and run a streaming job until it catches up."""

    def __init__(self, warehouse, table, job):
        self.warehouse = warehouse
        self.table = table
        self.job = job
        self.data_dir = Path(warehouse.root).parent / "inbox"
        self.folder = Path(table_path(self.data_dir, table))
        self.folder.mkdir(parents=True)

    def deliver(self, rows):
        pq.write_table(
            rows, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def run(self):
        spark = self.warehouse.spark
        stream = stream_table(spark, self.data_dir, self.table, files_per_trigger=1)
        self.job(Warehouse(spark, self.warehouse.root), stream).awaitTermination()


@pytest.fixture
def stream_with_crashes(warehouse, awkward_dir, monkeypatch):
    """Stream a table in three chunks, crashing just after one publish and just before another."""
    original_publish = Transaction.publish

    def crash_before_publish(txn):
        raise OSError("crash staged for the test")

    def crash_after_publish(txn):
        original_publish(txn)
        crash_before_publish(txn)

    def run_stream(table, job):
        harness = StreamingHarness(warehouse, table, job)
        rows = pq.read_table(table_path(awkward_dir, table))
        chunk_size = len(rows) // 3 + 1
        for n, failing_publish in enumerate(
            (crash_after_publish, crash_before_publish)
        ):
            harness.deliver(rows.slice(n * chunk_size, chunk_size))
            monkeypatch.setattr(Transaction, "publish", failing_publish)
            with pytest.raises(StreamingQueryException, match="crash staged"):
                harness.run()
        monkeypatch.undo()
        harness.deliver(rows.slice(0, 0))
        harness.deliver(rows.slice(2 * chunk_size))
        harness.run()

    return run_stream


@pytest.mark.parametrize(
    ("definition", "source", "job", "result"),
    [
        (
            "stream_dedup_rows",
            "sheet_rows",
            deliveries.store_unique_rows,
            deliveries.UNIQUE_ROWS,
        ),
        ("stream_load_monitor", "lake_docs", lake.monitor_loads, lake.DAILY_LOADS),
        (
            "stream_standings",
            "sheet_rows",
            results.track_standings,
            results.live_standings,
        ),
        (
            "stream_overdue_results",
            "sheet_rows",
            results.track_overdue_results,
            results.overdue_results,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_job_matches_reference(
    stream_with_crashes, warehouse, awkward_dir, definition, source, job, result
):
    stream_with_crashes(source, job)
    result_df = (
        warehouse.read(result) if isinstance(result, Table) else result(warehouse)
    )
    assert_matches_reference(result_df, definition, awkward_dir)


def test_upload_sessions_match_reference(stream_with_crashes, warehouse, awkward_dir):
    stream_with_crashes("sheet_rows", deliveries.track_upload_sessions)
    assert_matches_reference(
        deliveries.read_upload_sessions(warehouse),
        "stream_upload_sessions",
        awkward_dir,
    )


def test_break_even_matches_reference(
    spark, stream_with_crashes, warehouse, awkward_dir
):
    offers = read_table(spark, awkward_dir, "team_offers")
    stream_with_crashes(
        "league_matches", lambda *args: results.track_break_even(*args, offers)
    )
    assert_matches_reference(
        results.read_break_even(warehouse), "stream_break_even", awkward_dir
    )


def test_upserts_matches_and_quarantines_invalid_documents(
    stream_with_crashes, warehouse, awkward_dir
):
    stream_with_crashes("lake_docs", lake.upsert_matches)
    assert_matches_reference(
        lake.read_live_matches(warehouse), "stream_upsert_matches", awkward_dir
    )
    quarantined = (
        warehouse.read(lake.QUARANTINED_DOCUMENTS).dropna().select("id", "reason")
    )
    assert collect_row_counts(quarantined) == to_multiset(
        (row["id"], "malformed" if row["malformed"] else "incomplete_key")
        for row in get_reference_rows("typed_cells", awkward_dir)
        if row["origin"] == "lake" and (row["malformed"] or not row["complete"])
    )


@pytest.mark.parametrize(
    ("table", "model"), [("workbook_files", "LEAGUE"), ("offer_files", "INVEST")]
)
def test_ingests_each_file_exactly_once(
    spark, stream_with_crashes, warehouse, awkward_dir, table, model
):
    stream_with_crashes(table, lambda *args: files.ingest_files(*args, model))
    document_counts = Counter()
    null_counts = Counter()
    for file_id, _, document in by_hand.get_ingested_documents(awkward_dir, table):
        document_counts[file_id] += 1
        null_counts[file_id] += list(document.values()).count(None)
    expected = [
        (model, file_id, n, null_counts[file_id], 1)
        for file_id, n in document_counts.items()
    ]
    assert collect_row_counts(summarize_landed_files(warehouse)) == to_multiset(
        expected
    )
    assert (
        warehouse.read(DELIVERIES).count()
        == read_table(spark, awkward_dir, table).count()
    )


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        stream_table(spark, tmp_path, "sheet_rows")


def test_ingests_file_with_old_modification_time(warehouse):
    harness = StreamingHarness(warehouse, "sheet_rows", deliveries.store_unique_rows)
    for row_id, mtime in enumerate([time.time(), 86_400]):
        harness.deliver(build_feed_rows((row_id, builders.START, None)))
        os.utime(harness.folder / f"{row_id}.parquet", (mtime, mtime))
        harness.run()
    assert warehouse.read(deliveries.UNIQUE_ROWS).count() == 2


def test_stale_checkpoint_raises(warehouse):
    txn = warehouse.begin()
    txn.marks["unique_rows"] = 5
    txn.publish()
    harness = StreamingHarness(warehouse, "sheet_rows", deliveries.store_unique_rows)
    harness.deliver(build_feed_rows((1, builders.START, None)))
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        harness.run()


def test_aggregates_are_compacted_only_after_max_appends(spark, warehouse):
    table = Table("counts", "key int, n bigint", {"half": lambda: col("key") % 2})
    aggregates = AggregateTable(table, {"n": "sum(n)"}, max_appends=2)
    write_counts = []
    for keys in ([0, 1], [1], [1, 3], [1]):
        txn = warehouse.begin()
        aggregates.add(
            txn, builders.create_df(spark, table.schema, [(key, 1) for key in keys])
        )
        txn.publish()
        write_counts.append(
            [len(txn.folders(table)[f"half={half}"]) for half in (0, 1)]
        )
    assert write_counts == [[1, 1], [1, 2], [1, 1], [1, 2]]
    assert collect_row_counts(
        aggregates.read(txn, ["half=0", "half=1"])
    ) == to_multiset([(0, 1), (1, 4), (3, 1)])


def count_rows_written(warehouse):
    parquet_files = Path(warehouse.root).glob("*/write=*/**/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in parquet_files)


@pytest.mark.parametrize(
    ("source", "job", "n_batches"),
    [
        ("lake_docs", lake.upsert_matches, 20),
        ("sheet_rows", results.track_standings, 2),
        ("sheet_rows", results.track_overdue_results, 2),
        ("league_matches", results.track_break_even, 2),
    ],
)
def test_small_batches_do_not_rewrite_large_state(
    warehouse, given_dir, source, job, n_batches
):
    if job is results.track_break_even:
        job = partial(job, offers=read_table(warehouse.spark, given_dir, "team_offers"))
    harness = StreamingHarness(warehouse, source, job)
    rows = pq.read_table(table_path(given_dir, source))
    if job is lake.upsert_matches:
        date_cell = builders.format_date_cell(date(2021, 1, 30))
        cells = (
            [date_cell, f"Team {n} (1)", "1-0", None, f"Team {-n} (1)"]
            for n in range(30_000)
        )
        documents = enumerate(
            builders.build_match_document("2020-21", row) for row in cells
        )
        single_month_rows = [
            (n, "b", document, builders.START, "LEAGUE") for n, document in documents
        ]
        rows = builders.build_arrow_table(source, single_month_rows)
    harness.deliver(rows)
    harness.run()
    before = count_rows_written(warehouse)
    for n in range(n_batches):
        harness.deliver(rows.slice(len(rows) - 5 * (n + 1), 5))
    harness.run()
    assert 0 < count_rows_written(warehouse) - before <= 5 * 5 * n_batches < before / 50
    partitions = warehouse.begin().folders(lake.LIVE_MATCHES).values()
    assert all(len(writes) <= MAX_APPENDS for writes in partitions)


def build_feed_rows(*rows):
    """Build feed rows for one match on 30 January 2021 from (id, timestamp, final score) tuples."""
    date_cell = builders.format_date_cell(date(2021, 1, 30))
    feed_rows = [
        (
            row_id,
            timestamp,
            "a.xlsx",
            "2020-21",
            "1",
            date_cell,
            "A (1)",
            final_score,
            None,
            "B (1)",
            None,
        )
        for row_id, timestamp, final_score in rows
    ]
    return builders.build_arrow_table("sheet_rows", feed_rows)


def test_overdue_flag_is_set_after_deadline_then_updated_and_cleared(warehouse):
    harness = StreamingHarness(warehouse, "sheet_rows", results.track_overdue_results)
    deadline = datetime(2021, 2, 2, tzinfo=UTC)
    steps = [
        ((1, deadline, None), []),
        ((2, deadline + timedelta(microseconds=1), "unreadable"), ["missing"]),
        ((3, deadline + timedelta(days=60), "1-0"), ["late"]),
        ((4, deadline, "1-0"), []),
    ]
    for row, expected_statuses in steps:
        harness.deliver(build_feed_rows(row))
        harness.run()
        flags = results.overdue_results(warehouse).collect()
        assert [flag.status for flag in flags] == expected_statuses


def test_late_row_merges_sessions_across_month_boundary(warehouse):
    harness = StreamingHarness(
        warehouse, "sheet_rows", deliveries.track_upload_sessions
    )
    month_start = datetime(2021, 2, 1, tzinfo=UTC)
    first, middle, last = (
        (n, month_start + n * deliveries.SESSION_GAP, None) for n in (-1, 0, 1)
    )
    for rows, expected_sizes in (([first, last], [1, 1]), ([middle, first], [3])):
        harness.deliver(build_feed_rows(*rows))
        harness.run()
        assert [
            row.n_rows for row in deliveries.read_upload_sessions(warehouse).collect()
        ] == expected_sizes
