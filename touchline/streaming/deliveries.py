"""Streaming jobs that deduplicate the row feed and group its rows into upload sessions."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.instants import to_utc_date
from touchline.operators.joins import broadcast_if_small, lookup
from touchline.operators.lineage import checkpoint
from touchline.schemas import SHEET_ROWS
from touchline.sources.layouts import month_partition
from touchline.sources.warehouse import (
    Transaction,
    Table,
    Warehouse,
    parse_partition_periods,
)
from touchline.streaming.runner import start_job
from touchline.streaming.summaries import append_and_compact

SESSION_GAP = timedelta(minutes=30)

_GAP_MICROS = SESSION_GAP // timedelta(microseconds=1)
_SESSION_KEY = ("workbook", "first_received", "last_received")


def _timestamp_month_partition(instant: str, shift_micros: int = 0) -> Column:
    return month_partition(
        to_utc_date(timestamp_micros(unix_micros(instant) + shift_micros))
    )


_RECEIVED_MONTH_PARTITIONING = {
    "received_month": partial(_timestamp_month_partition, "received_at")
}

UNIQUE_ROWS = Table("unique_rows", SHEET_ROWS, _RECEIVED_MONTH_PARTITIONING)
COUNTED_ROWS = Table(
    "counted_rows", "row_id bigint, received_at timestamp", _RECEIVED_MONTH_PARTITIONING
)
SESSION_SHEETS = Table(
    "session_sheets",
    "workbook string, first_received timestamp, last_received timestamp, sheet string, "
    "n_rows bigint",
    {
        "first_month": partial(_timestamp_month_partition, "first_received"),
        "last_month": partial(_timestamp_month_partition, "last_received"),
    },
)


def _deduplicate_batch(
    change: Transaction, batch: DataFrame, table: Table
) -> DataFrame:
    """Deduplicate the batch by ``row_id`` and drop rows that are already in ``table``.

    A redelivered row keeps its ``received_at``, so only the batch's month partitions are scanned.
    Unlike a streaming ``dropDuplicates``, this needs no unbounded state, and it removes duplicates
    before they are shuffled.
    """
    deduped_df = checkpoint(batch.dropDuplicates(["row_id"]))
    stored_ids = change.read(table, table.partitions_of(deduped_df)).select("row_id")
    duplicate_ids = stored_ids.join(
        broadcast_if_small(deduped_df.select("row_id")), "row_id", "left_semi"
    )
    return deduped_df.join(duplicate_ids, "row_id", "left_anti")


def _append_new_rows(change: Transaction, batch: DataFrame) -> None:
    append_and_compact(
        change, UNIQUE_ROWS, _deduplicate_batch(change, batch, UNIQUE_ROWS)
    )


def store_unique_rows(
    warehouse: Warehouse, sheet_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each ``row_id`` to ``UNIQUE_ROWS`` once, no matter how late a duplicate arrives."""
    return start_job(warehouse, "unique_rows", sheet_rows, _append_new_rows, every)


def _time_bucket(instant: str) -> Column:
    """Floor a timestamp to a ``SESSION_GAP``-wide bucket, so rows in a bucket share a session."""
    micros = unix_micros(instant)
    return (micros - pmod(micros, lit(_GAP_MICROS))).alias("slot")


def _merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge each workbook's intervals that overlap or lie within ``SESSION_GAP`` of each other.

    Intervals are pre-aggregated into time buckets, so a workbook's window partition is bounded by
    elapsed time rather than by its number of rows and sheets.
    """
    bucketed_df = intervals_df.select("*", _time_bucket("first_received"))
    bucket_bounds_df = bucketed_df.groupBy("workbook", "slot").agg(
        F.min("first_received").alias("first"), F.max("last_received").alias("last")
    )
    workbook_window = Window.partitionBy("workbook").orderBy("slot")
    prev_end = F.max("last").over(
        workbook_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("workbook", "session")
    sessions_df = (
        bucket_bounds_df.withColumn(
            "starts", unix_micros("first") - unix_micros(prev_end) > _GAP_MICROS
        )
        .withColumn("session", count_if("starts").over(workbook_window))
        .select(
            "workbook",
            "slot",
            F.min("first").over(session_window).alias("first_received"),
            F.max("last").over(session_window).alias("last_received"),
        )
    )
    sheets_df = bucketed_df.drop("first_received", "last_received")
    return (
        lookup(sheets_df, sessions_df, ["workbook", "slot"])
        .groupBy(*_SESSION_KEY, "sheet")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _update_sessions(change: Transaction, batch: DataFrame) -> None:
    events_df = batch.select("row_id", "received_at", "workbook", "sheet")
    new_rows_df = checkpoint(_deduplicate_batch(change, events_df, COUNTED_ROWS))
    append_and_compact(change, COUNTED_ROWS, new_rows_df)
    new_intervals_df = new_rows_df.groupBy(
        "workbook", "sheet", _time_bucket("received_at")
    ).agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        count("*").alias("n_rows"),
    )
    month_bounds = array(
        _timestamp_month_partition("received_at", -_GAP_MICROS),
        _timestamp_month_partition("received_at", _GAP_MICROS),
    )
    months = [
        month
        for (month,) in new_rows_df.select(explode(month_bounds)).distinct().collect()
    ]
    if not months:
        return
    affected_partitions = []
    for partition in change.folders(SESSION_SHEETS):
        first_month, last_month = parse_partition_periods(partition)
        if any(first_month <= month <= last_month for month in months):
            affected_partitions.append(partition)
    intervals_df = change.read(SESSION_SHEETS, affected_partitions).unionByName(
        new_intervals_df.drop("slot")
    )
    change.replace(SESSION_SHEETS, _merge_sessions(intervals_df), affected_partitions)


def track_upload_sessions(
    warehouse: Warehouse, sheet_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize the row feed into ``SESSION_SHEETS``; a late row can merge two sessions."""
    return start_job(warehouse, "upload_sessions", sheet_rows, _update_sessions, every)


def read_upload_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the upload sessions found so far, with their row and sheet counts."""
    return (
        warehouse.read(SESSION_SHEETS)
        .groupBy(*_SESSION_KEY)
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_sheets"))
    )
