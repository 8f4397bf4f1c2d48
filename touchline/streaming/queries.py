"""Queries that run the streaming jobs to completion over the input tables in a directory.

Each writes to a new warehouse in the shared directory and returns the table that it maintains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.tables import read_table, stream_table
from touchline.sources.warehouse import Warehouse
from touchline.streaming import deliveries, lake, results


def _run_job(
    job: Callable[..., StreamingQuery], stream: DataFrame, *tables: DataFrame
) -> Warehouse:
    warehouse = Warehouse.scratch(stream.sparkSession, "stream")
    job(warehouse, stream, *tables).awaitTermination()
    return warehouse


def stream_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the row feed by ``row_id``.

    Duplicates are dropped however late they arrive. Rows with equal cells but different ids are kept.
    """
    rows_df = stream_table(spark, data_dir, "sheet_rows")
    return _run_job(deliveries.store_unique_rows, rows_df).read(deliveries.UNIQUE_ROWS)


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each workbook's rows into upload sessions by arrival time.

    A gap of more than 30 minutes starts a new session. Each session can be processed as one batch.
    """
    rows_df = stream_table(spark, data_dir, "sheet_rows")
    return deliveries.read_upload_sessions(
        _run_job(deliveries.track_upload_sessions, rows_df)
    )


def stream_upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every match document in the lake into the match table.

    Unlike a refresh, this skips no batch and quarantines invalid documents individually. A late
    document fills in missing scores but never overwrites a newer one.
    """
    return lake.read_live_matches(
        _run_job(lake.upsert_matches, stream_table(spark, data_dir, "lake_docs"))
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily load volumes and malformed document counts per model.

    Rows are grouped by the UTC date of their load time, however late they arrive. Unknown models
    are reported as OTHER.
    """
    documents_df = stream_table(spark, data_dir, "lake_docs")
    return _run_job(lake.monitor_loads, documents_df).read(lake.DAILY_LOADS)


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live league standings from the row feed.

    A corrected score retracts the points of the earlier one, and redelivered rows have no effect.
    """
    rows_df = stream_table(spark, data_dir, "sheet_rows")
    return results.live_standings(_run_job(results.track_standings, rows_df))


def stream_overdue_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find announced matches whose result is late or missing.

    A result is due three days after the start of the match date. ``status`` is late or missing.
    """
    rows_df = stream_table(spark, data_dir, "sheet_rows")
    return results.overdue_results(_run_job(results.track_overdue_results, rows_df))


def stream_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sponsorship's net profit and break-even date.

    Returns one row per season and team with a priced offer. A late result can move the date earlier.
    """
    matches_df = stream_table(spark, data_dir, "league_matches")
    offers_df = read_table(spark, data_dir, "team_offers")
    return results.read_break_even(
        _run_job(results.track_break_even, matches_df, offers_df)
    )
