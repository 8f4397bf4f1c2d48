"""Compaction of the lake's many small appended files into a few clustered files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, trunc, xxhash64

from touchline.functions.instants import to_utc_date
from touchline.sources.layouts import LAKE
from touchline.sources.warehouse import Table, Warehouse, writes_of


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain exactly the original rows."""


def _checksum(df: DataFrame) -> Row:
    return df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))
    ).first()


def compact_partitions(
    warehouse: Warehouse, table: Table = LAKE, partitions: Collection[str] | None = None
) -> list[str]:
    """Compact ``partitions``, by default those written more than once, and return their names.

    The transaction is committed only if the new files match the original row count and checksum.
    """
    txn = warehouse.begin()
    if partitions is None:
        partition_paths = txn.folders(table).items()
        partitions = [
            name for name, paths in partition_paths if len(writes_of(paths)) > 1
        ]
    if not partitions:
        return []
    original_df = txn.read(table, partitions)
    txn.replace(table, original_df, partitions)
    expected = _checksum(original_df)
    actual = _checksum(txn.read(table, partitions))
    if actual != expected:
        raise CompactionError(f"{table.name}: expected {expected}, wrote {actual}")
    txn.publish()
    return sorted(partitions)


def monthly_volume(lake: DataFrame) -> DataFrame:
    """Count the documents, batches and characters loaded per model and UTC month."""
    month = trunc(to_utc_date(col("timestamp_inserted")), "month").alias("load_month")
    return lake.groupBy("model", month).agg(
        count("*").alias("n_documents"),
        count_distinct("id_file").alias("n_batches"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(length("document")).alias("n_characters"),
    )
