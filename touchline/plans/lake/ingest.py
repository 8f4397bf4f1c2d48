"""Raw ingestion into the lake: one JSON document per row, one batch with load metadata per file.

Ingestion neither validates nor deduplicates. The lake retains the data as delivered, so it can be
reprocessed when the rules change.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    greatest,
    least,
    lit,
    lower,
    lpad,
    map_concat,
    map_filter,
    regexp_replace,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from touchline import schemas
from touchline.functions.documents import count_null_values, to_json_document
from touchline.functions.folding import fold_ascii
from touchline.operators.lineage import partition_count_for_rows
from touchline.plans.lake.parsing import MATCH_HEADERS, prepare_sheet_rows
from touchline.sources.dropped_files import (
    FILE_COLUMNS,
    read_offer_csv_files,
    read_workbooks,
)
from touchline.sources.layouts import DELIVERIES, LAKE
from touchline.sources.warehouse import Transaction, Warehouse

TEAM_HEADERS = (MATCH_HEADERS["team_1"], MATCH_HEADERS["team_2"])
FEED_HEADERS = {"round_text": "Round", **MATCH_HEADERS, "notes": "Notes"}


def workbook_documents(files: DataFrame) -> DataFrame:
    """Return a ``document`` per sheet row, or a ``problem`` for a workbook that yields no rows.

    The sheet name becomes ``season`` and both team cells are folded to ASCII.
    """
    rows = read_workbooks(files, required=TEAM_HEADERS)
    overrides = {header: fold_ascii(col("cells")[header]) for header in TEAM_HEADERS}
    overrides["season"] = col("sheet")
    cells = map_concat(
        map_filter("cells", lambda header, _: ~header.isin(*overrides)),
        *(create_map(lit(header), cell) for header, cell in overrides.items()),
    )
    document = to_json_document(cells).alias("document")
    return rows.select(*FILE_COLUMNS, "row_no", document, "problem", "cause")


def price_list_documents(files: DataFrame) -> DataFrame:
    """Return a ``document`` per CSV record, or a ``problem`` for a file that yields no records."""
    document = to_json_document(col("cells")).alias("document")
    cause = lit(None).cast("string").alias("cause")
    return read_offer_csv_files(files).select(
        *FILE_COLUMNS, "row_no", document, "problem", cause
    )


FILE_READERS = {
    schemas.LEAGUE: workbook_documents,
    schemas.INVEST: price_list_documents,
}


def rows_to_documents(df: DataFrame) -> DataFrame:
    """Serialize each row of any DataFrame as a JSON ``document`` keyed by column name."""
    return df.select(to_json_document(struct("*")).alias("document"))


def feed_to_documents(sheet_rows: DataFrame) -> DataFrame:
    """Convert feed rows to the same documents that equivalent workbook rows would produce."""
    cells = struct(*(col(name).alias(header) for name, header in FEED_HEADERS.items()))
    return prepare_sheet_rows(sheet_rows).select(
        "row_id", to_json_document(cells).alias("document")
    )


def append_batch(
    txn: Transaction,
    documents: DataFrame,
    model: str,
    id_file: str | None = None,
    loaded_at: datetime | None = None,
) -> str:
    """Append all ``documents`` to the lake as one batch, and return its ``id_file``."""
    id_file = id_file or str(uuid.uuid4())
    metadata_cols = {
        "id": lit(None).cast("bigint"),
        "id_file": lit(id_file),
        "timestamp_inserted": lit(loaded_at or datetime.now(UTC)),
        "model": lit(model),
    }
    txn.append(LAKE, documents.select("document").withColumns(metadata_cols))
    return id_file


def _generate_file_uuid() -> Column:
    """Generate a version-8 UUID per file that sorts by ``modified_at`` and then ``file_id``.

    Files ingested together share a load time and ``id_file`` is the load order's tiebreaker, so
    it must follow delivery order. A random timestamp offset gives each run new ids. Within a run
    they depend only on the file, so they are stable across task retries.
    """
    micros = greatest(lit(-(2**53)), least(lit(2**55), unix_micros("modified_at")))
    shifted_micros = micros + 2**53 + secrets.randbits(54)
    unsigned_id = col("file_id").bitwiseXOR(lit(-(2**63)))
    hex_digits = lower(
        concat(lpad(F.hex(shifted_micros), 14, "0"), lpad(F.hex(unsigned_id), 16, "0"))
    )
    return regexp_replace(
        hex_digits, "(.{8})(.{4})(.{3})(.{3})(.{12})", "$1-$2-8$3-8$4-$5"
    )


def land_all_files(
    txn: Transaction, files: Mapping[str, DataFrame], loaded_at: datetime | None = None
) -> DataFrame:
    """Append each model's files to the lake, one batch per file, and log all in ``DELIVERIES``.

    Returns the new lake rows with their source file and ``row_no``. Each file is decoded once and
    written directly to the lake, without shuffling documents.
    """
    is_loadable, loaded_at = col("problem").isNull(), loaded_at or datetime.now(UTC)

    def read_with_metadata(model: str) -> DataFrame:
        metadata_cols = {
            "id": lit(None).cast("bigint"),
            "id_file": when(is_loadable, _generate_file_uuid()),
            "timestamp_inserted": lit(loaded_at),
            "model": lit(model),
        }
        return FILE_READERS[model](files[model]).withColumns(metadata_cols)

    written = txn.append_annotated(
        LAKE, reduce(DataFrame.union, map(read_with_metadata, files)), is_loadable
    )
    deliveries = written.withColumnRenamed("timestamp_inserted", "loaded_at").groupBy(
        "model", *FILE_COLUMNS, "id_file", "loaded_at", "problem", "cause"
    )
    txn.append(DELIVERIES, deliveries.agg(count("id_file").alias("n_documents")))
    return written.where(is_loadable).drop("problem", "cause")


def land_files(
    txn: Transaction, files: DataFrame, model: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Run ``land_all_files`` for the files of a single model."""
    return land_all_files(txn, {model: files}, loaded_at)


def summarize_landed_files(warehouse: Warehouse) -> DataFrame:
    """Count the documents, null values and batches in the lake for each delivered file."""
    batches = (
        warehouse.read(LAKE)
        .groupBy("model", "id_file")
        .agg(
            count("*").alias("n"),
            F.sum(count_null_values(col("document"))).alias("nulls"),
        )
    )
    return (
        batches.join(warehouse.read(DELIVERIES), ["model", "id_file"])
        .groupBy("model", "file_id")
        .agg(
            F.sum("n").alias("n_documents"),
            F.sum("nulls").alias("n_null_values"),
            count("*").alias("n_batches"),
        )
    )


def compute_append_totals(lake: DataFrame, batch_ids: Mapping[str, str]) -> DataFrame:
    """Compute control totals per ``origin``: a label from ``batch_ids``, or ``existing``.

    The totals verify that each append created one batch with one load time and that ids are unique.
    """
    append_no = col("append_no")
    rows = lake.withColumn(
        "append_no", array_position(lit([*batch_ids.values()]), lake.id_file)
    )
    null_count = when(append_no > 0, count_null_values(col("document")))
    totals = (
        rows.groupBy(append_no, "id_file", "timestamp_inserted")
        .agg(count("*").alias("n"), F.sum(null_count).alias("nulls"))
        .groupBy(append_no)
        .agg(
            F.sum("n").alias("n_documents"),
            count_distinct("id_file").alias("n_batches"),
            count_distinct("timestamp_inserted").alias("n_load_times"),
            F.sum("nulls").alias("n_null_values"),
        )
    )
    # Repartition first: ids are nearly all unique, so map-side aggregation would only waste memory.
    by_id = rows.select("id", append_no).repartition(
        partition_count_for_rows(lake.sparkSession, lake.count()), "id"
    )
    id_counts = by_id.groupBy("id").agg(
        count("*").alias("n"), F.min(append_no).alias("append_no")
    )
    unique_id_counts = id_counts.where("n = 1").groupBy(append_no).count()
    return totals.join(unique_id_counts, "append_no", "left").select(
        lit(["existing", *batch_ids])[append_no].alias("origin"),
        "n_documents",
        "n_batches",
        "n_load_times",
        zeroifnull("count").alias("n_unique_ids"),
        "n_null_values",
    )
