"""Entry points for the lake jobs, each run against a directory of input tables.

Jobs that write use a new scratch warehouse in the shared directory and never modify their input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, size

from touchline.functions.cells import DATE_FORMATS
from touchline.functions.documents import json_to_string_map
from touchline.plans.lake import (
    batches,
    cell_forms,
    history,
    ingest,
    intake,
    parsing,
    profile,
)
from touchline.plans.lake.recovery import recover_dates
from touchline.plans.lake.retention import batch_retention
from touchline.plans.lake.search import Pattern, find_documents
from touchline.schemas import INVEST, LEAGUE
from touchline.sources.dropped_files import read_offer_csv_files, read_workbooks
from touchline.sources.layouts import LAKE
from touchline.sources.tables import read_for_parsing, read_table
from touchline.sources.warehouse import Warehouse

SUSPICIOUS_CELL_PATTERNS = {
    "postponed": {"FT": "P-P"},
    "bye": {"Team 2": "Bye ()"},
    "unreported": {"season": "2023-24", "FT": None},
    "numeric_round": {"Round": 1},
    "unnamed": {"Team": None},
}


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per workbook cell, with its header and its value as a string.

    Shows the raw contents of every sheet before cleaning. Missing cells and null tokens become
    null, and a file that cannot be decoded produces no rows.
    """
    rows = read_workbooks(read_table(spark, data_dir, "workbook_files"))
    return rows.select(
        "file_id", "sheet", "row_no", explode("cells").alias("header", "cell")
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per offer CSV field, with its header and its value as a string.

    Column order varies by sender, so each file is read with its own header. Whitespace is
    preserved, and a file with an unclosed quote or an overlong record produces no rows.
    """
    rows = read_offer_csv_files(read_for_parsing(spark, data_dir, "offer_files"))
    return rows.select(
        "file_id",
        col("row_no").alias("record_no"),
        explode("cells").alias("header", "cell"),
    )


def _land_and_read_cells(
    files: DataFrame, model: str, headers: dict[str, str]
) -> DataFrame:
    """Ingest files into a new lake and return each document's cells, file ID and row number."""
    warehouse = Warehouse.scratch(files.sparkSession, "ingest")
    txn = warehouse.begin()
    documents = ingest.land_files(txn, files, model)
    txn.publish()
    cells = col("cells")
    return documents.withColumn("cells", json_to_string_map(col("document"))).select(
        "file_id",
        "row_no",
        "id_file",
        size(cells).alias("n_keys"),
        *(cells[header].alias(name) for name, header in headers.items()),
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each workbook as a batch and return the resulting lake documents.

    Returns one row per sheet row. Ingestion is atomic per workbook: if any sheet lacks either team
    column, the whole workbook is rejected and the reason is recorded in the deliveries table.
    """
    files = read_table(spark, data_dir, "workbook_files")
    ingested = _land_and_read_cells(files, LEAGUE, parsing.MATCH_HEADERS)
    return ingested.select(
        "file_id", "season", *ingested.drop("file_id", "season").columns
    )


def ingest_offer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each offer CSV file as a batch and return the resulting lake documents.

    Returns one row per raw record. Values are not trimmed or cast at this stage, and a redelivered
    file is ingested again.
    """
    files = read_for_parsing(spark, data_dir, "offer_files")
    ingested = _land_and_read_cells(files, INVEST, parsing.OFFER_HEADERS)
    return ingested.withColumnRenamed("row_no", "record_no")


def lake_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the row feed twice to a copy of the lake and return control totals.

    Appends do not deduplicate, so this creates two batches. The result has one row for each batch
    and one for the pre-existing rows.
    """
    warehouse = Warehouse.scratch(spark, "append")
    txn = warehouse.begin()
    txn.append_bulk(LAKE, read_table(spark, data_dir, "lake_docs"))
    documents = ingest.feed_to_documents(
        read_for_parsing(spark, data_dir, "sheet_rows")
    )
    first, second = (ingest.append_batch(txn, documents, LEAGUE) for _ in range(2))
    txn.publish()
    return ingest.compute_append_totals(
        warehouse.read(LAKE), {"first": first, "second": second}
    )


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake rows of the latest match batch and the latest offer batch.

    These are the documents that the next refresh would apply. The model tag must be exactly LEAGUE
    or INVEST, so a mistagged batch is never selected.
    """
    return batches.get_latest_batches(read_table(spark, data_dir, "lake_docs"))


def parse_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each match document into a typed row.

    An unparseable date or score, or a missing season, sets ``malformed``. A date or team without
    the expected decoration becomes null and does not set the flag.
    """
    return parsing.parse_matches(
        read_for_parsing(spark, data_dir, "lake_docs"), keep=["id"]
    )


def parse_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer document into a typed row.

    Amounts are rounded to cents, and any that is not a plain number sets ``malformed``. Names are
    only trimmed of leading and trailing spaces.
    """
    return parsing.parse_offers(read_table(spark, data_dir, "lake_docs"), keep=["id"])


def clean_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row into a typed match with its outcome.

    The feed uses the same cleaning rules as workbooks, so both sources produce the same match key.
    Redelivered rows are not deduplicated.
    """
    feed = read_for_parsing(spark, data_dir, "sheet_rows")
    return parsing.clean_sheet_rows(feed, keep=["row_id"])


def row_to_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each feed row to the JSON document that would be stored in the lake.

    Null cells keep their keys, to distinguish an empty column from a missing one.
    """
    return ingest.feed_to_documents(read_for_parsing(spark, data_dir, "sheet_rows"))


def document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw match and offer fields from every lake document.

    Useful for debugging rejected or unexpected documents.
    """
    lake = read_for_parsing(spark, data_dir, "lake_docs")
    headers = parsing.MATCH_HEADERS | parsing.OFFER_HEADERS
    return parsing.extract_document_cells(lake, headers, keep=["id", "model"])


def fold_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ASCII-folded form of each distinct team cell in the feed."""
    return cell_forms.profile_ascii_folding(read_table(spark, data_dir, "sheet_rows"))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct date cell in the lake is parsed."""
    return cell_forms.profile_date_cells(read_for_parsing(spark, data_dir, "lake_docs"))


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct team cell in the lake is parsed."""
    return cell_forms.profile_name_cells(read_for_parsing(spark, data_dir, "lake_docs"))


def split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct score cell in the lake is parsed."""
    return cell_forms.profile_score_cells(
        read_for_parsing(spark, data_dir, "lake_docs")
    )


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct currency cell in the lake is parsed."""
    return cell_forms.profile_money_cells(read_table(spark, data_dir, "lake_docs"))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate keys and missing seasons that cause batches to be rejected.

    Returns one row per batch and violation, with the number of affected documents and the first of
    them, so that the sender can be told what to fix.
    """
    return batches.key_violations(read_for_parsing(spark, data_dir, "lake_docs"))


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List batches in load order, with validation errors and whether a refresh would accept them.

    A single malformed document or duplicate key rejects the batch. Keys that contain null are
    counted but are not errors.
    """
    return batches.audit_batches(read_for_parsing(spark, data_dir, "lake_docs"))


def duplicate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches that duplicate an earlier batch.

    Two batches of a model are duplicates if they contain the same multiset of document strings.
    Each duplicate references the earliest batch with that content.
    """
    return batches.duplicate_batches(read_for_parsing(spark, data_dir, "lake_docs"))


def lake_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches are still required for a rebuild.

    Returns one row per batch. A ``superseded`` batch has been fully overwritten by later loads, so
    archiving it affects only the history reports.
    """
    return batch_retention(read_for_parsing(spark, data_dir, "lake_docs"))


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming file as a dry run of ingestion.

    Nothing is written. Each file gets ``ok`` or its first rejection reason, and ``copy_of``
    references an earlier byte-identical file.
    """
    workbooks = read_table(spark, data_dir, "workbook_files")
    offer_files = read_for_parsing(spark, data_dir, "offer_files")
    return intake.build_intake_report(workbooks, offer_files).drop("file_path")


def standings_as_loaded(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2021, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Compare the ranks from data loaded before ``moment`` with the current ranks.

    Returns one row per season and team, marked ``new``, ``same`` or ``restated``. The cutoff
    applies to the load time, not the match date.
    """
    return history.standings_as_loaded(
        read_for_parsing(spark, data_dir, "lake_docs"), moment
    )


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision of a final score and whether it changed the winner.

    Only accepted batches are considered. Initial scores, unchanged scores and later loads without
    scores are not revisions.
    """
    lake = read_for_parsing(spark, data_dir, "lake_docs")
    return history.find_score_revisions(
        history.LoadHistory.of(lake, parsing.MATCH_MODEL)
    )


def offer_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's price history with validity intervals (SCD Type 2).

    The offer table stores only current prices. Here each load that changes an amount starts a new
    version, and ``valid_to`` is null for the current version.
    """
    return history.offer_price_history(read_table(spark, data_dir, "lake_docs"))


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the match table against the lake for each season.

    Keys found only in the lake indicate loads that no refresh applied, and keys found only in the
    table indicate purged loads. Keys that contain null cannot be compared and are excluded.
    """
    lake = read_for_parsing(spark, data_dir, "lake_docs")
    return history.reconcile(lake, read_table(spark, data_dir, "league_matches"))


def document_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model's JSON keys to detect schema drift, such as new or renamed columns.

    Returns one row per model and key, with presence, null and non-string counts, the maximum value
    length, and first and last seen timestamps.
    """
    return profile.key_profile(read_for_parsing(spark, data_dir, "lake_docs"))


def approx_lake_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HLL sketches per load year and estimate distinct matches and teams from them.

    The sketches are mergeable, so the period ``all`` needs no second scan of the lake. The
    estimates have a standard error of about one percent.
    """
    warehouse = Warehouse.scratch(spark, "sketches")
    txn = warehouse.begin()
    lake = read_for_parsing(spark, data_dir, "lake_docs")
    txn.append(profile.CARDINALITY_SKETCHES, profile.build_cardinality_sketches(lake))
    txn.publish()
    return profile.estimate_cardinality(warehouse.read(profile.CARDINALITY_SKETCHES))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that make up at least one percent of a match field in the lake.

    Identifies hot keys, such as large seasons and placeholder teams, that could skew a job. Counts
    are approximate, so values slightly below one percent may also appear.
    """
    return profile.find_frequent_values(read_for_parsing(spark, data_dir, "lake_docs"))


def search_documents(
    spark: SparkSession,
    data_dir: str,
    patterns: Mapping[str, Pattern] = SUSPICIOUS_CELL_PATTERNS,
) -> DataFrame:
    """Return the lake rows, of any model, whose documents contain a pattern's keys and values.

    Useful for tracing a suspicious value to its source batches. Only JSON objects can match.
    """
    return find_documents(read_for_parsing(spark, data_dir, "lake_docs"), patterns)


def recover_match_dates(
    spark: SparkSession, data_dir: str, spellings: Sequence[str] = tuple(DATE_FORMATS)
) -> DataFrame:
    """Retry dates that the default parser cannot read, using the date formats in ``spellings``.

    Previews the effect of enabling these formats for a load: reports each recovered date and
    whether its batch is accepted before and after recovery. Nothing is written.
    """
    return recover_dates(read_for_parsing(spark, data_dir, "lake_docs"), spellings)
