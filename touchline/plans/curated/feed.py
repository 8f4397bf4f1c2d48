"""Merge the live row feed into the match table.

Unlike a file, the feed is never rejected as a whole: invalid rows are quarantined individually.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from touchline.operators.joins import checkpoint_for_lookup
from touchline.operators.lineage import checkpoint
from touchline.operators.merge import has_null, latest_non_null
from touchline.plans.curated.tables import merge_into
from touchline.plans.lake.parsing import MATCH_MODEL, clean_sheet_rows
from touchline.schemas import MATCH_KEY, SCORES, SHEET_ROWS
from touchline.sources.warehouse import Table, Warehouse

QUARANTINED_ROWS = Table("quarantined_rows", f"{SHEET_ROWS}, reason string")


def quarantine_reason() -> Column:
    """Return the reason a parsed match cannot be merged by key, or null if it is valid."""
    return when(col("malformed"), "malformed").when(
        has_null(MATCH_KEY), "incomplete_key"
    )


def merge_feed(
    warehouse: Warehouse, sheet_rows_df: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    """Upsert the latest non-null value of each score per match, and quarantine invalid rows.

    The target is the warehouse's match table or, if given, ``base``, which then replaces it.
    Returns the written rows, as ``merge_into`` does.
    """
    raw_df = sheet_rows_df.withColumn("as_sent", struct("*"))
    reason = quarantine_reason()
    cleaned_df = checkpoint(
        clean_sheet_rows(raw_df, keep=["row_id", "received_at", "as_sent"]).withColumns(
            {"reason": reason, "as_sent": when(reason.isNotNull(), col("as_sent"))}
        )
    )
    is_valid = col("reason").isNull()
    version = struct("received_at", "row_id")
    latest_scores = [latest_non_null(score, version) for score in SCORES]
    latest_df = cleaned_df.where(is_valid).groupBy(*MATCH_KEY).agg(*latest_scores)

    txn = warehouse.begin()
    written_df = merge_into(
        txn, MATCH_MODEL, checkpoint_for_lookup(latest_df), base=base
    )
    txn.append(
        QUARANTINED_ROWS, cleaned_df.where(~is_valid).select("as_sent.*", "reason")
    )
    txn.publish()
    return written_df
