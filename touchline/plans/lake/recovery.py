"""Report which unparsed dates in the lake could be recovered with additional date formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from touchline.functions import cells
from touchline.operators.joins import (
    lookup,
    checkpoint_and_coalesce,
    checkpoint_for_lookup,
)
from touchline.operators.lineage import with_pushdown_barrier, checkpoint
from touchline.plans.lake.batches import validate_batches, find_duplicate_candidates
from touchline.plans.lake.parsing import (
    MATCH_HEADERS,
    MATCH_MODEL,
    extract_document_cells,
    parse_match_cells,
)


def _parse_leniently(lake: DataFrame, spellings: Sequence[str]) -> DataFrame:
    """Parse matches with extra date formats, keeping dates the default parser misses in ``lost``."""
    keep_cols = ("id", "id_file", "timestamp_inserted")
    date_text = col("date_text")
    rows = extract_document_cells(
        lake.where(col("model") == MATCH_MODEL.tag), MATCH_HEADERS, keep_cols
    )
    unparsed_date = when(cells.match_date(date_text).isNull(), date_text).alias("lost")
    parsed = parse_match_cells(
        rows.select("*", with_pushdown_barrier(unparsed_date)),
        (*keep_cols, "lost"),
        spellings,
    )
    date_format = cells.parse_date_with_formats(col("lost"), spellings)["spelling"]
    return parsed.withColumn("spelling", when(col("lost").isNotNull(), date_format))


def _select_validation_inputs(documents: DataFrame) -> DataFrame:
    """Select the rows needed to validate batches both before and after date recovery.

    Only a duplicate key or a malformed document rejects a batch. Recovery never changes a complete
    key, so duplicates before recovery remain duplicates after it. Documents that are malformed or
    have an unparsed date are included without their key, so that they are aggregated per batch
    before the shuffle.
    """
    validation_cols = ("id_file", "timestamp_inserted", "malformed", "lost")
    duplicate_candidates = find_duplicate_candidates(documents, MATCH_MODEL).select(
        *validation_cols, *MATCH_MODEL.key
    )
    parse_failures = documents.where(col("malformed") | col("lost").isNotNull()).select(
        *validation_cols
    )
    return duplicate_candidates.unionByName(parse_failures, allowMissingColumns=True)


def recover_dates(lake: DataFrame, spellings: Sequence[str]) -> DataFrame:
    """Retry match dates that the default parser cannot read, using the formats in ``spellings``.

    Returns one row per affected document, with whether its batch is accepted before and after
    recovery. Recovery can make a batch valid, but can also invalidate it by completing a key that
    turns out to be a duplicate. The lake is parsed once, and only batches with an unparsed date are
    validated. Use ``models_with_date_formats(spellings)`` to apply the formats to a load.
    """
    documents = checkpoint(_parse_leniently(lake, spellings))
    affected_docs = documents.where(col("lost").isNotNull())
    batch_ids = checkpoint_for_lookup(affected_docs.select("id_file").distinct())
    after = checkpoint_and_coalesce(
        _select_validation_inputs(
            lookup(documents, batch_ids, ["id_file"], "left_semi")
        )
    )
    before = after.withColumns(
        {
            "match_date": when(col("lost").isNull(), col("match_date")),
            "malformed": col("malformed") | cells.is_decorated_date(col("lost")),
        }
    )
    report = affected_docs.selectExpr(
        "id", "id_file", "lost AS date_text", "match_date", "spelling"
    )
    for col_name, df in (("accepted_before", before), ("accepted_after", after)):
        batch_status = validate_batches(df, MATCH_MODEL).select(
            "id_file", col("accepted").alias(col_name)
        )
        report = lookup(report, batch_status, ["id_file"])
    return report
