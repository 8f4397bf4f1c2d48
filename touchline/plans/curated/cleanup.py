"""Deduplication of matches with an incomplete key, which repeated refreshes insert again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from touchline.operators.lineage import checkpoint
from touchline.operators.merge import has_null
from touchline.plans.curated.tables import import_tables
from touchline.schemas import MATCH_KEY, SCORES
from touchline.sources.layouts import MATCHES
from touchline.sources.warehouse import Warehouse


def deduplicate_matches(
    warehouse: Warehouse, matches_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and publish ``matches_df``, which defaults to the warehouse's match table.

    Duplicates have a null in the key and differ only in id; the lowest id is kept.
    Returns the ``id`` of each kept row that had duplicates, with their count as ``n_removed``.
    """
    columns = (*MATCH_KEY, *SCORES)
    df = (warehouse.read(MATCHES) if matches_df is None else matches_df).select(
        "id", *columns
    )
    has_null_key = has_null(MATCH_KEY)
    deduped_df = checkpoint(
        df.where(has_null_key)
        .groupBy(*columns)
        .agg(F.min("id").alias("id"), (count("*") - 1).alias("n_removed"))
    )
    import_tables(
        warehouse, df.where(~has_null_key).unionByName(deduped_df.drop("n_removed"))
    )
    return deduped_df.where(col("n_removed") > 0).select("id", "n_removed")
