"""Identify the lake batches required for a rebuild, so the rest can move to cold storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, when, zeroifnull

from touchline.plans.lake.history import LoadHistory
from touchline.plans.lake.parsing import MODELS


def _classify_retention(history: LoadHistory) -> DataFrame:
    load_no = col("load_no")
    last_non_null_loads = (
        F.max(when(col(name).isNotNull(), load_no)) for name in history.model.values
    )
    loads_per_key = history.versions().agg(
        array_distinct(array(F.max(load_no), *last_non_null_loads)).alias("of")
    )
    needed_counts = (
        loads_per_key.select(explode("of").alias("load_no")).groupBy(load_no).count()
    )
    status = when(~col("accepted"), "refused").when(col("count") > 0, "needed")
    return history.batches.join(needed_counts, "load_no", "left").select(
        "model",
        "id_file",
        "loaded_at",
        "n_documents",
        zeroifnull("count").alias("n_needed"),
        status.otherwise("superseded").alias("status"),
    )


def batch_retention(lake: DataFrame) -> DataFrame:
    """Classify batches as ``needed``, ``superseded`` or ``refused`` and count needed documents.

    A document is needed if it is the latest for its key or holds the key's latest non-null value
    for a column. Replaying only the needed batches gives the same keys and values as a full replay.
    """
    matches, offers = (
        _classify_retention(LoadHistory.of(lake, model)) for model in MODELS
    )
    return matches.unionByName(offers)
