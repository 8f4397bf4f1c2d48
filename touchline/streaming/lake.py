"""Streaming jobs that read from the lake to upsert matches and monitor loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from touchline import schemas
from touchline.functions.instants import to_utc_date
from touchline.operators.lineage import checkpoint, repartition_if_few_splits
from touchline.plans.curated.feed import quarantine_reason
from touchline.plans.curated.tables import with_winner
from touchline.plans.lake.parsing import ENVELOPE_COLUMNS, MODELS, parse_matches
from touchline.schemas import FINAL_SCORES, HALF_SCORES, MATCH_KEY, SCORES
from touchline.sources.layouts import (
    MATCH_MONTH_PARTITIONING,
    model_group,
    year_partition,
)
from touchline.sources.warehouse import Transaction, Table, Warehouse
from touchline.streaming.runner import start_job
from touchline.streaming.summaries import AggregateTable, append_and_compact

_VERSION_TYPE = "struct<timestamp_inserted: timestamp, id: bigint>"

# Each score pair stores its document's version, so an older document arriving late can't replace it.
LIVE_MATCHES = Table(
    "live_matches",
    f"{schemas.MATCH_KEY_TYPES}, {schemas.SCORE_TYPES}, n_documents bigint, updated_at timestamp, "
    f"half_version {_VERSION_TYPE}, final_version {_VERSION_TYPE}",
    MATCH_MONTH_PARTITIONING,
)
QUARANTINED_DOCUMENTS = Table(
    "quarantined_documents", f"{schemas.LAKE_DOCS}, reason string"
)
_MATCHES_AGG = AggregateTable(
    LIVE_MATCHES,
    {
        **{score: f"max_by({score}, half_version)" for score in HALF_SCORES},
        **{score: f"max_by({score}, final_version)" for score in FINAL_SCORES},
        "n_documents": "sum(n_documents)",
        **{
            name: f"max({name})"
            for name in ("updated_at", "half_version", "final_version")
        },
    },
)

_LOAD_YEAR_PARTITIONING = {"load_year": lambda: year_partition(col("load_day"))}
DAILY_LOADS = Table(
    "daily_loads",
    "load_day date, model_group string, n_documents bigint, n_batches bigint, n_malformed bigint, "
    "last_loaded_at timestamp",
    _LOAD_YEAR_PARTITIONING,
)
_BATCH_VOLUMES_AGG = AggregateTable(
    Table(
        "batch_volumes",
        "load_day date, model_group string, id_file string, n_documents bigint, "
        "n_malformed bigint, last_loaded_at timestamp",
        _LOAD_YEAR_PARTITIONING,
    ),
    {
        "n_documents": "sum(n_documents)",
        "n_malformed": "sum(n_malformed)",
        "last_loaded_at": "max(last_loaded_at)",
    },
)


def _upsert_documents(change: Transaction, batch: DataFrame) -> None:
    reason = quarantine_reason()
    documents_df = checkpoint(
        parse_matches(
            repartition_if_few_splits(batch, "id"), keep=[*ENVELOPE_COLUMNS, "document"]
        ).withColumns(
            {"reason": reason, "document": when(reason.isNotNull(), col("document"))}
        )
    )
    is_valid = col("reason").isNull()
    version = struct("timestamp_inserted", "id")
    updates_df = documents_df.where(is_valid).withColumns(
        {
            "n_documents": lit(1),
            "updated_at": col("timestamp_inserted"),
            "half_version": when(col("half_score_home").isNotNull(), version),
            "final_version": when(col("final_score_home").isNotNull(), version),
        }
    )
    _MATCHES_AGG.add(change, _MATCHES_AGG.fold(updates_df))
    append_and_compact(change, QUARANTINED_DOCUMENTS, documents_df.where(~is_valid))


def upsert_matches(
    warehouse: Warehouse, lake: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert match documents into ``LIVE_MATCHES``, quarantining invalid ones individually."""
    return start_job(warehouse, "upsert_matches", lake, _upsert_documents, every)


def read_live_matches(warehouse: Warehouse) -> DataFrame:
    """Return the matches that ``upsert_matches`` has merged so far."""
    return with_winner(_MATCHES_AGG.read(warehouse.begin())).select(
        *MATCH_KEY, *SCORES, "winner", "n_documents", "updated_at"
    )


def _update_daily_loads(change: Transaction, batch: DataFrame) -> None:
    batch = repartition_if_few_splits(batch, "id")
    documents_df = batch.where(model_group() == "OTHER").select(*ENVELOPE_COLUMNS)
    for model in MODELS:
        parsed_df = model.parse(batch).select(*ENVELOPE_COLUMNS, "malformed")
        documents_df = documents_df.unionByName(parsed_df, allowMissingColumns=True)
    loaded_at = col("timestamp_inserted")
    metrics_df = documents_df.withColumns(
        {
            "load_day": to_utc_date(loaded_at),
            "model_group": model_group(),
            "n_documents": lit(1),
            "n_malformed": when(col("malformed"), 1).otherwise(0),
            "last_loaded_at": loaded_at,
        }
    )
    year_partitions = _BATCH_VOLUMES_AGG.add(
        change, _BATCH_VOLUMES_AGG.fold(metrics_df)
    )
    daily_loads_df = (
        _BATCH_VOLUMES_AGG.read(change, year_partitions)
        .groupBy("load_day", "model_group")
        .agg(count("*").alias("n_batches"), *_BATCH_VOLUMES_AGG.columns)
    )
    change.replace(DAILY_LOADS, daily_loads_df, year_partitions)


def monitor_loads(
    warehouse: Warehouse, lake: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_LOADS``. Volumes are stored per load batch, so a split batch counts once."""
    return start_job(warehouse, "monitor_loads", lake, _update_daily_loads, every)
