"""Bulk loads that apply many batches at once, from new files or the lake's full history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from touchline.operators.joins import broadcast_if_small, lookup, checkpoint_for_lookup
from touchline.operators.lineage import checkpoint, run_concurrently
from touchline.operators.merge import latest_non_null
from touchline.plans.curated.tables import (
    TYPED_TABLES,
    merge_into,
    replace_table,
    with_derived_columns,
)
from touchline.plans.lake.batches import validate_batches, exclude_withdrawn
from touchline.plans.lake.history import LoadHistory, group_by_target_row
from touchline.plans.lake.ingest import land_all_files
from touchline.plans.lake.parsing import MODELS, DocumentModel
from touchline.sources.dropped_files import PRICE_LISTS, WORKBOOKS, list_files
from touchline.sources.layouts import DELIVERIES, LAKE, REJECTED_BATCHES
from touchline.sources.warehouse import Transaction, Warehouse


def apply_files(
    txn: Transaction,
    files_by_model: Mapping[DocumentModel, DataFrame],
    loaded_at: datetime,
) -> None:
    """Land each model's files in the lake and merge the valid ones into its table."""
    spark = txn.warehouse.spark
    models = list(files_by_model)
    landed_df = land_all_files(
        txn, {model.tag: files_by_model[model] for model in models}, loaded_at
    )
    parsed_dfs = dict(
        zip(
            models,
            run_concurrently(
                spark, lambda model: checkpoint(model.parse(landed_df)), models
            ),
        )
    )
    validation_df = reduce(
        DataFrame.union,
        (validate_batches(parsed_dfs[model], model) for model in models),
    )
    appended = txn.append(REJECTED_BATCHES, validation_df.where("NOT accepted"))
    rejected_df = txn.read_pieces(REJECTED_BATCHES, appended)

    def merge_model(model: DocumentModel) -> None:
        accepted_df = lookup(parsed_dfs[model], rejected_df, ["id_file"], "left_anti")
        # Files landed together share a load time, so use their ids, which follow file order.
        latest_values = (latest_non_null(name, col("id_file")) for name in model.values)
        latest_df = group_by_target_row(accepted_df, model).agg(*latest_values)
        if txn.folders(TYPED_TABLES[model.tag]):
            merge_into(txn, model, checkpoint_for_lookup(latest_df))
        else:
            replace_table(txn, model, latest_df.withColumn("id", lit(None)))

    run_concurrently(spark, merge_model, models)


def load_files(
    warehouse: Warehouse,
    workbooks_df: DataFrame,
    price_lists_df: DataFrame,
    models: Sequence[DocumentModel] = MODELS,
) -> DataFrame:
    """Land files in the lake and merge them into the typed tables, which need not exist yet.

    This is equivalent to refreshing after each file, ordered by ``modified_at`` and ``file_id``.
    A file with a malformed document or a duplicate key stays in the lake but is not merged.
    ``models`` parses the two file types. Returns the ``unapplied_files`` for this load.
    """
    txn = warehouse.begin()
    loaded_at = datetime.now(UTC)
    apply_files(
        txn, dict(zip(models, (workbooks_df, price_lists_df), strict=True)), loaded_at
    )
    txn.publish()
    return unapplied_files(warehouse).where(col("loaded_at") == loaded_at)


def load_folder(
    warehouse: Warehouse, input_dir: str, models: Sequence[DocumentModel] = MODELS
) -> DataFrame:
    """Run ``load_files`` on every xlsx and CSV file under ``input_dir``."""
    file_dfs = (
        list_files(warehouse.spark, input_dir, file_type)
        for file_type in (WORKBOOKS, PRICE_LISTS)
    )
    return load_files(warehouse, *file_dfs, models)


def unapplied_files(warehouse: Warehouse) -> DataFrame:
    """Return each delivered file that landed no documents or was rejected, with its ``problem``."""
    reason = when(col("n_malformed") > 0, "malformed").otherwise("repeated_key")
    rejected_df = (
        warehouse.read(REJECTED_BATCHES)
        .select("id_file", reason.alias("fault"))
        .distinct()
    )
    return (
        lookup(warehouse.read(DELIVERIES), rejected_df, ["id_file"], "left")
        .withColumn("problem", coalesce("problem", "fault"))
        .where(col("problem").isNotNull())
        .select("model", "file_id", "file_path", "loaded_at", "problem", "cause")
    )


def rebuild(
    warehouse: Warehouse,
    lake: DataFrame | None = None,
    models: Sequence[DocumentModel] = MODELS,
) -> dict[DocumentModel, DataFrame]:
    """Rebuild the typed tables in one transaction by replaying the lake, which is not modified.

    Each rebuilt row takes the id of its first document. Withdrawn batches are excluded, and skipped
    batches are recorded in ``REJECTED_BATCHES``. Returns each table's rows with their document
    count and last batch.
    """
    txn = warehouse.begin()
    lake = exclude_withdrawn(txn, txn.read(LAKE) if lake is None else lake)
    rebuilt_dfs = {
        model: rebuild_table(txn, LoadHistory.of(lake, model)) for model in models
    }
    txn.publish()
    return rebuilt_dfs


def rebuild_table(txn: Transaction, history: LoadHistory) -> DataFrame:
    """Rebuild one typed table by replaying its history, and return the replayed rows."""
    replayed_df = with_derived_columns(history.model, checkpoint(history.replay()))
    replace_table(
        txn, history.model, replayed_df.withColumnRenamed("first_doc_id", "id")
    )
    txn.append(REJECTED_BATCHES, history.refused)
    batches_df = history.batches.select("load_no", col("id_file").alias("last_id_file"))
    return lookup(replayed_df, broadcast_if_small(batches_df), ["load_no"], "left")
