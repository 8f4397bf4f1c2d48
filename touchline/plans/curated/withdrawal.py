"""Roll back bad loads from the typed tables while preserving changes from later loads.

Only the rows affected by a withdrawn batch are replayed, and only their files are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from touchline.operators.joins import (
    lookup,
    checkpoint_and_coalesce,
    checkpoint_for_lookup,
    build_bloom_filter,
)
from touchline.operators.lineage import checkpoint, run_concurrently
from touchline.operators.merge import has_null, latest_non_null
from touchline.operators.ordered import with_row_number
from touchline.plans.curated.tables import (
    TYPED_TABLES,
    amend_files,
    with_derived_columns,
)
from touchline.plans.lake.batches import exclude_withdrawn
from touchline.plans.lake.history import LoadHistory
from touchline.plans.lake.parsing import MODELS, DocumentModel
from touchline.sources.layouts import LAKE, WITHDRAWN_BATCHES
from touchline.sources.warehouse import Transaction, Warehouse, collect_source_files


def withdraw_batches(
    warehouse: Warehouse,
    batches: DataFrame,
    histories: Sequence[LoadHistory] | None = None,
) -> dict[DocumentModel, DataFrame]:
    """Atomically roll back ``batches``, identified by ``model`` and ``id_file``, from both tables.

    Affected rows are recomputed from the remaining accepted batches, or deleted if none contains
    them. Retained rows keep their ids. Rejected, unknown and already withdrawn batches change no
    rows. The lake is not modified; ``histories`` defaults to the warehouse's own load histories.

    Returns each table's affected rows with their ``action``: deleted, reverted or unchanged.
    """
    txn = warehouse.begin()
    if histories is None:
        histories = [LoadHistory.of(txn.read(LAKE), model) for model in MODELS]
    to_withdraw = checkpoint(
        exclude_withdrawn(txn, batches.select(WITHDRAWN_BATCHES.columns).distinct())
    )

    def withdraw_for_model(history: LoadHistory) -> DataFrame:
        model_batches = to_withdraw.where(col("model") == history.model.tag)
        withdrawal_flags = checkpoint_for_lookup(
            model_batches.select("id_file", lit(True).alias("leaves"))
        )
        return _apply_withdrawal(txn, history, withdrawal_flags)

    corrections = run_concurrently(warehouse.spark, withdraw_for_model, histories)
    txn.append(WITHDRAWN_BATCHES, to_withdraw)
    txn.publish()
    return {history.model: rows for history, rows in zip(histories, corrections)}


def _with_identity_key(rows: DataFrame, model: DocumentModel) -> DataFrame:
    """Add ``identity``, the join key between a stored row and its source documents.

    It consists of the natural key, plus the value columns if the natural key contains a null.
    """
    content = when(has_null(model.key), struct(*model.values)).alias("content")
    return rows.withColumn("identity", struct(*model.key, content))


def _aggregate_remaining_documents(
    documents: DataFrame, model: DocumentModel
) -> DataFrame:
    """Return the remaining documents' count and latest non-null values per affected identity."""
    is_retained = col("leaves").isNull()
    values = (
        latest_non_null(name, when(is_retained, col("load_no")))
        for name in model.values
    )
    identities = documents.groupBy("identity").agg(
        bool_or("leaves").alias("loses"),
        count_if(is_retained).alias("n_remaining"),
        struct(*values).alias("remaining"),
    )
    return identities.where("loses").drop("loses")


def _compute_corrections(
    rows: DataFrame, withdrawn: DataFrame, model: DocumentModel
) -> DataFrame:
    """Compute the action and corrected values for each of the stored ``rows``.

    ``rows`` must already be joined to the aggregates of their remaining documents. Each null-key
    duplicate corresponds to one document, so one row is retained per remaining document. Rows whose
    id came from a ``withdrawn`` document are deleted first.
    """
    rows = lookup(
        rows, withdrawn.select("id", "identity", "leaves"), ["id", "identity"], "left"
    )
    rows = rows.withColumn("alike", to_json("identity"))
    rows = with_row_number(rows, ["alike"], [asc_nulls_first("leaves"), "id"], "place")
    is_retained = when(has_null(model.key), col("place")).otherwise(1) <= col(
        "n_remaining"
    )
    action = (
        when(~is_retained, "deleted")
        .when(col("remaining") == struct(*model.values), "unchanged")
        .otherwise("reverted")
    )
    values = (
        when(is_retained, col(f"remaining.{name}")).alias(name) for name in model.values
    )
    corrected = rows.select("id", *model.key, *values, action.alias("action"))
    return with_derived_columns(model, corrected)


def _apply_withdrawal(
    txn: Transaction, history: LoadHistory, withdrawal_flags: DataFrame
) -> DataFrame:
    """Roll back the batches listed in ``withdrawal_flags`` from the model's table.

    A Bloom filter on the withdrawn keys prunes documents and stored rows before any shuffle.
    """
    model = history.model
    table = TYPED_TABLES[history.model.tag]

    def get_active_documents(documents: DataFrame) -> DataFrame:
        accepted = replace(history, documents=documents).accepted
        accepted = exclude_withdrawn(txn, accepted.withColumn("model", lit(model.tag)))
        return _with_identity_key(
            lookup(accepted, withdrawal_flags, ["id_file"], "left"), model
        )

    withdrawn = get_active_documents(
        lookup(history.documents, withdrawal_flags, ["id_file"], "left_semi")
    )
    withdrawn = checkpoint_and_coalesce(withdrawn.select("id", "identity", "leaves"))
    keys = withdrawn.select("identity.*")
    bloom_filter = build_bloom_filter(keys, model.key)
    remaining = _aggregate_remaining_documents(
        get_active_documents(bloom_filter(history.documents)), model
    ).hint("merge")
    stored = bloom_filter(txn.read_located(table, table.partitions_of(keys)))
    affected = checkpoint_and_coalesce(
        lookup(_with_identity_key(stored, model), remaining, ["identity"])
    )
    corrections = checkpoint_for_lookup(
        _compute_corrections(affected.drop("_folder", "_file"), withdrawn, model)
    )
    retained = corrections.where(col("action") != "deleted")
    amend_files(
        txn,
        model,
        collect_source_files(affected),
        affected,
        retained,
        touched=corrections,
    )
    return corrections
