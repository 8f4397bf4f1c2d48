"""Write, upsert into and query the typed tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from touchline.functions.football import winner
from touchline.operators.joins import lookup, checkpoint_for_lookup
from touchline.operators.lineage import checkpoint, checkpoint_with_metrics
from touchline.operators.merge import upsert, preview_upsert, assign_compact_ids
from touchline.plans.lake.parsing import MATCH_MODEL, OFFER_MODEL, DocumentModel
from touchline.plans.league.serving import register_standings
from touchline.plans.league.standings import season_standings
from touchline.schemas import INVEST, LEAGUE
from touchline.sources.layouts import MATCHES, OFFERS, STANDINGS, season_year_folder
from touchline.sources.live_views import create_live_view
from touchline.sources.warehouse import (
    Transaction,
    PartitionPaths,
    Warehouse,
    collect_source_files,
)

TYPED_TABLES = {LEAGUE: MATCHES, INVEST: OFFERS}


def with_winner(matches: DataFrame) -> DataFrame:
    """Derive the stored ``winner`` column from the final scores."""
    return matches.withColumn("winner", winner())


def with_derived_columns(model: DocumentModel, rows: DataFrame) -> DataFrame:
    """Add the derived columns that the model's table stores alongside its key and values."""
    return with_winner(rows) if model.tag == LEAGUE else rows


def replace_table(txn: Transaction, model: DocumentModel, rows: DataFrame) -> None:
    """Overwrite the model's table with ``rows``."""
    table = TYPED_TABLES[model.tag]
    txn.replace(table, with_derived_columns(model, rows))
    if table is MATCHES and txn.holds(STANDINGS):
        txn.replace(STANDINGS, season_standings(txn.read(MATCHES)))


def import_tables(
    warehouse: Warehouse,
    matches: DataFrame | None = None,
    offers: DataFrame | None = None,
) -> Warehouse:
    """Overwrite the match or offer table with existing typed rows, preserving their ids."""
    txn = warehouse.begin()
    if matches is not None:
        replace_table(txn, MATCH_MODEL, matches)
    if offers is not None:
        replace_table(txn, OFFER_MODEL, offers)
    txn.publish()
    return warehouse


def merge_into(
    txn: Transaction,
    model: DocumentModel,
    rows: DataFrame,
    *,
    base: DataFrame | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Upsert ``rows``, rewriting only the files in which a value changes.

    ``rows`` must be checkpointed and unique by key. If ``base`` is given, the rows are merged into
    it instead and the result overwrites the table, combining an import and a merge in one write.
    New files use the table's usual clustering.

    Returns the written rows with their ``action`` and ``stored_id`` (null for inserted rows).
    """
    if base is None:
        return _merge_into_stored(txn, model, rows, nulls_match)

    table = TYPED_TABLES[model.tag]
    merged = upsert(base, rows, model.key, model.values, nulls_match=nulls_match)
    merged, (max_id,) = checkpoint_with_metrics(merged, F.max("id"))
    txn.reserve_ids(table, max_id)
    merged = assign_compact_ids(
        merged.withColumn("stored_id", col("id")), txn.last_id(table)
    )
    merged = with_derived_columns(model, merged)
    rewrite_files(txn, model, dict(txn.folders(table)), merged, touched=rows)
    return merged


def _merge_into_stored(
    txn: Transaction, model: DocumentModel, rows: DataFrame, nulls_match: bool
) -> DataFrame:
    table = TYPED_TABLES[model.tag]
    stored = txn.read_located(table, table.partitions_of(rows))
    to_update, to_insert = preview_upsert(
        stored, rows, model.key, model.values, nulls_match=nulls_match
    )
    updated = to_update.select("id", *model.key, "merged.*")
    inserted = checkpoint(to_insert.withColumn("id", lit(None).cast("bigint")))
    inserted = assign_compact_ids(inserted, txn.last_id(table))

    def with_action(df: DataFrame, action: str) -> DataFrame:
        stored_id = when(lit(action != "inserted"), col("id"))
        audit_columns = {"action": lit(action), "stored_id": stored_id}
        return with_derived_columns(model, df.withColumns(audit_columns))

    upserted = with_action(updated, "updated").unionByName(
        with_action(inserted, "inserted")
    )
    stale_files = collect_source_files(to_update)
    amend_files(txn, model, stale_files, to_update, upserted, touched=rows)
    stale_file_rows = txn.read_pieces(table, stale_files)
    unchanged = lookup(
        stale_file_rows, to_update, table.columns, "left_anti", nulls_match=True
    )
    return upserted.unionByName(with_action(unchanged, "unchanged"))


def amend_files(
    txn: Transaction,
    model: DocumentModel,
    stale_files: PartitionPaths,
    removed: DataFrame,
    added: DataFrame,
    *,
    touched: DataFrame,
) -> None:
    """Replace the ``removed`` rows in ``stale_files`` with the ``added`` rows.

    Stored standings are recomputed for the seasons in ``touched``.
    """
    txn.amend(TYPED_TABLES[model.tag], stale_files, removed, added)
    _sync_standings(txn, model, touched)


def rewrite_files(
    txn: Transaction,
    model: DocumentModel,
    stale_files: PartitionPaths,
    rows: DataFrame,
    *,
    touched: DataFrame,
) -> None:
    """Replace ``stale_files`` with ``rows``; recompute stored standings for ``touched`` seasons."""
    table = TYPED_TABLES[model.tag]
    txn.retire(table, stale_files)
    txn.append(table, rows, shuffle=True)
    _sync_standings(txn, model, touched)


def _sync_standings(txn: Transaction, model: DocumentModel, touched: DataFrame) -> None:
    if model.tag == LEAGUE and txn.holds(STANDINGS):
        _update_standings(
            txn, checkpoint_for_lookup(touched.select("season").distinct())
        )


def store_standings(warehouse: Warehouse, matches: DataFrame | None = None) -> None:
    """Materialise the standings of ``matches`` (default: the warehouse's matches) as a table.

    The table is then maintained incrementally: each merge recomputes the seasons it affects.
    """
    txn = warehouse.begin()
    matches = txn.read(MATCHES) if matches is None else matches
    txn.replace(STANDINGS, season_standings(matches))
    txn.publish()


def _update_standings(txn: Transaction, seasons: DataFrame) -> None:
    """Recompute stored standings for checkpointed ``seasons`` from the transaction's matches."""
    year_partitions = STANDINGS.partitions_of(seasons)
    match_partitions = [
        path for path in txn.folders(MATCHES) if path.split("/")[0] in year_partitions
    ]
    matches = lookup(
        txn.read(MATCHES, match_partitions), seasons, ["season"], "left_semi"
    )
    unchanged = lookup(
        txn.read(STANDINGS, year_partitions), seasons, ["season"], "left_anti"
    )
    txn.replace(
        STANDINGS, unchanged.unionByName(season_standings(matches)), year_partitions
    )


def read_season_matches(warehouse: Warehouse, season: str) -> DataFrame:
    """Read one season's matches, pruning other years' partitions and other seasons' row groups."""
    partition_filter = col("season_year") == season_year_folder(lit(season))
    return warehouse.read(MATCHES, partition_filter & (col("season") == season))


def read_matches_between(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Read the matches in an inclusive date range, pruning other years' partitions."""
    partition_filter = col("match_year").between(start_date.year, end_date.year)
    return warehouse.read(
        MATCHES, partition_filter & col("match_date").between(start_date, end_date)
    )


def register_views(warehouse: Warehouse) -> None:
    """Register ``matches``, ``offers``, ``season_standings`` and ``season_table(label)`` for SQL.

    They only need registering once: each query sees the latest data published by any writer.
    """
    for table in TYPED_TABLES.values():
        create_live_view(warehouse, table)
    register_standings(warehouse.spark, MATCHES.name)
