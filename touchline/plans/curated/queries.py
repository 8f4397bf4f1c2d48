"""Jobs that maintain the typed tables, run against a directory of input tables.

Each job uses a fresh warehouse in the shared directory and never modifies its input.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from touchline.operators.joins import lookup, checkpoint_for_lookup
from touchline.operators.lineage import new_workspace_path, checkpoint, run_concurrently
from touchline.plans.curated import cleanup, feed, load, tables
from touchline.plans.curated.refresh import (
    Refresh,
    publish_lake_catalogue,
    preview,
    refresh,
    compute_control_totals,
)
from touchline.plans.curated.repair import repair_matches, compute_restatement
from touchline.plans.curated.withdrawal import withdraw_batches
from touchline.plans.lake.history import LoadHistory
from touchline.plans.lake.parsing import MATCH_MODEL, MODELS, OFFER_MODEL, DocumentModel
from touchline.plans.league.serving import STANDINGS_VIEW
from touchline.plans.league.standings import season_standings
from touchline.plans.sponsorship.returns import best_investment_report
from touchline.schemas import AMOUNTS, MATCH_KEY, SCORES
from touchline.sources.layouts import MATCHES, OFFERS, STANDINGS
from touchline.sources.tables import read_for_parsing, read_table, read_typed_tables
from touchline.sources.warehouse import Warehouse

_MODELS_BY_ENTITY = {"match": MATCH_MODEL, "offer": OFFER_MODEL}
_JUNE_2023 = datetime(2023, 6, 1, tzinfo=UTC), datetime(2023, 7, 1, tzinfo=UTC)


def _build_clustered_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    matches = read_table(spark, data_dir, "league_matches")
    return tables.import_tables(Warehouse.scratch(spark, "matches"), matches)


def _build_warehouse_from_files(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark, "load")
    workbooks = read_table(spark, data_dir, "workbook_files")
    load.load_files(
        warehouse, workbooks, read_for_parsing(spark, data_dir, "offer_files")
    )
    return warehouse


def _union_typed_tables(matches: DataFrame, offers: DataFrame) -> DataFrame:
    matches = matches.select(lit("match").alias("entity"), "*")
    offers = offers.select(lit("offer").alias("entity"), "*")
    return matches.unionByName(offers, allowMissingColumns=True)


def refresh_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both typed tables from the lake and return their rows.

    The latest batch of each model is upserted on its natural key. If either batch fails validation,
    neither table changes. ``entity`` distinguishes matches from offers, and ``stored_id`` is null
    for inserted rows.
    """
    warehouse = Warehouse.scratch(spark, "refresh")
    bases = dict(zip(MODELS, read_typed_tables(spark, data_dir)))
    run = refresh(warehouse, read_table(spark, data_dir, "lake_docs"), bases=bases)
    rows = _union_typed_tables(run.written[MATCH_MODEL], run.written[OFFER_MODEL])
    return rows.select(
        "entity", "id", "stored_id", *MATCHES.columns[1:], *OFFERS.columns[1:]
    )


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct ids and retained ids per table after a refresh, to check uniqueness."""
    return (
        refresh_curated(spark, data_dir)
        .groupBy("entity")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("id").alias("n_ids"),
            count("stored_id").alias("n_kept_ids"),
        )
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check crash recovery with control totals after a stopped, restarted and repeated refresh.

    The first run is aborted between its two table writes, and readers must see no change. The
    second must be equivalent to a single refresh. The third only adds rows with a null in the key.
    """
    root = new_workspace_path(spark, "restart")
    tables.import_tables(Warehouse(spark, root), *read_typed_tables(spark, data_dir))
    lake = read_table(spark, data_dir, "lake_docs")

    def compute_stage_totals(stage: str) -> list[DataFrame]:
        return [
            compute_control_totals(Warehouse(spark, root), model).select(
                lit(stage).alias("stage"), lit(entity).alias("entity"), "*"
            )
            for entity, model in _MODELS_BY_ENTITY.items()
        ]

    publish_lake_catalogue(Warehouse(spark, root), lake)
    # Reopen the warehouse for every run so that it relies only on persisted state.
    Refresh(Warehouse(spark, root), lake, catalogued=True).merge(MATCH_MODEL)
    totals = compute_stage_totals("stopped")
    for stage in ("restarted", "repeated"):
        refresh(Warehouse(spark, root), lake, catalogued=True)
        totals += compute_stage_totals(stage)
    return reduce(DataFrame.unionByName, totals)


def refresh_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the latest match batch and return the change each document would make.

    Nothing is written. ``action`` is malformed, repeated, insert, update or unchanged. The old and
    new winners show which changes affect the standings.
    """
    lake = read_table(spark, data_dir, "lake_docs")
    return preview(lake, read_table(spark, data_dir, "league_matches"))


def upsert_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the latest price list and return the offer table with each row's action."""
    offers = read_table(spark, data_dir, "team_offers")
    warehouse = Warehouse.scratch(spark, "offers")
    lake = read_table(spark, data_dir, "lake_docs")
    run = refresh(warehouse, lake, [OFFER_MODEL], bases={OFFER_MODEL: offers})
    return run.written[OFFER_MODEL].select("stored_id", "team", *AMOUNTS, "action")


def upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the row feed and return the match table with each row's action.

    A match's announcements, results and corrections are applied in arrival order, and a null score
    never overwrites an existing one. Invalid rows are quarantined with a reason.
    """
    warehouse = Warehouse.scratch(spark, "matches")
    base = read_table(spark, data_dir, "league_matches")
    written = feed.merge_feed(
        warehouse, read_for_parsing(spark, data_dir, "sheet_rows"), base
    )
    return written.select("stored_id", *MATCH_KEY, *SCORES, "winner", "action")


def incremental_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored standings after a match refresh that recomputes only ``touched`` seasons.

    The result is identical to a full recompute. Matches and standings are published atomically,
    so they are always consistent.
    """
    warehouse = Warehouse.scratch(spark, "standings")
    matches, lake = (
        read_table(spark, data_dir, name) for name in ("league_matches", "lake_docs")
    )
    tables.store_standings(warehouse, matches)
    run = refresh(warehouse, lake, [MATCH_MODEL], bases={MATCH_MODEL: matches})
    seasons = (
        run.batches[MATCH_MODEL].where(lit(run.accepted)).select("season").distinct()
    )
    touched = seasons.withColumn("touched", lit(True))
    return lookup(warehouse.read(STANDINGS), touched, ["season"], "left").fillna(
        {"touched": False}
    )


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both typed tables from the source files alone and return their rows.

    Files are applied in delivery order. An invalid file stays in the lake, is recorded as
    rejected, and does not block the others.
    """
    warehouse = _build_warehouse_from_files(spark, data_dir)
    return _union_typed_tables(warehouse.read(MATCHES), warehouse.read(OFFERS))


def files_to_best_investment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the best-sponsorship report end to end from the source files.

    Runs a full load, then computes the report from the resulting tables.
    """
    warehouse = _build_warehouse_from_files(spark, data_dir)
    return best_investment_report(warehouse.read(MATCHES), warehouse.read(OFFERS))


def lake_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the match table by replaying the full lake history.

    Use this to recover from skipped refreshes or rule changes. Rejected batches are excluded
    entirely. Each row includes its number of source documents and the last batch it appeared in.
    """
    lake = read_for_parsing(spark, data_dir, "lake_docs")
    rebuilt = load.rebuild(Warehouse.scratch(spark, "replay"), lake, [MATCH_MODEL])[
        MATCH_MODEL
    ]
    return rebuilt.select(
        "first_doc_id", *MATCH_KEY, *SCORES, "winner", "n_versions", "last_id_file"
    )


def offer_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the offer table by replaying the full lake history.

    Each amount is the latest non-null value from an accepted price list.
    """
    lake = read_table(spark, data_dir, "lake_docs")
    rebuilt = load.rebuild(Warehouse.scratch(spark, "replay"), lake, [OFFER_MODEL])[
        OFFER_MODEL
    ]
    return rebuilt.select(
        "first_doc_id", "team", *AMOUNTS, "n_versions", "last_id_file"
    )


def null_key_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows with a null in the key and return the match table.

    Null keys never match, so every refresh reinserts these rows and inflates the standings. The
    row with the lowest id is kept, and ``n_removed`` counts its removed duplicates.
    """
    warehouse = Warehouse.scratch(spark, "cleanup")
    removed = cleanup.deduplicate_matches(
        warehouse, read_table(spark, data_dir, "league_matches")
    )
    cleaned = warehouse.read(MATCHES).drop("winner")
    return cleaned.join(removed, "id", "left").fillna({"n_removed": 0})


def match_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored matches with their winner."""
    return tables.with_winner(read_table(spark, data_dir, "league_matches"))


def clustered_table_scan(
    spark: SparkSession,
    data_dir: str,
    season: str = "2023-24",
    days: tuple[date, date] = (date(2019, 1, 1), date(2019, 3, 31)),
) -> DataFrame:
    """Write the matches as a clustered table, then query one season and one date range.

    Both queries prune other years' partitions. ``lookup`` identifies the query that returned a row.
    """
    warehouse = _build_clustered_warehouse(spark, data_dir)
    by_season = tables.read_season_matches(warehouse, season)
    by_date = tables.read_matches_between(warehouse, *days)
    return by_season.select(lit("season").alias("lookup"), "*").unionByName(
        by_date.select(lit("dates").alias("lookup"), "*")
    )


def pruned_season_scan(
    spark: SparkSession, data_dir: str, season: str = "2023-24"
) -> DataFrame:
    """Write a clustered match table and compute one season's standings from a pruned scan."""
    warehouse = _build_clustered_warehouse(spark, data_dir)
    return season_standings(tables.read_season_matches(warehouse, season))


def serve_during_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the standings view before and after a refresh by an independent writer.

    The view and the table function are registered once. The writer knows only the warehouse path,
    and the reader is not notified of the refresh.
    """
    root = new_workspace_path(spark, "served")
    tables.import_tables(Warehouse(spark, root), *read_typed_tables(spark, data_dir))
    tables.register_views(Warehouse(spark, root))

    def read_standings(stage: str) -> DataFrame:
        return spark.table(STANDINGS_VIEW).select(lit(stage).alias("stage"), "*")

    before = checkpoint(read_standings("before"))
    refresh(Warehouse(spark, root), read_table(spark, data_dir, "lake_docs"))
    return before.union(read_standings("after"))


def repair_and_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid matches and report how ranks, returns and picks change.

    Null-key duplicates, stale fixtures left by rescheduling and matches where a team plays itself
    are quarantined. The restated metrics are computed from the repaired table as written.
    """
    matches, offers = read_typed_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "repair")
    repair_matches(warehouse, matches)
    return compute_restatement(matches, warehouse.read(MATCHES), offers)


def withdraw_loads(
    spark: SparkSession, data_dir: str, period: tuple[datetime, datetime] = _JUNE_2023
) -> DataFrame:
    """Build both tables from the lake, roll back a period's loads, and return each row's action.

    The end of the period is exclusive. ``action`` is deleted, reverted or unchanged; scores and
    amounts are the values after the rollback.
    """
    lake = read_for_parsing(spark, data_dir, "lake_docs")
    histories = run_concurrently(
        spark, lambda model: LoadHistory.of(lake, model), MODELS
    )
    warehouse = Warehouse.scratch(spark, "withdrawal")
    txn = warehouse.begin()
    run_concurrently(spark, lambda history: load.rebuild_table(txn, history), histories)
    txn.publish()

    batches = reduce(DataFrame.union, (history.batches for history in histories))
    to_withdraw = batches.where(
        (col("loaded_at") >= period[0]) & (col("loaded_at") < period[1])
    )
    corrections = withdraw_batches(warehouse, to_withdraw, histories)

    def get_row_actions(model: DocumentModel) -> DataFrame:
        stored = warehouse.read(tables.TYPED_TABLES[model.tag])
        affected = corrections[model]
        retained = lookup(
            stored,
            checkpoint_for_lookup(affected.select("id", "action")),
            ["id"],
            "left",
        )
        deleted = affected.where(col("action") == "deleted")
        return retained.fillna({"action": "unchanged"}).unionByName(deleted)

    return _union_typed_tables(*map(get_row_actions, MODELS)).selectExpr(
        "id AS first_doc_id",
        "entity",
        "action",
        *MATCHES.columns[1:],
        *OFFERS.columns[1:],
    )
