"""Queries over the lake's full load history: table replay, score revisions and price history.

Refreshing after every batch would take one job per batch. Because updates are last-write-wins,
a single aggregation over all accepted batches gives the same result.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from touchline.functions.football import has_final_score, winner
from touchline.operators.joins import broadcast_if_small, lookup
from touchline.operators.lineage import (
    checkpoint,
    checkpoint_with_metrics,
    partition_count_for_rows,
)
from touchline.operators.merge import has_null, latest_non_null
from touchline.operators.ordered import (
    sort_within_groups,
    with_row_number,
    running_last,
    running_sum,
)
from touchline.plans.lake.batches import LOAD_ORDER, validate_checkpointed_batches
from touchline.plans.lake.parsing import MATCH_MODEL, OFFER_MODEL, DocumentModel
from touchline.plans.league.ranking import season_rank
from touchline.schemas import AMOUNTS, FINAL_SCORES, MATCH_KEY, SCORES

# A replay task holds each match for two snapshots in both aggregation phases, plus its standings.
_ROWS_HELD_PER_DOCUMENT = 5
# A season is salted if it would fill more than 1 / _BUCKETS_PER_TASK of a task.
_BUCKETS_PER_TASK = 10


def _null_key_discriminator(model: DocumentModel) -> Column:
    return when(has_null(model.key), col("id"))


def group_by_target_row(
    documents: DataFrame, model: DocumentModel, *group_cols: str
) -> GroupedData:
    """Group parsed documents by ``group_cols`` and by their target row in the typed table.

    A key containing null never matches another key, so each such document forms its own group.
    """
    return documents.groupBy(
        *group_cols, *model.key, _null_key_discriminator(model).alias("loner")
    )


def _repartition_by_season(documents: DataFrame) -> DataFrame:
    """Repartition match documents by season, salting large seasons with a ``share`` column.

    This co-locates all versions of a match and most of a team's matches, leaving little to shuffle
    for the standings. The list of large seasons is broadcast: there are at most a few per task.
    """
    season_counts, (total,) = checkpoint_with_metrics(
        documents.groupBy("season").count(), F.sum("count")
    )
    total = total or 1
    num_partitions = partition_count_for_rows(
        documents.sparkSession, total * _ROWS_HELD_PER_DOCUMENT
    )
    num_salts = ceil(col("count") / total * num_partitions * _BUCKETS_PER_TASK)
    large_seasons = season_counts.select("season", num_salts.alias("n_shares")).where(
        "n_shares > 1"
    )
    return (
        lookup(documents, large_seasons, ["season"], "left", broadcast=True)
        .withColumn("id", _null_key_discriminator(MATCH_MODEL))
        .withColumn("share", pmod(xxhash64(*MATCH_KEY, "id"), "n_shares"))
        .repartition(num_partitions, "season", "share")
    )


@dataclass(frozen=True)
class LoadHistory:
    """A model's documents, parsed once, and the validation result for each of their batches."""

    model: DocumentModel
    documents: DataFrame
    batches: DataFrame

    @classmethod
    def of(cls, lake: DataFrame, model: DocumentModel) -> LoadHistory:
        """Parse and validate all of the model's documents in ``lake``."""
        documents = checkpoint(
            model.parse(lake, ("id", "id_file", "timestamp_inserted"))
        )
        batches = with_row_number(
            validate_checkpointed_batches(documents, model), [], LOAD_ORDER, "load_no"
        )
        return cls(model, documents, batches)

    @property
    def refused(self) -> DataFrame:
        """The batches that a refresh would reject."""
        return self.batches.where(~col("accepted"))

    @cached_property
    def accepted(self) -> DataFrame:
        """The documents of accepted batches, with their ``loaded_at`` and ``load_no``."""
        batches = self.batches.where("accepted").select(*LOAD_ORDER, "load_no")
        return lookup(self.documents, broadcast_if_small(batches), ["id_file"])

    def versions(
        self, before: datetime | None = None, *, also_before: datetime | None = None
    ) -> GroupedData:
        """Group accepted documents by target row, optionally only those loaded before ``before``.

        Match documents loaded before ``also_before`` are grouped again, with ``earlier`` set.
        """
        documents = self.accepted
        if before is not None:
            documents = documents.where(col("loaded_at") < lit(before))
        if also_before is None:
            return group_by_target_row(documents, self.model)
        is_early = col("loaded_at") < lit(also_before)
        repartitioned = _repartition_by_season(
            documents.withColumn("is_early", is_early)
        )
        snapshot_flags = when(col("is_early"), lit([False, True])).otherwise(
            lit([False])
        )
        exploded = repartitioned.withColumn("earlier", explode(snapshot_flags))
        return group_by_target_row(exploded, self.model, "share", "earlier")

    def replay(
        self, before: datetime | None = None, *, also_before: datetime | None = None
    ) -> DataFrame:
        """Rebuild the table as if refreshed after each batch, optionally stopping at ``before``.

        With ``also_before``, the same shuffle also builds a snapshot of the match table as of
        that time. Its rows are flagged by the ``earlier`` column.
        """
        merged = self.versions(before, also_before=also_before).agg(
            F.min("id").alias("first_doc_id"),
            *(latest_non_null(name, col("load_no")) for name in self.model.values),
            count("*").alias("n_versions"),
            F.max("load_no").alias("load_no"),
        )
        return merged.drop("loner", "share")


def standings_as_loaded(lake: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare each team's current points and rank with those from loads before ``cutoff``."""
    matches = LoadHistory.of(lake, MATCH_MODEL).replay(also_before=cutoff)
    aggregates = (
        F.max(when(col("earlier") == is_earlier, col(column))).alias(f"{name}_{suffix}")
        for suffix, is_earlier in (("then", True), ("now", False))
        for name, column in (("points", "total_points"), ("rank", "season_rank"))
    )
    comparison = (
        season_rank(matches, per=["earlier"]).groupBy("season", "team").agg(*aggregates)
    )
    is_unchanged = (col("points_then") == col("points_now")) & (
        col("rank_then") == col("rank_now")
    )
    status = (
        when(col("rank_then").isNull(), "new")
        .when(is_unchanged, "same")
        .otherwise("restated")
    )
    return comparison.withColumn("status", status)


def find_score_revisions(history: LoadHistory) -> DataFrame:
    """Return one row per document that changes a match's previously reported final score."""
    scored_docs = history.documents.where(has_final_score() & ~has_null(MATCH_KEY))
    changed_keys = checkpoint(
        scored_docs.groupBy(*MATCH_KEY)
        .agg(
            greatest(*(F.min(score) < F.max(score) for score in FINAL_SCORES)).alias(
                "varies"
            )
        )
        .where("varies")
    )
    # Only the few matches whose score ever changed need to be sorted.
    candidates = lookup(
        scored_docs, broadcast_if_small(changed_keys), MATCH_KEY, "left_semi"
    )
    results = replace(history, documents=checkpoint(candidates)).accepted.select(
        "id", *MATCH_KEY, "load_no", "loaded_at", *FINAL_SCORES
    )
    score = struct(*FINAL_SCORES)
    revisions = (
        sort_within_groups(results, MATCH_KEY, ["load_no"])
        .scan(old=running_last(score).before_row())
        .where(col("old") != score)
        .scan(revision_no=running_sum(lit(1)))
    )
    old_winner = winner("old.final_score_home", "old.final_score_away")
    return revisions.rows.select(
        col("id").alias("doc_id"),
        *MATCH_KEY,
        col("revision_no").cast("int"),
        col("loaded_at").alias("revised_at"),
        col("old.final_score_home").alias("old_home"),
        col("old.final_score_away").alias("old_away"),
        col("final_score_home").alias("new_home"),
        col("final_score_away").alias("new_away"),
        (old_winner != winner()).alias("winner_changed"),
    )


def price_quotes(lake: DataFrame) -> DataFrame:
    """Return prices from accepted batches per team and ``loaded_at``; null means no update."""
    documents = LoadHistory.of(lake, OFFER_MODEL).accepted.where(
        col("team").isNotNull()
    )
    return documents.groupBy("team", "loaded_at").agg(
        *(latest_non_null(amount, col("load_no")) for amount in AMOUNTS)
    )


def offer_price_history(lake: DataFrame) -> DataFrame:
    """Build each team's SCD Type 2 price history: numbered versions with validity intervals."""
    prices = struct(*(col(f"known_{amount}").alias(amount) for amount in AMOUNTS))
    changes = (
        sort_within_groups(price_quotes(lake), ["team"], ["loaded_at"])
        .scan(**{f"known_{amount}": running_last(col(amount)) for amount in AMOUNTS})
        .scan(previous=running_last(prices).before_row())
        .where(~col("previous").eqNullSafe(prices))
        .scan(version_no=running_sum(lit(1)))
    )
    versions = checkpoint(
        changes.rows.select(
            "team",
            col("version_no").cast("int"),
            *(prices[amount].alias(amount) for amount in AMOUNTS),
            col("loaded_at").alias("valid_from"),
        )
    )
    end_times = versions.select(
        "team",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["team", "version_no"], "left")


def reconcile(lake: DataFrame, matches: DataFrame) -> DataFrame:
    """Reconcile the replayed lake with ``matches`` per season, ignoring keys that contain null.

    A single aggregation both replays the documents and pairs them with the stored rows.
    """
    documents = LoadHistory.of(lake, MATCH_MODEL).accepted.select(
        *MATCH_KEY, *SCORES, "load_no"
    )
    stored_rows = matches.select(*MATCH_KEY, *SCORES, "id")
    replayed_scores = struct(
        *(latest_non_null(score, col("load_no")) for score in SCORES)
    )
    stored_scores = struct(*(max_by(score, "id").alias(score) for score in SCORES))
    by_key = (
        documents.unionByName(stored_rows, allowMissingColumns=True)
        .where(~has_null(MATCH_KEY))
        .groupBy(*MATCH_KEY)
        .agg(
            when(count("load_no") > 0, replayed_scores).alias("lake"),
            when(count("id") > 0, stored_scores).alias("table"),
        )
    )
    lake_scores = col("lake")
    table_scores = col("table")

    def outcome(source: str) -> Column:
        match_winner = winner(
            f"{source}.final_score_home", f"{source}.final_score_away"
        )
        return when(col(source).isNotNull(), coalesce(match_winner, lit("UNKNOWN")))

    return by_key.groupBy("season").agg(
        count_if(table_scores.isNull()).alias("only_in_lake"),
        count_if(lake_scores.isNull()).alias("only_in_table"),
        count_if(lake_scores == table_scores).alias("n_equal"),
        count_if(lake_scores != table_scores).alias("n_different"),
        count_if(outcome("lake") != outcome("table")).alias("n_winner_differs"),
    )
