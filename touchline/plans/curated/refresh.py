"""Atomically upsert the latest batch of each model into its typed table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.amounts import TOTAL_DECIMAL_TYPE
from touchline.functions.football import winner
from touchline.operators.joins import lookup, checkpoint_for_lookup
from touchline.operators.lineage import run_concurrently
from touchline.operators.merge import has_null
from touchline.plans.curated.tables import TYPED_TABLES, merge_into
from touchline.plans.lake.batches import (
    validate_batches,
    exclude_withdrawn,
    parse_latest_batches,
    parse_stored_batches,
)
from touchline.plans.lake.parsing import MATCH_MODEL, MODELS, DocumentModel
from touchline.schemas import MATCH_KEY, SCORES
from touchline.sources.layouts import EXTERNAL_BATCHES, REJECTED_BATCHES, batch_parts
from touchline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Refresh:
    """A single refresh run: validate on construction, ``merge`` each model, then ``publish``.

    No changes are visible before ``publish``. A run that fails earlier can safely be retried, as
    every attempt starts from the published tables. See ``refresh`` for the arguments.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        lake: DataFrame | None = None,
        models: Sequence[DocumentModel] = MODELS,
        *,
        bases: Mapping[DocumentModel, DataFrame] | None = None,
        nulls_match: bool = False,
        catalogued: bool = False,
    ) -> None:
        self.change = warehouse.begin()
        self._bases = bases or {}
        self._nulls_match = nulls_match
        self.written: dict[DocumentModel, DataFrame] = {}
        if lake is None:
            self.batches = parse_stored_batches(self.change, models)
        elif not catalogued:
            self.batches = parse_latest_batches(lake, models)
        elif self.change.holds(EXTERNAL_BATCHES):
            self.batches = parse_latest_batches(
                lake, models, self.change.read(EXTERNAL_BATCHES)
            )
        else:
            raise ValueError(f"no lake has been catalogued in {warehouse.root}")
        validation_results = (
            validate_batches(documents, model, nulls_match=nulls_match)
            for model, documents in self.batches.items()
        )
        self._verdicts = reduce(DataFrame.unionByName, validation_results)
        self.verdicts: list[Row] = self._verdicts.collect()
        self.accepted = all(result.accepted for result in self.verdicts)

    def merge(self, model: DocumentModel) -> None:
        """Merge the model's batch and record the resulting rows in ``written``.

        Nothing changes if any batch was rejected, or if this batch was withdrawn.
        """
        rows = exclude_withdrawn(self.change, self.batches[model]).where(
            lit(self.accepted)
        )
        self.written[model] = merge_into(
            self.change,
            model,
            rows,
            base=self._bases.get(model),
            nulls_match=self._nulls_match,
        )

    def publish(self) -> None:
        """Publish the merged tables atomically, or record the rejected batches."""
        if not self.accepted:
            logger.warning("refresh refused, no typed table changed: %s", self.verdicts)
            self.change.append(REJECTED_BATCHES, self._verdicts.where(~col("accepted")))
        self.change.publish()


def publish_lake_catalogue(warehouse: Warehouse, lake: DataFrame) -> None:
    """Publish a batch catalogue for an external lake, like the one for the warehouse's own lake.

    It can be reused across ``catalogued`` refreshes, and must be republished when the lake changes.
    """
    txn = warehouse.begin()
    txn.replace(EXTERNAL_BATCHES, batch_parts(lake))
    txn.publish()


def refresh(
    warehouse: Warehouse,
    lake: DataFrame | None = None,
    models: Sequence[DocumentModel] = MODELS,
    *,
    bases: Mapping[DocumentModel, DataFrame] | None = None,
    nulls_match: bool = False,
    catalogued: bool = False,
) -> Refresh:
    """Run a refresh end to end. The result's ``accepted`` and ``verdicts`` report the outcome.

    ``lake`` and ``bases`` default to the warehouse's own lake and typed tables. With
    ``nulls_match``, key comparison is null-safe, so rows with a null in the key are updated instead
    of being reinserted on every run. With ``catalogued``, the latest batches of ``lake`` are looked
    up in the catalogue written by ``publish_lake_catalogue``, which avoids a full scan.
    """
    run = Refresh(
        warehouse,
        lake,
        models,
        bases=bases,
        nulls_match=nulls_match,
        catalogued=catalogued,
    )
    run_concurrently(warehouse.spark, run.merge, models)
    run.publish()
    return run


def compute_control_totals(warehouse: Warehouse, model: DocumentModel) -> DataFrame:
    """Return one row of control totals for the currently published version of the model's table."""
    sums = (zeroifnull(F.sum(name)).cast(TOTAL_DECIMAL_TYPE) for name in model.values)
    return warehouse.read(TYPED_TABLES[model.tag]).agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        count_if(has_null(model.key)).alias("null_key_rows"),
        sum(sums).cast(TOTAL_DECIMAL_TYPE).alias("value_total"),
    )


def preview(lake: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the action each document in the latest match batch would apply to ``matches``."""
    documents = parse_latest_batches(lake, [MATCH_MODEL])[MATCH_MODEL]
    key_counts = checkpoint_for_lookup(
        documents.groupBy(*MATCH_KEY).agg(count("*").alias("n_documents"))
    )
    stored = (
        lookup(matches, key_counts, MATCH_KEY, "left_semi")
        .groupBy(*MATCH_KEY)
        .agg(F.min("id").alias("stored_id"), min_by(struct(*SCORES), "id").alias("old"))
    )
    key_lookup = key_counts.join(stored, list(MATCH_KEY), "left")
    merged_scores = struct(
        *(coalesce(score, f"old.{score}").alias(score) for score in SCORES)
    )
    action = (
        when(col("malformed"), "malformed")
        .when(col("n_documents") > 1, "repeated")
        .when(col("stored_id").isNull(), "insert")
        .when(col("new") != col("old"), "update")
        .otherwise("unchanged")
    )
    return (
        lookup(documents, key_lookup, MATCH_KEY, "left")
        .withColumn("new", merged_scores)
        .select(
            col("id").alias("doc_id"),
            "stored_id",
            action.alias("action"),
            winner("old.final_score_home", "old.final_score_away").alias("old_winner"),
            winner("new.final_score_home", "new.final_score_away").alias("new_winner"),
        )
    )
