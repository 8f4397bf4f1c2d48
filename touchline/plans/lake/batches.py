"""Latest-batch selection, batch validation and duplicate batch detection.

A batch is the set of rows sharing a model and ``id_file``. A bulk load can make up much of the
lake, so to avoid skew nothing here partitions documents by batch: they are first reduced by key,
or summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    conv,
    count,
    count_if,
    lit,
    max_by,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from touchline.operators.joins import lookup, checkpoint_for_lookup, build_bloom_filter
from touchline.operators.lineage import (
    checkpoint,
    run_concurrently,
    partition_count_for_rows,
)
from touchline.operators.merge import has_null
from touchline.operators.ordered import with_row_number
from touchline.plans.lake.parsing import MATCH_MODEL, MODELS, OFFER_MODEL, DocumentModel
from touchline.sources.layouts import LAKE, LAKE_BATCHES, WITHDRAWN_BATCHES
from touchline.sources.warehouse import Transaction

LOAD_ORDER = ("loaded_at", "id_file")
# Minimum number of documents that justifies a task, and approximate number per input split.
_DOCUMENTS_PER_TASK = 4_000
_DOCUMENTS_PER_SPLIT = 2_000_000
# Sample one in _PROBE_RATE documents; a key is hot if sampled at least _FREQUENT_IN_PROBE times.
_PROBE_RATE, _FREQUENT_IN_PROBE = 500, 20


def _get_latest_batch_stats(rows: DataFrame, *aggregates: Column) -> dict[str, Row]:
    """Return the ``id_file`` and ``aggregates`` of each model's last batch in load order."""
    batches = (
        rows.where(col("model").isin([model.tag for model in MODELS]))
        .groupBy("model", "id_file")
        .agg(F.max("timestamp_inserted").alias("loaded_at"), *aggregates)
    )
    latest_batch = max_by(struct(*batches.columns), struct(*LOAD_ORDER))
    return dict(batches.groupBy("model").agg(latest_batch).collect())


def get_latest_batches(lake: DataFrame) -> DataFrame:
    """Return all rows of each model's latest batch, breaking ties by the greatest ``id_file``.

    The ids are inlined as literals so the scan can skip the files and row groups of other batches.
    """
    predicate = lit(False)
    for tag, batch in _get_latest_batch_stats(lake).items():
        predicate |= (col("model") == tag) & (col("id_file") == batch.id_file)
    return lake.where(predicate)


def _parse_batch(lake: DataFrame, model: DocumentModel, batch: Row | None) -> DataFrame:
    """Parse and checkpoint one batch of the lake.

    A batch is stored contiguously. Unless it spans at least one input split per core, it is
    repartitioned first; otherwise a few tasks would do all the parsing.
    """
    if batch is None:
        return checkpoint(model.parse(lake.limit(0)))
    rows = lake.where(col("id_file") == batch.id_file)
    num_cores = lake.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, batch.n_documents // _DOCUMENTS_PER_TASK)
    if num_partitions > 1 and batch.n_documents < num_cores * _DOCUMENTS_PER_SPLIT:
        rows = rows.repartition(num_partitions, "id")
    return checkpoint_for_lookup(model.parse(rows))


def parse_latest_batches(
    lake: DataFrame, models: Sequence[DocumentModel], catalogue: DataFrame | None = None
) -> dict[DocumentModel, DataFrame]:
    """Parse each model's latest batch and checkpoint it for lookups.

    Finding the batches requires a full scan of the lake, or of the batch ``catalogue`` if given.
    """
    if catalogue is None:
        latest_batches = _get_latest_batch_stats(lake, count("*").alias("n_documents"))
    else:
        latest_batches = _get_latest_batch_stats(
            catalogue, F.sum("n_documents").alias("n_documents")
        )

    def parse(model: DocumentModel) -> DataFrame:
        return _parse_batch(lake, model, latest_batches.get(model.tag))

    return dict(zip(models, run_concurrently(lake.sparkSession, parse, models)))


def parse_stored_batches(
    txn: Transaction, models: Sequence[DocumentModel]
) -> dict[DocumentModel, DataFrame]:
    """Like ``parse_latest_batches`` for a warehouse's lake, reading only the batches' partitions."""
    aggregates = F.sum("n_documents").alias("n_documents"), collect_set("year").alias(
        "years"
    )
    latest_batches = _get_latest_batch_stats(txn.read(LAKE_BATCHES), *aggregates)

    def parse(model: DocumentModel) -> DataFrame:
        batch = latest_batches.get(model.tag)
        years = batch.years if batch else []
        partitions = [f"model_group={model.tag}/load_year={year}" for year in years]
        return _parse_batch(txn.read(LAKE, partitions), model, batch)

    return dict(zip(models, run_concurrently(txn.warehouse.spark, parse, models)))


def exclude_withdrawn(txn: Transaction, documents: DataFrame) -> DataFrame:
    """Filter out documents whose batch has been withdrawn from this warehouse."""
    if not txn.holds(WITHDRAWN_BATCHES):
        return documents
    return lookup(
        documents, txn.read(WITHDRAWN_BATCHES), WITHDRAWN_BATCHES.columns, "left_anti"
    )


def validate_batches(
    documents: DataFrame, model: DocumentModel, *, nulls_match: bool = False
) -> DataFrame:
    """Return one row per batch of parsed documents, with error counts and an ``accepted`` flag.

    A batch is rejected if it has a malformed document or a duplicate key. Keys containing null
    count as duplicates only if ``nulls_match`` is set.
    """
    by_key = documents.groupBy("id_file", *model.key).agg(
        count("*").alias("n"),
        count_if("malformed").alias("n_malformed"),
        F.max("timestamp_inserted").alias("loaded_at"),
    )
    has_null_key = has_null(model.key)
    batches = by_key.groupBy(lit(model.tag).alias("model"), "id_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.sum("n").alias("n_documents"),
        F.sum("n_malformed").alias("n_malformed"),
        F.sum(when(has_null_key, col("n")).otherwise(0)).alias("n_null_keys"),
        count_if((col("n") > 1) & (~has_null_key | nulls_match)).alias(
            "n_repeated_keys"
        ),
    )
    return _with_accepted_flag(batches)


def find_duplicate_candidates(documents: DataFrame, model: DocumentModel) -> DataFrame:
    """Return all documents whose non-null key repeats in their batch, plus a few false positives.

    Only key hashes are shuffled. ``documents`` is read twice and should be checkpointed.
    """
    key_hash = xxhash64("id_file", *model.key)
    hashed_docs = documents.where(~has_null(model.key)).withColumn("code", key_hash)
    duplicate_hashes = hashed_docs.groupBy("code").count().where("count > 1")
    return build_bloom_filter(duplicate_hashes, ["code"])(hashed_docs).drop("code")


def validate_checkpointed_batches(
    documents: DataFrame, model: DocumentModel
) -> DataFrame:
    """Like ``validate_batches``, optimized for large inputs that are cheap to re-read.

    Only key hashes are shuffled. Full keys are then compared where a hash is duplicated.
    """
    key_cols = ["id_file", *model.key]
    candidates = find_duplicate_candidates(documents, model)
    duplicate_keys = (
        candidates.groupBy(*key_cols)
        .count()
        .where("count > 1")
        .select("id_file", "count")
    )
    is_document = col("count").isNull()
    batches = (
        documents.unionByName(duplicate_keys, allowMissingColumns=True)
        .groupBy(lit(model.tag).alias("model"), "id_file")
        .agg(
            F.max("timestamp_inserted").alias("loaded_at"),
            count_if(is_document).alias("n_documents"),
            count_if("malformed").alias("n_malformed"),
            count_if(is_document & has_null(model.key)).alias("n_null_keys"),
            count("count").alias("n_repeated_keys"),
        )
    )
    return _with_accepted_flag(batches)


def _with_accepted_flag(batches: DataFrame) -> DataFrame:
    return batches.withColumn(
        "accepted", col("n_malformed") + col("n_repeated_keys") == 0
    )


def audit_batches(lake: DataFrame) -> DataFrame:
    """Validate all batches of both models and number each model's in load order (``load_no``)."""
    matches, offers = (validate_batches(model.parse(lake), model) for model in MODELS)
    return with_row_number(
        matches.unionByName(offers), ["model"], LOAD_ORDER, "load_no"
    ).select(
        "model",
        "id_file",
        "loaded_at",
        "load_no",
        "n_documents",
        "n_malformed",
        "n_null_keys",
        "n_repeated_keys",
        "accepted",
    )


def _find_violation_candidates(
    lake: DataFrame, model: DocumentModel, lacks_season: Column
) -> DataFrame:
    """Return each candidate document's ``id`` and the columns that violations are grouped by."""
    documents = model.parse(lake).where(lacks_season | ~has_null(model.key))
    key_cols = (when(~lacks_season, col(name)).alias(name) for name in model.key)
    return documents.select(
        "id", "id_file", lacks_season.alias("lacks_season"), *key_cols
    )


def _find_violations(
    lake: DataFrame, model: DocumentModel, lacks_season: Column, num_partitions: int
) -> DataFrame:
    """Find key violations by counting documents per key across ``num_partitions`` partitions.

    Nearly all keys are unique, so map-side aggregation would only hold a split's keys in memory.
    Hot keys are detected by sampling and salted across all partitions. The sample affects only
    where documents are counted, so the counts are exact.
    """
    group_cols = ["id_file", "lacks_season", *model.key]
    sample = lake.where(xxhash64("id") % _PROBE_RATE == 0)
    hot_keys = (
        _find_violation_candidates(sample, model, lacks_season)
        .groupBy(xxhash64(*group_cols).alias("code"))
        .agg((count("*") >= _FREQUENT_IN_PROBE).alias("frequent"))
        .where("frequent")
    )
    hashed_docs = _find_violation_candidates(lake, model, lacks_season).withColumn(
        "code", xxhash64(*group_cols)
    )
    is_violation = col("lacks_season") | (col("n_documents") > 1)
    violation_type = when(col("lacks_season"), "missing_season").otherwise(
        "repeated_key"
    )
    return (
        lookup(hashed_docs, checkpoint_for_lookup(hot_keys), ["code"], "left")
        .select(
            "id",
            *group_cols,
            when(col("frequent"), F.hash("id") % num_partitions).alias("share"),
        )
        .repartition(num_partitions, *group_cols, "share")
        .groupBy(*group_cols, "share")
        .agg(F.min("id").alias("first_id"), count("*").alias("n_documents"))
        .where(is_violation | col("share").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.min("first_id").alias("first_id"),
            F.sum("n_documents").alias("n_documents"),
        )
        .where(is_violation)
        .withColumns({"model": lit(model.tag), "violation": violation_type})
    )


def key_violations(lake: DataFrame) -> DataFrame:
    """Report duplicate keys within a batch, and batches containing matches with no season."""
    num_partitions = partition_count_for_rows(lake.sparkSession, lake.count())
    matches = _find_violations(
        lake, MATCH_MODEL, col("season").isNull(), num_partitions
    )
    offers = _find_violations(lake, OFFER_MODEL, lit(False), num_partitions)
    return matches.unionByName(offers, allowMissingColumns=True).select(
        "first_id",
        "model",
        "id_file",
        "violation",
        *MATCH_MODEL.key,
        *OFFER_MODEL.key,
        "n_documents",
    )


def duplicate_batches(lake: DataFrame) -> DataFrame:
    """Find batches with the same multiset of documents as an earlier batch of the same model.

    A batch's fingerprint is the sum of its documents' SHA-256 digests, in four exact 60-bit
    parts. Sums are order-independent, account for duplicates and are combined map-side, so no
    documents are shuffled.
    """
    digests = lake.where(col("model").isNotNull()).withColumn(
        "digest", sha2("document", 256)
    )
    digest_parts = {
        f"part_{n}": conv(substring("digest", 15 * n + 1, 15), 16, 10).cast(
            "decimal(28,0)"
        )
        for n in range(4)
    }
    batches = checkpoint(
        digests.groupBy("model", "id_file").agg(
            count("*").alias("n_documents"),
            F.max("timestamp_inserted").alias("loaded_at"),
            *(F.sum(part).alias(name) for name, part in digest_parts.items()),
        )
    )
    fingerprint_cols = ["model", "n_documents", *digest_parts]
    originals = batches.groupBy(*fingerprint_cols).agg(
        F.min(struct(*LOAD_ORDER))["id_file"].alias("original_id_file")
    )
    return (
        lookup(batches, originals, fingerprint_cols)
        .where(col("id_file") != col("original_id_file"))
        .select("model", "id_file", "original_id_file", "n_documents", "loaded_at")
    )
