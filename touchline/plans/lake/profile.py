"""Data profiling for the lake: JSON key statistics, frequent values and cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    is_variant_null,
    length,
    lit,
    lpad,
    posexplode_outer,
    spark_partition_id,
    struct,
    xxhash64,
    year,
)
from pyspark.sql.types import VariantType

from touchline.functions.documents import (
    extract_json_entries,
    deduplicate_keys,
    variant_to_string,
    extract_json_fields,
)
from touchline.functions.instants import to_utc_date
from touchline.operators.joins import lookup
from touchline.operators.lineage import with_pushdown_barrier, checkpoint
from touchline.operators.merge import has_null
from touchline.plans.lake.parsing import MATCH_HEADERS, parse_matches
from touchline.schemas import LEAGUE, MATCH_KEY
from touchline.sources.warehouse import Table

# 2^14 HLL registers take about 8 kB and give a standard error of 0.8 percent.
SKETCH_PRECISION = 14
# Pre-aggregate partial sketches into this many groups so that no single task merges them all.
MERGE_GROUPS = 256

CARDINALITY_SKETCHES = Table(
    "cardinality_sketches",
    "load_year int, n_documents bigint, matches binary, teams binary",
    cluster_by=("load_year",),
)


def key_profile(lake: DataFrame) -> DataFrame:
    """Profile each model's top-level JSON keys: presence, nulls, types and first and last seen."""
    parsed = lake.select(
        "model",
        "timestamp_inserted",
        with_pushdown_barrier(extract_json_entries(col("document")).alias("entries")),
    )
    entries = parsed.select(
        "model",
        "timestamp_inserted",
        posexplode_outer(deduplicate_keys(col("entries"))).alias("position", "entry"),
    )
    value = col("entry.value")
    with_length = entries.withColumn("length", length(variant_to_string(value)))
    # n_first counts each document once, under its first key, so one pass also gives model totals.
    key_stats = checkpoint(
        with_length.groupBy("model", col("entry.key").alias("json_key")).agg(
            count("*").alias("n_documents"),
            count_if(coalesce("position", lit(0)) == 0).alias("n_first"),
            count_if(value.isNull() | is_variant_null(value)).alias("n_null"),
            count("length").alias("n_text"),
            F.max("length").alias("max_length"),
            F.min("timestamp_inserted").alias("first_seen"),
            F.max("timestamp_inserted").alias("last_seen"),
        )
    )
    model_totals = key_stats.groupBy("model").agg(F.sum("n_first").alias("n_rows"))
    non_null_keys = key_stats.where(col("json_key").isNotNull())
    return lookup(non_null_keys, model_totals, ["model"], nulls_match=True).select(
        "model",
        "json_key",
        "n_documents",
        (col("n_rows") - col("n_documents")).alias("n_missing"),
        "n_null",
        (col("n_documents") - col("n_null") - col("n_text")).alias("n_not_text"),
        "max_length",
        "first_seen",
        "last_seen",
    )


def build_cardinality_sketches(lake: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of complete match keys and teams per UTC load year."""
    documents = parse_matches(lake, ["timestamp_inserted"]).where(~has_null(MATCH_KEY))
    partial_sketches = (
        documents.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy(
            year(to_utc_date(col("timestamp_inserted"))).alias("load_year"),
            "merge_group",
        )
        .agg(
            count("*").alias("n_documents"),
            hll_sketch_agg(xxhash64(*MATCH_KEY), SKETCH_PRECISION).alias("matches"),
            hll_sketch_agg(xxhash64("home_team"), SKETCH_PRECISION).alias("hosts"),
            hll_sketch_agg(xxhash64("away_team"), SKETCH_PRECISION).alias("visitors"),
        )
    )
    return partial_sketches.groupBy("load_year").agg(
        F.sum("n_documents").alias("n_documents"),
        hll_union_agg("matches").alias("matches"),
        hll_union_agg(hll_union("hosts", "visitors")).alias("teams"),
    )


def estimate_cardinality(sketches: DataFrame) -> DataFrame:
    """Merge the sketches and estimate distinct counts per year and overall (period ``all``)."""
    estimates = sketches.rollup("load_year").agg(
        F.sum("n_documents").alias("n_documents"),
        hll_sketch_estimate(hll_union_agg("matches")).alias("approx_matches"),
        hll_sketch_estimate(hll_union_agg("teams")).alias("approx_teams"),
    )
    period = coalesce(lpad(col("load_year").cast("string"), 4, "0"), lit("all"))
    return estimates.select(
        period.alias("period"), "n_documents", "approx_matches", "approx_teams"
    )


def find_frequent_values(lake: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the raw string values that make up at least ``min_share`` of a match field.

    Uses fixed-size frequent-items sketches to avoid counting every distinct value. Their error is
    less than a quarter of ``min_share``, so a threshold of three quarters of it reports every value
    above ``min_share`` and none below half of it.
    """
    fields = list(MATCH_HEADERS.values())
    parsed = lake.where(col("model") == LEAGUE).select(
        with_pushdown_barrier(
            extract_json_fields(col("document"), fields, VariantType()).alias("cells")
        )
    )
    field_structs = (
        struct(
            lit(name).alias("field"),
            variant_to_string(col("cells")[name]).alias("text"),
        )
        for name in fields
    )
    values = parsed.select(inline(array(*field_structs))).where(col("text").isNotNull())

    max_items_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    partial_sketches = (
        values.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("field", "merge_group")
        .agg(
            count("*").alias("n_values"),
            expr(f"approx_top_k_accumulate(text, {max_items_tracked})").alias("sketch"),
        )
    )
    merged = partial_sketches.groupBy("field").agg(
        F.sum("n_values").alias("n_values"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(
        "field", top_items.alias("field_value", "approx_count"), "n_values"
    ).where(col("approx_count") >= 0.75 * min_share * col("n_values"))
