"""Test the generic operators for correctness and for spreading skewed keys across tasks."""

from __future__ import annotations

import itertools
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, levenshtein, spark_partition_id

from tests.builders import create_df
from tests.support import to_multiset, get_executed_plan, collect_row_counts, settings
from touchline.operators import ordered
from touchline.operators.arrow_batches import per_group
from touchline.operators.components import connected_components
from touchline.operators.joins import fits_broadcast, lookup
from touchline.operators.lineage import (
    CHECKPOINT_SETTING,
    LoopState,
    new_workspace_path,
    checkpoint,
    get_shared_dir,
)
from touchline.operators.merge import upsert, assign_compact_ids
from touchline.operators.similar_names import LONG_TEXT_LENGTH, find_similar_texts


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and some keys and values are null."""
    return spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, nullif(id % 500, 7)) AS key",
        "IF(id % 4000 < 3000, NULL, hash(id) % 100) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_prefix_scans_match_window_functions(spark, cluster_like, skewed, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy(desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expr_pairs = {
        "total": (ordered.running_sum(value), F.sum(value).over(window)),
        "peak": (
            ordered.running_max(value).before_row(),
            F.max(value).over(preceding_window),
        ),
        "last": (
            ordered.running_last(value).before_row(),
            last(value, True).over(preceding_window),
        ),
    }
    with settings(spark, {"spark.sql.shuffle.partitions": 40}):
        groups = ordered.sort_within_groups(skewed, keys, [desc("id")])
        actual_df = groups.scan(
            **{name: pair[0] for name, pair in expr_pairs.items()}
        ).rows
        assert collect_row_counts(actual_df) == collect_row_counts(
            skewed.withColumns({n: p[1] for n, p in expr_pairs.items()})
        )
    max_partition_rows = (
        groups.chunks.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < 30_000 / 20


@pytest.mark.parametrize("n", [3, 2000])
def test_top_n_per_group(cluster_like, skewed, n):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    top_df = ordered.top_n_per_group(skewed, ["key"], ["id"], n, "place")
    assert collect_row_counts(top_df) == collect_row_counts(
        skewed.withColumn("place", row_number).where(col("place") <= n)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_applies_skew_join_between_aggregations(spark, skewed, how):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    key_counts_df = skewed.where("key < 400").groupBy("key").count()
    checksum = F.sum(
        F.hash("id", "count") if how in ("inner", "left") else F.hash("id")
    )
    with settings(spark, skew_join_conf):
        skew_join_df = (
            lookup(skewed, key_counts_df, ["key"], how).groupBy("key").agg(checksum)
        )
        plain_join_df = (
            skewed.join(key_counts_df, "key", how).groupBy("key").agg(checksum)
        )
        assert "skew=true" in get_executed_plan(
            skew_join_df
        ) and "skew=true" not in get_executed_plan(plain_join_df)
        assert collect_row_counts(skew_join_df) == collect_row_counts(plain_join_df)


def test_fits_broadcast_uses_measured_size(spark):
    small_df, large_df = (
        spark.range(40).selectExpr(f"repeat('x', {n}) AS text") for n in (9, 1 << 20)
    )
    assert fits_broadcast(small_df) and fits_broadcast(small_df.limit(0))
    assert not fits_broadcast(large_df) and not fits_broadcast(spark.range(2_000_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not fits_broadcast(small_df)


def test_per_group_handles_groups_spanning_arrow_batches():
    table = pa.table({"key": list("aaaaabbc"), "value": range(8)})

    def sum_by_key(group):
        return group.group_by("key").aggregate([("value", "sum")])

    totals = pa.Table.from_batches(
        per_group(iter(table.to_batches(2)), sum_by_key, "key")
    )
    assert totals.to_pydict() == {"key": ["a", "b", "c"], "value_sum": [10, 11, 7]}


@pytest.mark.parametrize(
    ("nulls_match", "null_key_rows"),
    [(False, [(4, None, 1, 1), (None, None, 5, None)]), (True, [(4, None, 5, 1)])],
)
def test_upsert(spark, nulls_match, null_key_rows):
    rows = [
        (1, "twice", 1, 1),
        (2, "twice", 2, 2),
        (3, "absent", 3, 3),
        (4, None, 1, 1),
    ]
    target_df = create_df(spark, "id bigint, key string, a int, b int", rows)
    updates_df = create_df(
        spark,
        "key string, a int, b int",
        [("twice", None, 9), ("new", 7, None), (None, 5, None)],
    )
    merged_df = upsert(
        target_df, updates_df, ["key"], ["a", "b"], nulls_match=nulls_match
    )
    non_null_key_rows = [
        (1, "twice", 1, 9),
        (2, "twice", 2, 9),
        (3, "absent", 3, 3),
        (None, "new", 7, None),
    ]
    assert collect_row_counts(merged_df.drop("action")) == to_multiset(
        non_null_key_rows + null_key_rows
    )
    actions = dict(merged_df.where("key IS NOT NULL").select("key", "action").collect())
    assert actions == {"twice": "updated", "absent": "unchanged", "new": "inserted"}


def test_compact_ids_do_not_overflow_near_bigint_max(spark):
    max_id = 2**63 - 200
    df = checkpoint(
        spark.range(100).repartition(7).selectExpr("IF(id < 5, id, NULL) AS id")
    )
    ids = {row.id for row in assign_compact_ids(df, after=max_id).collect()}
    assert len(ids) == 100 and {n for n in ids if n <= max_id} == set(range(5))


@pytest.mark.parametrize("chunk_size", [1, 50, 1_000_000])
def test_connected_components_on_chain_and_star_graphs(spark, chunk_size):
    chain_edges = spark.range(3000).where("id % 1000 != 999").selectExpr("id", "id + 1")
    star_edges = spark.range(3001, 4000).selectExpr("id", "3000L")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": chunk_size}):
        labels = connected_components(
            chain_edges.union(star_edges), chunk_size
        ).collect()
    assert sorted(node for node, _ in labels) == list(range(4000))
    assert all(node // 1000 == label // 1000 for node, label in labels)
    assert len({label for _, label in labels}) == 4


def test_find_similar_texts_matches_brute_force_levenshtein(spark):
    rng = random.Random(5)
    texts = {"".join(t) for n in range(6) for t in itertools.product("ab", repeat=n)}
    for length in (
        LONG_TEXT_LENGTH - 1,
        LONG_TEXT_LENGTH + 1,
        LONG_TEXT_LENGTH + 3,
        400,
    ):
        original = "".join(rng.choices("abcdef", k=length))
        for _ in range(25):
            text = original
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(text))
                text = (
                    text[:pos] + rng.choice(["", "x"]) + text[pos + rng.randrange(2) :]
                )
            texts.add(text)
    pairs_df = create_df(
        spark, "a string, b string", itertools.product(texts - {""}, repeat=2)
    )
    expected_df = pairs_df.withColumn("distance", levenshtein("a", "b")).where(
        "distance <= 2"
    )
    texts_df = create_df(spark, "text string", [(text,) for text in [*texts, None]])
    assert collect_row_counts(
        find_similar_texts(texts_df, texts_df)
    ) == collect_row_counts(expected_df)


def test_find_similar_texts_joins_only_on_signature(spark):
    texts_df = create_df(spark, "text string", [("alba1",), ("alba2",), ("albe1",)])
    pairs_df = find_similar_texts(texts_df, texts_df).where(
        "right(sought, 1) = right(known, 1) AND distance > 0"
    )
    (join_node,) = (
        line for line in get_executed_plan(pairs_df).splitlines() if "Join" in line
    )
    assert "signature" in join_node and "sought" not in join_node
    assert collect_row_counts(pairs_df) == to_multiset(
        [("alba1", "albe1", 1), ("albe1", "alba1", 1)]
    )


@pytest.mark.parametrize("checkpoints", [0, 1, 3])
def test_size_estimates_stay_bounded_across_iterations(spark, checkpoints):
    loop = LoopState(spark, "test", checkpoints)
    state_df = spark.range(10)
    for _ in range(5):
        state_df = loop.advance(state_df.join(state_df.distinct(), "id"))
    assert state_df.count() == 10
    assert (
        state_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000
    )


def test_workspace_path_is_under_shared_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/application"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert new_workspace_path(session, "job").startswith(
        "hdfs:///shared/touchline/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
