"""Tests for the generic DataFrame operators against brute-force results."""

import random
from collections import Counter
from itertools import permutations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hearsift.operators import cooccurrence, joins
from hearsift.operators.cooccurrence import top_cooccurring_items
from hearsift.operators.execution import get_checkpoint_dir
from hearsift.operators.forests import resolve_roots
from hearsift.operators.ranking import with_row_numbers, top_n_per_group
from tests.rows import physical_plan, settings, sorted_values

NO_PARTITION_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.mark.parametrize("within", [[], ["team"]])
def test_row_numbers_continue_across_partitions(spark, within):
    df = spark.range(500).selectExpr(
        "id", "nullif(least(id % 7, 2), 0) team", "id % 11 rank"
    )
    partition_clause = "PARTITION BY team" if within else ""
    expected_df = df.selectExpr(
        "id", f"row_number() OVER ({partition_clause} ORDER BY rank DESC, id) AS n"
    )
    with settings(spark, NO_PARTITION_COALESCING_CONF):
        numbered_df = with_row_numbers(df, [F.desc("rank"), "id"], "n", within)
        assert sorted_values(numbered_df, "id", "n") == sorted_values(expected_df)


def test_top_n_per_group_handles_hot_and_null_keys(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 2, NULL, 'hot') AS key")
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 3, "place")
    assert sorted_values(top_df, "id", "place") == [
        (0, 2),
        (1, 1),
        (997, 3),
        (998, 2),
        (999, 1),
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit * len('{"id":10}'))
    stored_df = spark.range(10)
    batch_df = spark.range(8, 11)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for joined_df in (
            stored_df.join(joins.broadcast_if_small(batch_df), "id"),
            batch_df.join(
                joins.prefilter_for_join(stored_df, batch_df, ["id"], 3), "id"
            ),
        ):
            assert sorted_values(joined_df, "id") == [8, 9]
            assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("limit", [0, 10_000])
def test_id_filter_and_skewed_lookup_results_do_not_depend_on_broadcast_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    expected_ids = [-(2**63), -5, 7, 10**12, 2**63 - 1]
    stored_df = spark.createDataFrame(
        [(n,) for n in [*expected_ids, 6, 2**62]], "id long"
    )
    batch_df = spark.createDataFrame(
        [(n,) for n in [*expected_ids, 7, None]], "id long"
    )
    id_filter = joins.IdFilter.of(batch_df, "id")
    assert not any(low <= 2**62 <= high for low, high in id_filter.ranges)
    assert sorted_values(id_filter.select(stored_df), "id") == expected_ids
    assert sorted_values(id_filter.exclude(stored_df), "id") == [6, 2**62]
    assert (
        set(expected_ids)
        <= set(sorted_values(id_filter.narrow(stored_df), "id"))
        <= {*expected_ids, 6}
    )

    skewed_df = spark.range(100).selectExpr("id", "int(id > 0) AS key")
    lookup_df = spark.range(1, 2).selectExpr("int(id) AS key", "'hot' AS label")
    joined_df = joins.skewed_lookup_join(skewed_df, lookup_df, "key", spread_by="id")
    assert sorted_values(joined_df, "label") == [None, *["hot"] * 99]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("kind", ["long", "string", "binary"])
def test_salted_join_distributes_hot_and_null_keys_and_matches_plain_join(
    spark, monkeypatch, how, kind
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END"
    left_df = spark.range(9000).selectExpr(
        "id", f"CAST(string({key_expr}) AS {kind}) AS key"
    )
    right_df = spark.range(8000).selectExpr(
        f"CAST(string(id div 2) AS {kind}) AS key", "id AS other"
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = joins.salted_join(
            left_df, right_df, "key", "id", how, most_per_key=9000
        )
        assert sorted_values(joined_df) == sorted_values(
            left_df.join(right_df, "key", how)
        )
        key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert max(Counter(key_partitions).values()) < 2000


def test_salted_join_keeps_all_rows_when_hot_keys_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    left_df = spark.range(4500).selectExpr("id", "id % 1500 AS key")
    right_df = spark.range(1500).toDF("key")
    joined_df = joins.salted_join(left_df, right_df, "key", "id", most_per_key=3)
    assert sorted_values(joined_df, "id") == list(range(4500))


def test_salting_is_skipped_without_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "BYTES_PER_TASK", 0)
    joined_df = joins.salted_join(spark.range(100), spark.range(10), "id", "id")
    assert "_salt" not in physical_plan(joined_df)


def test_resolve_roots_handles_skewed_parent(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    nodes_df = spark.range(200).selectExpr(
        "id", "greatest(least(id - 1, 3), 0) AS parent"
    )
    assert sorted_values(resolve_roots(nodes_df, "id", "parent")) == [
        (node, 0) for node in range(200)
    ]


def test_resolve_roots_handles_long_chain_and_isolated_node(spark):
    nodes_df = spark.range(-1, 100).selectExpr(
        "id", "if(id <= 0, id, id - 1) AS parent"
    )
    roots = sorted_values(resolve_roots(nodes_df, "id", "parent"))
    assert roots == [(-1, -1), *((node, 0) for node in range(100))]


@pytest.mark.parametrize("max_paired_length", [0, 3, 100])
def test_top_cooccurring_items_match_brute_force(spark, monkeypatch, max_paired_length):
    monkeypatch.setattr(cooccurrence, "FAMILIES_PER_BLOCK", 3)
    rng = random.Random(max_paired_length)
    names = [f"k{i}" for i in range(120)]
    item_lists = [rng.choices(names[:40], k=rng.randint(0, 3)) for _ in range(80)]
    item_lists += [rng.sample(names, 30) for _ in range(4)]
    item_lists += [*item_lists[::3], ["alone"], ["twice", "twice"], None]

    item_sets = [set(items or ()) for items in item_lists]
    pair_counts = Counter(
        pair for items in item_sets for pair in permutations(items, 2)
    )
    expected = []
    for name, count in sorted(
        Counter(name for items in item_sets for name in items).items()
    ):
        candidates = [
            (-pair_count, other)
            for (item, other), pair_count in pair_counts.items()
            if item == name
        ]
        expected.append((name, count, min(candidates)[1] if candidates else None))

    df = spark.createDataFrame(
        [(items,) for items in item_lists], "items array<string>"
    )
    assert (
        sorted_values(top_cooccurring_items(df, F.col("items"), max_paired_length))
        == expected
    )


def test_cooccurrence_avoids_pairwise_expansion_of_large_arrays(spark):
    df = spark.range(1).selectExpr(
        "transform(sequence(100000, 129999), n -> string(n)) AS items"
    )
    counts_df = top_cooccurring_items(df, F.col("items")).groupBy("companion").count()
    assert sorted_values(counts_df) == [("100000", 29_999), ("100001", 1)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
