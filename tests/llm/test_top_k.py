"""Tests for exact top-k search, checked against a brute-force reference."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hearsift.llm.top_k import top_k
from tests.rows import physical_plan, sorted_values


def brute_force_top_k(
    queries: list, candidates: list, k: int, exclude_own_id: bool
) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries):
        costs = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_own_id
        ]
        ranked = enumerate(sorted(costs)[:k], 1)
        results += [(query_id, rank, vec_id, -cost) for rank, (cost, vec_id) in ranked]
    return results


@pytest.mark.parametrize(
    ("kind", "components", "exclude_own_id"),
    [
        ("int", [-1, 0, 1], True),
        ("long", [-(10**5), 3, 10**5 + 1], False),
        ("long", [-(10**9), 1, 10**9 + 1], True),
        ("double", [-0.5, 0.25, 2.0], False),
    ],
)
def test_small_tiles_and_deep_merge_tree_match_brute_force(
    spark, kind, components, exclude_own_id
):
    rng = random.Random(0)
    rows = [
        (vec_id, rng.choices(components, k=rng.choice([3, 4]))) for vec_id in range(400)
    ]
    vectors_df = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
    tiling = {"block_rows": 150, "shard_rows": 50, "fan_in": 2}
    queries_df = vectors_df.where("vec_id < 290")
    result_df = top_k(
        queries_df, vectors_df, 7, exclude_own_id=exclude_own_id, **tiling
    )
    assert sorted_values(result_df) == brute_force_top_k(
        rows[:290], rows, 7, exclude_own_id
    )


def test_high_dimensional_vectors_use_more_and_smaller_tiles(spark):
    rng = random.Random(1)
    rows = [(vec_id, rng.choices(range(-9, 10), k=500)) for vec_id in range(60)]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    result_df = top_k(vectors_df, vectors_df, 3, side_bytes=10 * 500 * 8)
    assert sorted_values(result_df) == brute_force_top_k(
        rows, rows, 3, exclude_own_id=False
    )
    task_counts = re.findall(
        r"direct_shuffle_partition_id\(task#\d+\), (\d+)", physical_plan(result_df)
    )
    assert task_counts and min(map(int, task_counts)) >= 6 * 6


def test_handles_duplicate_and_null_ids_overflow_and_extra_columns(spark):
    rows = [
        (1, [1, 0]),
        (1, [0, 1]),
        (2, [5, 0]),
        (2, [0, 7]),
        (3, [2**62, 0]),
        (None, [9, 9]),
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["id", "vector", "tile", "score"], F.lit("x"))
    )
    result_df = top_k(
        vectors_df.where("vec_id < 3"), vectors_df, 5, exclude_own_id=True
    )
    expected = [(1, 1, 3, 2**62), (1, 2, 2, 7), (2, 1, 3, 2**63 - 1), (2, 2, 1, 7)]
    assert sorted_values(result_df) == expected
    assert "Broadcast" not in physical_plan(
        result_df
    ) and "Cartesian" not in physical_plan(result_df)
    assert top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()
