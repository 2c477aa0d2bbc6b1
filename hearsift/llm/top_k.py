"""Exact top-k inner product search using tiled matrix multiplication and a tree merge.

Queries are partitioned into blocks and candidates into shards, both limited by rows and bytes, and
each (block, shard) tile is scored in one task. Nothing is broadcast, so either side can be of any
size. A row is shuffled once per tile it belongs to, so tiles are as large as a task can safely fit.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hearsift.functions.arithmetic import ColumnOrName
from hearsift.llm.arrays import (
    sizes_to_offsets,
    enumerate_runs,
    to_list_array,
    run_starts,
)
from hearsift.llm.exchange import group_round_robin

_LONG_MAX = 2**63 - 1

_BYTES_PER_COMPONENT = 8

# A tile's scores are computed and reduced in batches of this many queries.
_QUERY_BATCH_SIZE = 64

# Each tile runs in its own task, up to this limit.
_MAX_TASKS = 100_000


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if any component is null or non-finite."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(_is_finite(vector), scaled)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own_id: bool = False,
    block_rows: int = 32_768,
    shard_rows: int = 32_768,
    fan_in: int = 32,
    side_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query: query_id, rank (1-based), id, score.

    Ties are broken by the smaller integer id. If both sides have integer vectors, scores are exact
    longs, clamped to the range of that type; otherwise they are doubles. Shorter vectors are
    zero-padded. Rows with a null id or vector, or with a null or non-finite component, are dropped.
    Rows with the same id are deduplicated, keeping the highest score. Other columns are ignored,
    and the result is empty if either side is empty.

    The last four parameters only affect performance. A block or shard holds at most about
    `side_bytes` of vectors, so longer vectors mean fewer rows.
    """
    if min(k, block_rows, shard_rows, side_bytes, fan_in - 1) < 1:
        raise ValueError(
            "k and the tile sizes must be positive, and the fan-in at least 2"
        )
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    numeric_type = "long" if is_integral else "double"
    queries, candidates = (
        df.select(
            df[id_col].cast("long"), df[vector_col].cast(f"array<{numeric_type}>")
        )
        .toDF("id", "vector")
        .where(F.col("id").isNotNull() & _is_finite("vector"))
        for df in (queries, candidates)
    )
    cores = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = _estimate_num_partitions(queries, block_rows, side_bytes)
    num_shards = max(
        math.ceil(cores / num_blocks),
        _estimate_num_partitions(candidates, shard_rows, side_bytes),
    )

    def group_by_tile(df: DataFrame, block: Column, shard: Column):
        bucketed_df = df.select("*", block.alias("block"), shard.alias("shard"))
        tiled_df = bucketed_df.selectExpr(
            "id", "vector", f"block * {num_shards} + shard AS tile"
        )
        # Tiles have small inputs but are expensive to compute, so they must not be coalesced by size.
        return group_round_robin(
            tiled_df, "tile", min(num_blocks * num_shards, _MAX_TASKS)
        )

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, exclude_own_id, num_shards)

    hit_type = f"struct<cost: {numeric_type}, id: long>"
    partial_results = (
        group_by_tile(queries, hash_to_bucket(num_blocks), explode_buckets(num_shards))
        .cogroup(
            group_by_tile(
                candidates, explode_buckets(num_blocks), hash_to_bucket(num_shards)
            )
        )
        .applyInArrow(search, f"query_id long, branch long, best array<{hit_type}>")
    )
    return (
        _merge_top_k(partial_results, num_shards, k, fan_in)
        .select("query_id", F.posexplode("best").alias("place", "hit"))
        .select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            F.col("hit.id").alias(id_col),
            (0 - F.col("hit.cost")).alias("score"),
        )
    )


def _estimate_num_partitions(df: DataFrame, target_rows: int, target_bytes: int) -> int:
    num_rows, num_components = df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("vector")))
    ).first()
    return math.ceil(
        max(
            1,
            num_rows / target_rows,
            num_components * _BYTES_PER_COMPONENT / target_bytes,
        )
    )


def _is_finite(vector: ColumnOrName) -> Column:
    # Spark orders NaN above infinity.
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def _merge_top_k(df: DataFrame, num_branches: int, k: int, fan_in: int) -> DataFrame:
    """Merge each query's top-k lists, up to `fan_in` at a time. Cost is the negated score."""
    top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while True:
        df = df.groupBy("query_id", F.expr(f"branch div {fan_in}").alias("branch")).agg(
            top_hits
        )
        num_branches = math.ceil(num_branches / fan_in)
        if num_branches == 1:
            return df


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool, num_shards: int
) -> pa.Table:
    """Return the top `k` hits in a shard, unsorted, for each query in a block."""
    branch = shard["tile"][0].as_py() % num_shards if len(shard) else 0
    (query_ids, query_offsets, left), (ids, offsets, right) = _to_padded_matrix(
        block
    ), _to_padded_matrix(shard)
    width = min(left.shape[1], right.shape[1])
    output_dtype = left.dtype
    exact_dtype = _select_exact_dtype(left, right, width)
    left = left[:, :width].astype(exact_dtype)
    right = right[:, :width].astype(exact_dtype)

    counts = np.zeros(len(query_ids), np.int64)
    costs = [np.empty(0, output_dtype)]
    hit_ids = [ids[:0]]
    for batch_start in range(0, len(query_ids) if len(ids) else 0, _QUERY_BATCH_SIZE):
        batch_offsets = query_offsets[batch_start : batch_start + _QUERY_BATCH_SIZE + 1]
        scores = _compute_scores(left[batch_offsets[0] : batch_offsets[-1]], right)
        if scores.shape != (len(batch_offsets) - 1, len(ids)):
            max_by_query = np.maximum.reduceat(
                scores, batch_offsets[:-1] - batch_offsets[0]
            )
            scores = np.maximum.reduceat(max_by_query, offsets[:-1], axis=1)
        # Fetch one extra hit in case the query itself is in the top k.
        row, column = _top_k_indices(scores, k + exclude_own_id)
        if exclude_own_id:
            is_not_self = query_ids[batch_start + row] != ids[column]
            row = row[is_not_self]
            column = column[is_not_self]
        np.add.at(counts, batch_start + row, 1)
        costs.append(-scores[row, column].astype(output_dtype))
        hit_ids.append(ids[column])

    top_hits = pa.StructArray.from_arrays(
        [np.concatenate(costs), np.concatenate(hit_ids)], ["cost", "id"]
    )
    return pa.table(
        {
            "query_id": query_ids,
            "branch": np.full(len(query_ids), branch),
            "best": to_list_array(top_hits, sizes_to_offsets(counts)),
        }
    )


def _to_padded_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ids, their row offsets, and the matrix of zero-padded vectors."""
    table = table.sort_by("id")
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks()
    values = vectors.flatten().to_numpy()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), sizes.max(initial=0)), values.dtype)
    if matrix.size == len(values):
        matrix = values.reshape(matrix.shape)
    else:
        matrix[enumerate_runs(sizes)] = values
    starts = run_starts(ids)
    return ids[starts], np.append(starts, len(ids)), matrix


def _select_exact_dtype(left: np.ndarray, right: np.ndarray, width: int) -> type:
    """Return the fastest dtype that keeps integer products and sums exact."""
    if left.dtype.kind == "f":
        return np.float64
    max_magnitudes = (
        max(int(side.max(initial=0)), -int(side.min(initial=0)))
        for side in (left, right)
    )
    bound = width * math.prod(max_magnitudes)
    limits = ((np.float32, 2**24), (np.float64, 2**53), (np.int64, _LONG_MAX))
    return next((dtype for dtype, limit in limits if bound <= limit), object)


def _compute_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    scores = left @ right.T
    if scores.dtype == object:
        return scores.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)
    # Very large doubles can overflow in both directions and sum to NaN; rank those scores last.
    return (
        np.fmax(scores, -np.inf, out=scores) if scores.dtype == np.float64 else scores
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores without sorting; lower columns win ties."""
    k = min(k, scores.shape[1])
    kth = np.partition(scores, -k, axis=1)[:, [-k]]
    is_selected = scores >= kth
    tied_rows = np.flatnonzero(is_selected.sum(axis=1) > k)
    is_above = scores[tied_rows] > kth[tied_rows]
    is_equal = scores[tied_rows] == kth[tied_rows]
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    is_selected[tied_rows] = is_above | (
        is_equal & (is_equal.cumsum(axis=1) <= remaining_slots)
    )
    return np.nonzero(is_selected)
