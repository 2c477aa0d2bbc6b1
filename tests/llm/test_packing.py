"""Tests for document chunking and sequence packing."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from hearsift.llm.packing import pack
from hearsift.llm.packing.bins import best_fit_decreasing, lower_bound
from hearsift.llm.queries import best_fit_packing

LENGTHS = st.lists(st.integers(1, 21), max_size=8)


def count_sequences(rows: list[dict], capacity: int) -> int:
    """Count the sequences, asserting that each has no gaps and fits within `capacity`."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def min_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    placements = [(*loads, lengths[0])] + [
        (*loads[:i], load + lengths[0], *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + lengths[0] <= capacity
    ]
    return min(
        min_bin_count(lengths[1:], capacity, placement) for placement in placements
    )


@settings(deadline=None)
@given(LENGTHS, st.integers(21, 24))
def test_optimal_bin_count_is_between_lower_bound_and_heuristic(lengths, capacity):
    items = np.array(lengths, np.int64)
    loads = np.bincount(best_fit_decreasing(items, capacity), items)
    assert loads.max(initial=0) <= capacity
    bound = lower_bound(items, capacity)
    optimum = min_bin_count(lengths, capacity)
    assert math.ceil(sum(lengths) / capacity) <= bound <= optimum <= len(loads)


@given(st.lists(st.integers(1, 21), max_size=40))
def test_assigns_each_item_to_best_fit_bin(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 21), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    items = np.array(lengths, np.int64)
    assert sorted(np.bincount(best_fit_decreasing(items, 21), items)) == sorted(loads)


@pytest.mark.parametrize(
    ("lengths", "bins"), [([51] * 10, 10), ([34] * 10, 5), ([75, 30] * 6, 8)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins > math.ceil(sum(lengths) / 100)


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(20, 60)) for doc_id in range(3000)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    counts = []
    for exchanges in (0, 3):
        packed = pack(
            pieces_df, 100, partition_pieces=60, max_exchanges=exchanges
        ).toArrow()
        assert sorted(packed["doc_id"].to_pylist()) == list(range(3000))
        assert min(packed["gap"].to_pylist()) == 0
        counts.append(count_sequences(packed.to_pylist(), 100))
    assert counts[1] < counts[0]


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(PySparkException, match="between 0 and 4"):
        pack(
            spark.createDataFrame([(1, 0, 5)], "doc_id long, piece int, length long"), 4
        )
