"""Distributed best-fit decreasing, with repacking of partitions that exceed their lower bound.

Pieces are hashed into partitions of bounded size. Each partition is packed independently and its
sequence count is compared with its lower bound. A partition that meets the bound is optimal and
final. The others keep their full sequences, and the rest are reshuffled and repacked. A new packing
replaces the previous one only if it uses fewer sequences, so no round makes the result worse.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.llm.arrays import sizes_to_offsets, run_starts
from hearsift.llm.packing.bins import best_fit_decreasing, lower_bound
from hearsift.llm.packing.pieces import SEQUENCE_TOKENS
from hearsift.llm.storage import stored
from hearsift.operators.execution import checkpoint_with_metric

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "gap")
_STATE_SCHEMA = """
    row long, tie long, length long, sequence_id long, sequence_tie long, offset long, gap int,
    is_open boolean
"""


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    key: Sequence[str] = ("doc_id", "piece"),
    partition_pieces: int = 20_000,
    max_exchanges: int = 3,
) -> DataFrame:
    """Pack the rows of `pieces` by their `length` into sequences of at most `capacity` tokens.

    Adds `sequence_id`, `offset` (within the sequence, contiguous from 0) and `gap`, replacing any
    existing columns with those names. `gap` is the optimality gap of the partition that last packed
    the piece: its sequence count minus its lower bound, where 0 proves that partition optimal.
    Other columns are passed through and shuffled only once.

    The hash of the `key` columns partitions the pieces and breaks ties between equal lengths.
    Duplicate rows are all placed, and empty input gives empty output. A null length is treated as
    0; a length that is negative or above `capacity` raises an error. Repacking stops when a round
    does not reduce the sequence count, or after `max_exchanges` reshuffles.
    """
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    length = F.zeroifnull(pieces["length"]).cast("long")
    length_error = F.raise_error(f"a piece's length is not between 0 and {capacity}")
    row_id = F.monotonically_increasing_id()
    indexed_pieces = stored(
        pieces.select(
            row_id.alias("row"),
            F.when(F.isnull(key[0]), F.xxhash64(row_id))
            .otherwise(F.xxhash64(*key))
            .alias("tie"),
            F.when(length.between(0, capacity), length)
            .otherwise(length_error)
            .alias("length"),
            F.struct("*").alias("piece"),
        ),
        "pieces",
    )
    partial_pieces = indexed_pieces.where(F.col("length") < capacity)
    placements = _compute_placements(
        partial_pieces.drop("piece"), capacity, partition_pieces, max_exchanges
    )
    full_pieces = indexed_pieces.where(F.col("length") == capacity).select(
        "piece.*", "row", F.lit(0).cast("long"), F.lit(0)
    )
    return (
        partial_pieces.join(placements, "row")
        .select("piece.*", *_PLACEMENT_COLUMNS)
        .union(full_pieces)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: `sequence_id`, `ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _compute_placements(
    items: DataFrame, capacity: int, partition_pieces: int, max_exchanges: int
) -> DataFrame:
    """Compute placements for `items` (row, tie, length), starting with one sequence per item."""

    def repack(partition: pa.Table) -> pa.Table:
        return _repack_partition(partition, capacity)

    pending = items.withColumns(
        {"sequence_id": F.col("row"), "sequence_tie": F.col("tie")}
    )
    num_pieces = num_sequences = items.count()
    is_first = F.col("row") == F.col("sequence_id")
    is_open = F.col("is_open")
    metrics = F.array(
        F.count_if(is_first), F.count_if(is_open), F.count_if(is_first & is_open)
    )
    finalized = []
    for exchange in range(max_exchanges + 1):
        num_partitions = max(1, math.ceil(num_pieces / partition_pieces))
        partition_id = F.pmod(
            F.xxhash64("sequence_tie", F.lit(exchange)), F.lit(num_partitions)
        )
        grouped = pending.withColumn("partition", partition_id).groupBy("partition")
        state, (new_num_sequences, num_pieces, num_open_sequences) = (
            checkpoint_with_metric(grouped.applyInArrow(repack, _STATE_SCHEMA), metrics)
        )
        if (
            not num_pieces
            or num_partitions == 1
            or exchange == max_exchanges
            or new_num_sequences == num_sequences
        ):
            break
        finalized.append(state.where("NOT is_open"))
        pending = state.where("is_open")
        num_sequences = num_open_sequences
    return reduce(DataFrame.union, finalized, state).select("row", *_PLACEMENT_COLUMNS)


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition. Each sequence's ID is the row ID of its first (longest) piece."""
    partition = partition.sort_by(
        [("length", "descending"), ("tie", "ascending"), ("row", "ascending")]
    )
    row_ids, tiebreakers, lengths = (
        partition[name].to_numpy() for name in ("row", "tie", "length")
    )
    previous_bins = np.unique(partition["sequence_id"].to_numpy(), return_inverse=True)[
        1
    ]
    bins = min(previous_bins, best_fit_decreasing(lengths, capacity), key=np.max)
    gap = int(bins.max()) + 1 - lower_bound(lengths, capacity)

    order = np.argsort(bins, kind="stable")
    row_ids = row_ids[order]
    tiebreakers = tiebreakers[order]
    lengths = lengths[order]
    bins = bins[order]
    offsets = sizes_to_offsets(lengths)
    bin_starts = run_starts(bins)
    is_full = np.add.reduceat(lengths, bin_starts) == capacity
    return pa.table(
        {
            "row": row_ids,
            "tie": tiebreakers,
            "length": lengths,
            "sequence_id": row_ids[bin_starts][bins],
            "sequence_tie": tiebreakers[bin_starts][bins],
            "offset": offsets[:-1] - offsets[bin_starts][bins],
            "gap": np.full(len(row_ids), gap, np.int32),
            "is_open": ~is_full[bins] & (gap > 0),
        }
    )
