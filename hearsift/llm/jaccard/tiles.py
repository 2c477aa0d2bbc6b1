"""Compare two bounded chunks of shingle sets in one task, representing pairs as matrix cells."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearsift.llm.arrays import flatten_bytes
from hearsift.llm.components import spanning_stars
from hearsift.llm.jaccard.settings import JoinSettings
from hearsift.llm.words import DistinctValues

# The side of a tile that a set is on. A chunk compared with itself is shuffled once, as BOTH.
LEFT, RIGHT, BOTH = 1, 2, 3

TILE_KEY = ("group", "left_chunk", "right_chunk")

# Multiply incidence matrices in slices of this many cells, so that counts stay exact in float32.
_SLAB_CELLS = 4_000_000


def find_tile_edges(
    assignments: DataFrame, sets: DataFrame, settings: JoinSettings, spanning: bool
) -> DataFrame:
    """Find similar pairs of the stored `sets` per tile of `assignments` (node, side, `TILE_KEY`).

    Returns (left, right, similarity). With `spanning`, each tile returns only enough edges to
    preserve its connected components, at most one per set, with a null similarity.
    """

    def compute_edges(tile: pa.Table) -> pa.Table:
        left, right, similarity = _find_verified_pairs(tile, settings)
        if spanning:
            left, right = spanning_stars(left, right)
            similarity = pa.nulls(len(left), pa.float64())
        return pa.table({"left": left, "right": right, "similarity": similarity})

    matchable_sets = sets.where("matches > 0").select(
        "node", "size", "matches", "prefix", "suffix"
    )
    tiles = assignments.join(matchable_sets, "node").groupBy(*TILE_KEY)
    return tiles.applyInArrow(compute_edges, "left long, right long, similarity double")


@dataclass(frozen=True)
class _Memberships:
    """A tile's sparse incidence matrix, stored as (row, shingle) pairs."""

    rows: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, shingles: np.ndarray, sizes: np.ndarray) -> "_Memberships":
        return cls(np.repeat(np.arange(len(sizes)), sizes), shingles)

    def __add__(self, other: "_Memberships") -> "_Memberships":
        return _Memberships(
            np.concatenate([self.rows, other.rows]),
            np.concatenate([self.shingles, other.shingles]),
        )

    def overlaps(self, is_left: np.ndarray, is_right: np.ndarray) -> np.ndarray:
        """Count the shingles that each left row shares with each right row other than itself."""
        distinct = DistinctValues(self.shingles)
        side_masks = [is_left[self.rows], is_right[self.rows]]
        is_shared = distinct.counts > 1
        for side_mask in side_masks:
            is_shared &= distinct.reduce(np.logical_or, side_mask)
        col_indices = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[distinct.place]
        num_cols = int(is_shared.sum())
        slice_width = max(_SLAB_CELLS // len(is_left), 1)

        def build_incidence_matrix(
            row_mask: np.ndarray, side_mask: np.ndarray, start: int
        ) -> np.ndarray:
            width = min(slice_width, num_cols - start)
            cells = np.flatnonzero(
                side_mask & (col_indices >= start) & (col_indices < start + width)
            )
            matrix = np.zeros((row_mask.sum(), width), np.float32)
            matrix[
                (np.cumsum(row_mask) - 1)[self.rows[cells]], col_indices[cells] - start
            ] = 1
            return matrix

        counts = np.zeros((is_left.sum(), is_right.sum()), np.int64)
        for start in range(0, num_cols, slice_width):
            product = (
                build_incidence_matrix(is_left, side_masks[0], start)
                @ build_incidence_matrix(is_right, side_masks[1], start).T
            )
            counts += product.astype(np.int64)
        return counts


def _find_verified_pairs(
    tile: pa.Table, settings: JoinSettings
) -> tuple[np.ndarray, ...]:
    """Apply the prefix filter, then verify the candidate pairs against the Jaccard threshold."""
    node, side, size, matches = (
        tile[name].to_numpy() for name in ("node", "side", "size", "matches")
    )
    prefix_lists = tile["prefix"].combine_chunks()
    prefixes = _Memberships.of(
        prefix_lists.flatten().to_numpy(), prefix_lists.value_lengths().to_numpy()
    )
    is_left, is_right = side != RIGHT, side != LEFT
    min_prefix_overlap = np.minimum.outer(matches[is_left], matches[is_right])
    is_candidate = prefixes.overlaps(is_left, is_right) >= min_prefix_overlap
    if side[0] == BOTH:
        is_candidate = np.triu(is_candidate, 1)

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    if not row_mask.any():
        return node[:0], node[:0], np.empty(0)
    is_left[np.flatnonzero(is_left)[~row_mask]] = False
    is_right[np.flatnonzero(is_right)[~col_mask]] = False
    suffix_bytes, offsets = flatten_bytes(tile["suffix"])
    full_sets = prefixes + _Memberships.of(
        suffix_bytes.view(np.int64), np.diff(offsets) // 8
    )
    overlap = full_sets.overlaps(is_left, is_right)
    union_size = np.add.outer(size[is_left], size[is_right]) - overlap
    is_match = is_candidate[np.ix_(row_mask, col_mask)] & (
        overlap >= settings.least_overlap(union_size)
    )
    left, right = np.nonzero(is_match)
    return (
        node[is_left][left],
        node[is_right][right],
        overlap[is_match] / union_size[is_match],
    )
