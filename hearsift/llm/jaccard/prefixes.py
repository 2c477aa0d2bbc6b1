"""Build shingle sets for adaptive prefix filtering, ordered by ascending corpus frequency.

If a set of size n needs an overlap of o to match another set, its first n - o + m shingles include
the first m that the two have in common. Two matching sets therefore share at least as many prefix
shingles as the smaller of their m values. A larger m costs more lookups but yields fewer false
positives, so each set uses the m with the lowest estimated cost (based on Wang, Li and
Feng, "Can we beat the prefix filtering?", 2012).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    enumerate_runs,
    to_list_array,
    run_starts,
    sum_runs,
)
from hearsift.llm.blocks import STEPS_PER_DOUBLING, Blocks
from hearsift.llm.jaccard.settings import SET_WEIGHT, JoinSettings
from hearsift.llm.storage import stored
from hearsift.llm.words import DistinctValues, WordSpans, mix64, window_hashes

_SET_SCHEMA = """
    id long, text_hash long, size long, fingerprint binary, prefix array<long>, suffix binary,
    matches int, reach long, weight long, centrality float
"""


def build_shingle_sets(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Materialize one shingle set per row of `texts` (id, text), each with a unique `node` id.

    Identical sets have the same `fingerprint`. `prefix` and `suffix` contain only shingles that
    also occur in another row. A set with no such shingles in its prefix cannot match anything; it
    has `matches` 0 and stores no shingles, which is the case for most of a corpus. `reach` is the
    size of the largest set it could match, given its unique shingles. `centrality` increases with
    shingle frequency, so the least edited variant of a text scores highest.
    """
    hashed_texts = texts.withColumn("text_hash", F.xxhash64("text"))
    blocks = Blocks(hashed_texts, F.struct("id", "text_hash"), settings.block_bytes)

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, ...]:
        sets = _ShingleSets(block["text"], settings.shingle_words)
        return sets.hashes, np.bincount(sets.shingle, minlength=len(sets.hashes))

    def build_set_columns(block: pa.Table, frequencies: np.ndarray) -> dict:
        sets = _ShingleSets(block["text"], settings.shingle_words)
        return {
            "id": block["id"],
            "text_hash": block["text_hash"],
            "size": sets.sizes,
            "fingerprint": sets.fingerprints(),
            **sets.with_prefixes(frequencies, settings),
        }

    shingle_sets = blocks.map(
        build_set_columns, _SET_SCHEMA, blocks.frequencies(count_shingles)
    )
    # Fingerprint empty sets by document so they are not treated as duplicates of each other.
    empty_fingerprint = F.concat_ws(
        ":", F.lit("no shingles in document"), "id", "text_hash"
    ).cast("binary")
    fingerprint = F.when(F.col("size") > 0, F.col("fingerprint")).otherwise(
        empty_fingerprint
    )
    sets_with_nodes = shingle_sets.withColumns(
        {"fingerprint": fingerprint, "node": F.monotonically_increasing_id()}
    )
    return stored(sets_with_nodes, "shingle-sets")


def choose_min_prefix_overlap(
    postings: np.ndarray, sizes: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Choose the required prefix overlap with the lowest cost for each set, from 1 to its `most`.

    `postings[i, m - 1]` counts the other sets hit by set i's prefix for overlap m, with repeats.
    Each hit costs one lookup. At most 1 in m can become a candidate, which costs a verification.
    """
    overlaps = np.arange(1, postings.shape[1] + 1)
    candidates = np.minimum.accumulate(postings / overlaps, axis=1)
    cost = postings + candidates * sizes[:, None]
    return np.where(overlaps <= most[:, None], cost, np.inf).argmin(axis=1) + 1


class _ShingleSets:
    """A block's shingle sets, as pairs of `owner` (row index) and `shingle` (`hashes` index)."""

    def __init__(self, texts: pa.ChunkedArray, width: int):
        words = WordSpans(texts, fold_case=True)
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        lengths = words.counts + padding
        rows, positions = enumerate_runs(np.maximum(lengths - width + 1, 0))
        distinct = DistinctValues(
            window_hashes(padded, sizes_to_offsets(lengths)[rows] + positions, width)
        )
        pairs = np.sort(rows << 32 | distinct.place)
        pairs = pairs[run_starts(pairs)]
        self.hashes = distinct.values
        self.owner = pairs >> 32
        self.shingle = pairs & 0xFFFFFFFF
        self.sizes = np.bincount(self.owner, minlength=len(texts))

    def fingerprints(self) -> pa.Array:
        hashes = self.hashes[self.shingle]
        offsets = sizes_to_offsets(self.sizes)
        halves = [sum_runs(hashes, offsets), sum_runs(mix64(hashes), offsets)]
        return to_binary_array(
            np.column_stack(halves).ravel(), 2 * np.arange(len(offsets))
        )

    def with_prefixes(self, frequencies: np.ndarray, settings: JoinSettings) -> dict:
        """Compute the columns needed by the join from each shingle's corpus frequency."""
        log_freqs = frequencies[self.shingle].astype(np.int64)
        set_offsets = sizes_to_offsets(self.sizes)
        min_overlap = settings.least_overlap(self.sizes)
        shared_counts = sum_runs(log_freqs > 0, set_offsets)
        shared_counts[shared_counts < min_overlap] = 0
        shared_indices = np.flatnonzero(
            (log_freqs > 0) & (shared_counts > 0)[self.owner]
        )
        sorted_keys = np.sort(
            self.owner[shared_indices] << 40
            | log_freqs[shared_indices] << 32
            | self.shingle[shared_indices]
        )
        shingles = self.hashes[sorted_keys & 0xFFFFFFFF].view(np.int64)
        offsets = sizes_to_offsets(shared_counts)

        other_set_counts = np.exp2((sorted_keys >> 32 & 0xFF) / STEPS_PER_DOUBLING) - 1
        cumulative_postings = np.concatenate([[0], np.cumsum(other_set_counts)])
        slack = np.maximum(shared_counts - min_overlap, 0)
        prefix_ends = (offsets[:-1] + slack)[:, None] + np.arange(
            1, settings.max_matches + 1
        )
        postings = (
            cumulative_postings[np.minimum(prefix_ends, offsets[1:, None])]
            - cumulative_postings[offsets[:-1, None]]
        )
        min_prefix_overlap = choose_min_prefix_overlap(
            postings, self.sizes, min_overlap
        ) * (shared_counts > 0)

        rows, positions = enumerate_runs(shared_counts)
        prefix_sizes = slack + min_prefix_overlap
        in_prefix = positions < prefix_sizes[rows]
        return {
            "prefix": to_list_array(
                shingles[in_prefix], sizes_to_offsets(prefix_sizes)
            ),
            "suffix": to_binary_array(
                shingles[~in_prefix], sizes_to_offsets(shared_counts - prefix_sizes)
            ),
            "matches": min_prefix_overlap,
            "reach": settings.largest_partner(self.sizes, shared_counts),
            "weight": shared_counts + SET_WEIGHT,
            "centrality": np.float32(
                sum_runs(log_freqs, set_offsets) / np.maximum(self.sizes, 1)
            ),
        }
