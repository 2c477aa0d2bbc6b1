"""Deduplicate substrings across a corpus using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences give every residue. Two
occurrences of a substring therefore reach cover positions at the same offset, less than one period
into the substring, regardless of alignment. It is therefore sufficient to

1. hash a shorter window, the *anchor*, at the cover positions only, and count the anchors;
2. *extend* each anchor that occurs more than once to the full windows around it; and
3. keep the earliest occurrence of each such window.

Extensions are compared by hash rather than pairwise, so a substring in n documents costs O(n).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearsift.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    enumerate_runs,
    to_list_array,
    sum_runs,
)
from hearsift.llm.blocks import BLOCK_BYTES, Blocks
from hearsift.llm.words import DistinctValues, WordSpans, window_hashes

# Perfect difference sets, keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors repeat by chance and would trigger unnecessary extensions.
MIN_ANCHOR_WORDS = 8

_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the corpus.

    Corpus order is by integer document id, then by position in the document. Words are split on
    ASCII whitespace and compared exactly, and windows are matched against the original input.

    Returns every row of `docs`, with each duplicate word and its trailing whitespace removed from
    the text. `n_words` is the original word count, `n_removed` the number of words removed, and
    `removed` their ranges (0-based, end exclusive); these three replace columns of the same names.

    Null text stays null and, like empty text, has no words. Long texts are never truncated.
    Rows with the same id are ordered by text; among identical rows, one counts as the earliest.
    Rows with a null id are returned unchanged and do not affect other rows. Empty input yields
    empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    anchoring = Anchoring.for_window(window)
    result_fields = StructType.fromDDL(_RESULT_SCHEMA)
    docs = docs.drop(*result_fields.names)
    internal_cols = [
        "text" if name == text_col else f"c{n}" for n, name in enumerate(docs.columns)
    ]
    renamed_df = docs.toDF(*internal_cols).withColumn(
        "text", F.col("text").cast("string")
    )
    schema = StructType([*renamed_df.schema, *result_fields]).toNullable()
    rank = F.col(internal_cols[docs.columns.index(id_col)]).cast("long")
    partition_key = F.coalesce(rank, F.xxhash64("text"))
    blocks = Blocks(renamed_df.withColumn("rank", rank), partition_key, block_bytes)

    def count_anchors(block: pa.Table) -> tuple[np.ndarray, ...]:
        anchors = _Block(block, anchoring).anchors
        return anchors.values, anchors.counts

    def find_earliest_windows(
        block: pa.Table, frequencies: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return _Block(block, anchoring).earliest_windows(frequencies)

    def deduplicate(
        block: pa.Table, frequencies: np.ndarray, is_earliest: np.ndarray
    ) -> dict:
        indexed_block = _Block(block, anchoring)
        input_columns = {name: indexed_block.rows[name] for name in internal_cols}
        return input_columns | indexed_block.without(
            indexed_block.repeated_words(frequencies, is_earliest)
        )

    anchor_counts = blocks.frequencies(count_anchors)
    earliest = blocks.minima(find_earliest_windows, anchor_counts)
    return blocks.map(deduplicate, schema, anchor_counts, earliest).toDF(
        *docs.columns, *result_fields.names
    )


@dataclass(frozen=True)
class Anchoring:
    """Anchor placement such that identical runs of `window` words share an anchor offset."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "Anchoring":
        max_period = max(1, window - MIN_ANCHOR_WORDS + 1)
        return cls(
            window, max(period for period in DIFFERENCE_COVERS if period <= max_period)
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def covers(self, positions: np.ndarray) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        return in_cover[positions % self.period]


class _Block:
    """The documents of one block, in corpus order, with their anchors."""

    def __init__(self, rows: pa.Table, anchoring: Anchoring):
        self.anchoring = anchoring
        self.rows = rows.sort_by([("rank", "ascending"), ("text", "ascending")])
        self.words = WordSpans(self.rows["text"])
        self.hashes = self.words.hashes()
        self.document, self.position = enumerate_runs(self.words.counts)
        is_ranked = self.rows["rank"].is_valid().to_numpy()
        lengths = self.words.counts * (
            is_ranked & (self.words.counts >= anchoring.window)
        )
        remaining = lengths[self.document] - self.position
        self.fits_window = remaining >= anchoring.window
        is_anchor = anchoring.covers(self.position) & (
            remaining >= anchoring.anchor_words
        )
        self.anchor_starts = np.flatnonzero(is_anchor)
        self.anchors = DistinctValues(
            window_hashes(self.hashes, self.anchor_starts, anchoring.anchor_words)
        )

    def extensions(self, frequencies: np.ndarray) -> tuple[np.ndarray, DistinctValues]:
        """Return the start indices and hashes of the windows that contain a repeated anchor."""
        repeat_starts = self.anchor_starts[frequencies[self.anchors.place] > 0]
        is_candidate = _coverage_mask(
            repeat_starts - self.anchoring.period + 1,
            repeat_starts + 1,
            len(self.words),
        )
        starts = np.flatnonzero(is_candidate & self.fits_window)
        return starts, DistinctValues(
            window_hashes(self.hashes, starts, self.anchoring.window)
        )

    def earliest_windows(self, frequencies: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return two hashes per distinct extension and its first document id in the block."""
        starts, windows = self.extensions(frequencies)
        first_starts = starts[windows.firsts()]
        ranks = self.rows["rank"].fill_null(0).to_numpy()[self.document[first_starts]]
        return (
            windows.values,
            window_hashes(self.hashes, first_starts, self.anchoring.window, 1),
            ranks,
        )

    def repeated_words(
        self, frequencies: np.ndarray, is_earliest: np.ndarray
    ) -> np.ndarray:
        """Return a word mask covering all extensions except first occurrences in the corpus."""
        starts, windows = self.extensions(frequencies)
        duplicate_starts = np.delete(starts, windows.firsts()[is_earliest > 0])
        return _coverage_mask(
            duplicate_starts, duplicate_starts + self.anchoring.window, len(self.words)
        )

    def without(self, is_removed: np.ndarray) -> dict:
        """Remove the masked words and return the texts, word counts and removed ranges."""
        words = self.words
        removed = np.flatnonzero(is_removed)
        continues_range = (np.diff(removed, prepend=-2) == 1) & (
            self.position[removed] > 0
        )
        first = removed[~continues_range]
        last = removed[np.roll(~continues_range, -1)]
        range_offsets = np.searchsorted(first, words.bounds)
        ranges = pa.StructArray.from_arrays(
            [self.position[first], self.position[last] + 1], ["start", "end"]
        )

        next_word_starts = np.append(words.starts, len(words.data))[last + 1]
        byte_starts = words.starts[first]
        byte_ends = np.minimum(
            next_word_starts, words.text_bounds[self.document[last] + 1]
        )
        data = np.frombuffer(words.data, np.uint8)[
            ~_coverage_mask(byte_starts, byte_ends, len(words.data))
        ]
        sizes = np.diff(words.text_bounds) - sum_runs(
            byte_ends - byte_starts, range_offsets
        )
        texts = to_binary_array(data, sizes_to_offsets(sizes)).view(pa.string())
        return {
            "text": pc.if_else(self.rows["text"].is_valid(), texts, None),
            "n_words": words.counts,
            "n_removed": sum_runs(last - first + 1, range_offsets),
            "removed": to_list_array(ranges, range_offsets),
        }


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size`, true inside the ranges. Starts and ends must be ascending."""
    starts = np.maximum(starts, np.append(0, ends)[:-1])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
