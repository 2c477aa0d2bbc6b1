"""Match criteria and per-task size limits for the Jaccard similarity join."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from hearsift.llm.blocks import BLOCK_BYTES

# A set's weight is its shingle count plus this overhead, which also bounds the sets per chunk.
SET_WEIGHT = 256


@dataclass(frozen=True)
class JoinSettings:
    """Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A set contains the distinct n-grams of
    `shingle_words` words; a shorter text is a single shingle. The other fields affect only cost:
    `max_matches` caps the prefix overlap that a set may require, `chunk_weight` is the weight of
    one side of a tile, and `block_bytes` is the amount of text that a task shingles at once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_matches: int = 8
    chunk_weight: int = 400_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if (
            min(
                self.shingle_words,
                self.max_matches,
                self.chunk_weight,
                self.block_bytes,
            )
            < 1
        ):
            raise ValueError("sizes and counts must be positive")

    def least_overlap(self, union_size: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size that meets the threshold for `union_size`."""
        numerator, denominator = self._ratio()
        return -(-union_size * numerator // denominator)

    def largest_partner(self, size: np.ndarray, max_overlap: np.ndarray) -> np.ndarray:
        """Return the largest set size that can match a set of `size`, given `max_overlap`."""
        numerator, denominator = self._ratio()
        return max_overlap * (numerator + denominator) // numerator - size

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()
