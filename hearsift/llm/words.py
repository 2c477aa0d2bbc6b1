"""Vectorized word tokenization and 64-bit hashing of words and word windows."""

import numpy as np
import pyarrow as pa

from hearsift.llm.arrays import (
    sizes_to_offsets,
    enumerate_runs,
    flatten_bytes,
    run_starts,
    sum_runs,
)

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans:
    """Word offsets for a batch of texts. A word is a maximal run of non-separator bytes.

    Words are indexed across all texts: text `i` has the words `bounds[i]` up to `bounds[i + 1]`.
    `starts`, `ends` and `text_bounds` are byte offsets into `data`. `fold_case` lowercases A-Z only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ):
        data, self.text_bounds = flatten_bytes(texts)
        self.data = data.tobytes().lower() if fold_case else data.tobytes()
        translation_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.data.translate(translation_table), bool)
        is_boundary = np.zeros(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(is_word_byte[boundaries[:-1]])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.starts[index] : self.ends[index]]

    def hashes(self) -> np.ndarray:
        """Hash each word in full, in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(chunks) + remaining.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        run_index, chunk_index = enumerate_runs(extra_chunk_counts)
        word_index = long_words[run_index]
        offset = 8 * (chunk_index + 1)
        chunk_hashes = hash_chunks(
            self.starts[word_index] + offset, lengths[word_index] - offset
        )
        hashes[long_words] += sum_runs(
            chunk_hashes, sizes_to_offsets(extra_chunk_counts)
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash the `width` words at each start index. Different seeds give independent hashes."""
    state = np.full(len(starts), seed, np.uint64)
    for offset in range(width if len(starts) else 0):
        state += hashes[offset:][starts]
        state *= np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> 32
    return mix64(state)


class DistinctValues:
    """The sorted distinct values of an array, with their counts and inverse index.

    `place` maps each element to its index in `values`; `counts` has one entry per distinct value.
    """

    def __init__(self, elements: np.ndarray):
        self._order = np.argsort(elements)
        sorted_elements = elements[self._order]
        self._starts = run_starts(sorted_elements)
        self.values = sorted_elements[self._starts]
        self.counts = np.diff(self._starts, append=len(elements))
        self.place = np.empty(len(elements), np.int64)
        self.place[self._order] = np.repeat(np.arange(len(self.values)), self.counts)

    def reduce(self, operation: np.ufunc, per_element: np.ndarray) -> np.ndarray:
        """Aggregate `per_element` with `operation`, grouped by distinct value."""
        return operation.reduceat(per_element[self._order], self._starts)

    def firsts(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct value."""
        return np.minimum.reduceat(self._order, self._starts)
