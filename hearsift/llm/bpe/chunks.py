"""Tokenize each distinct text chunk once per task.

A *chunk* is a run of whitespace plus the non-whitespace characters that follow it. Tokens never
span chunks, so a text's token IDs are the concatenation of its chunks' IDs. Most chunks repeat, and
cache lookups are vectorized over a whole batch in Arrow.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearsift.llm.arrays import to_binary_array, flatten_bytes, to_list_array
from hearsift.llm.words import WHITE_SPACE

# Above either limit, the cache evicts its most recently added half, which holds the rarer strings.
_MAX_KNOWN_STRINGS = 1_000_000
_MAX_CACHE_BYTES = 64 * 1024 * 1024

_IS_SPACE = bytes(byte in WHITE_SPACE for byte in range(256))

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]

_PROBE_TEXT = "It's one,  two.\n\n Three:\tfour   5 6?\r\n seven "


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts and per-text offsets into them. Null texts have no chunks."""
    data, text_offsets = flatten_bytes(texts)
    is_space = np.frombuffer(data.tobytes().translate(_IS_SPACE), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    non_ascii_ends = np.flatnonzero(is_boundary[1:] & (data >= 128))
    suffixes = data[non_ascii_ends - 1].astype(np.int32) << 8 | data[non_ascii_ends]
    is_boundary[non_ascii_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)] + 1] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, offsets).view(pa.string()), np.searchsorted(
        offsets, text_offsets
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, and check it respects chunk boundaries."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    chunks = split_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
    chunked_encoding = tokenizer.encode(
        chunks, is_pretokenized=True, add_special_tokens=False
    )
    if (
        chunked_encoding.ids
        != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError("this tokenizer does not split texts before white space")
    return tokenizer


class EncodingCache:
    """Caches token IDs by string and calls `encode` only on distinct cache misses."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def joined(self, strings: pa.Array, bounds: np.ndarray) -> pa.ListArray:
        """Return the concatenated token IDs for each run of `strings` delimited by `bounds`."""
        dict_encoded = strings.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[bounds])

    def _ids_of(self, distinct_strings: pa.Array) -> pa.ListArray:
        cache_bytes = self._strings.nbytes + self._ids.nbytes
        if len(self._strings) > _MAX_KNOWN_STRINGS or cache_bytes > _MAX_CACHE_BYTES:
            half = len(self._strings) // 2
            self._strings, self._ids = self._strings[:half], self._ids[:half]

        # Build the hash table on the batch, which has far fewer strings than the cache.
        batch_indices = (
            pc.index_in(self._strings, distinct_strings).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_strings), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._strings) + np.arange(len(misses))
        uncached = distinct_strings.take(misses)
        self._strings = pa.concat_arrays([self._strings, uncached])
        self._ids = pa.concat_arrays([self._ids, self._encode(uncached)])
        return self._ids.take(cache_indices)


class ChunkEncoder(EncodingCache):
    """Encodes texts chunk by chunk, caching each chunk's token IDs."""

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self.joined(*split_chunks(texts))
