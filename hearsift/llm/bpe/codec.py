"""Encode and decode text columns.

Normalization and pre-tokenization follow the tokenizer file. `TrieEncoder` applies the BPE merges,
only to distinct words that the task has not already cached.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from hearsift.functions.arithmetic import ColumnOrName
from hearsift.llm.arrays import sizes_to_offsets, map_slices, to_list_array, sum_runs
from hearsift.llm.bpe.chunks import ChunkEncoder, EncodingCache, load_tokenizer
from hearsift.llm.bpe.files import broadcast_tokenizer
from hearsift.llm.bpe.trie import TrieEncoder
from hearsift.llm.expressions import text_or_empty


class BpeCodec:
    """Column functions for a byte-level BPE tokenizer, with or without an end-of-word suffix.

    Token IDs and decoded texts match the `tokenizers` library when it neither adds nor skips
    special tokens, with truncation and padding disabled. Special tokens in the input map to their
    IDs. Runtime is linear in text and word length; ties between merges go to the leftmost.
    Rows are processed independently: duplicates get identical results, empty input gives empty
    output, and the names and values of other columns have no effect.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        self._definition = broadcast_tokenizer(spark, tokenizer_file)
        _require_supported(json.loads(self._definition.value))
        load_tokenizer(self._definition.value)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token IDs. Null or empty text yields an empty array."""
        broadcast = self._definition
        return map_slices(
            text_or_empty(text), lambda: _build_encoder(broadcast.value), "array<int>"
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token IDs, skipping null and unknown IDs. A null array yields an empty string."""
        broadcast = self._definition
        long_ids = F.coalesce(ids, F.array()).cast("array<long>")
        return map_slices(long_ids, lambda: _Decoder(broadcast.value), "string")

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of token `ids` and their `decoded` text, which is what a model sees."""
        broadcast = self._definition

        def build_round_trip():
            encode = _build_encoder(broadcast.value)
            decode = _Decoder(broadcast.value)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return map_slices(
            text_or_empty(text),
            build_round_trip,
            "struct<ids: array<int>, decoded: string>",
        )


def _require_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or not model["vocab"].keys() >= set(ByteLevel.alphabet()):
        raise ValueError("only byte-level BPE tokenizers are supported")
    if '"ByteLevel"' not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("the pre-tokenizer must map bytes to the byte-level alphabet")
    if (config["decoder"] or {}).get("type") not in (None, "ByteLevel"):
        raise ValueError("only the byte-level decoder, or none, is supported")
    unsupported = [(model, ("dropout", "continuing_subword_prefix", "ignore_merges"))]
    for added_token in config["added_tokens"]:
        flags = ("single_word", "lstrip", "rstrip")
        unsupported.append(
            (added_token, (*flags, "normalized") if config["normalizer"] else flags)
        )
    if used := sorted(
        {key for section, keys in unsupported for key in keys if section.get(key)}
    ):
        raise ValueError(f"unsupported tokenizer options: {', '.join(used)}")


def _build_encoder(tokenizer_json: str) -> ChunkEncoder:
    return ChunkEncoder(_WordEncoder(tokenizer_json).encode_chunks)


class _WordEncoder:
    """Splits chunks into special tokens and words, and encodes the words with `TrieEncoder`."""

    # Sentinel prefix for special tokens. Safe as the byte-level alphabet has no control characters.
    _SPECIAL = "\0"

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = load_tokenizer(tokenizer_json)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._trie = TrieEncoder(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._known_words = EncodingCache(self._encode_words)

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words, offsets = [], [0]
        for chunk in chunks.to_pylist():
            for i, part in enumerate(self._special.split(chunk)):
                if i % 2:
                    words.append(self._SPECIAL + part)
                elif part:
                    words += [word for word, _ in self._split(self._normalize(part))]
            offsets.append(len(words))
        return self._known_words.joined(pa.array(words, pa.string()), np.array(offsets))

    def _encode_words(self, distinct_words: pa.Array) -> pa.ListArray:
        words = distinct_words.to_pylist()
        encodings = iter(
            self._trie.encode([word for word in words if word[0] != self._SPECIAL])
        )
        ids = [
            (
                [self._special_ids[word[1:]]]
                if word[0] == self._SPECIAL
                else next(encodings)
            )
            for word in words
        ]
        return pa.array(ids, pa.list_(pa.int32()))


class _Decoder:
    """Concatenates token bytes (byte-level decoder) or joins tokens with spaces (no decoder)."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        texts = {token_id: text for text, token_id in config["model"]["vocab"].items()}
        texts |= {token["id"]: token["content"] for token in config["added_tokens"]}
        self._is_byte_level = config["decoder"] is not None
        byte_map = _byte_level_alphabet() if self._is_byte_level else {}

        def to_bytes(text: str) -> bytes:
            return (
                bytes(map(byte_map.get, text))
                if byte_map.keys() >= set(text)
                else text.encode()
            )

        # The last entry is a null sentinel for all out-of-vocabulary IDs.
        tokens = [
            to_bytes(texts[i]) if i in texts else None for i in range(max(texts) + 2)
        ]
        self._tokens = pa.array(tokens, pa.binary())

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(
                sum_runs(tokens.is_valid().to_numpy(False), offsets)
            )
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            to_list_array(tokens, offsets), b"" if self._is_byte_level else b" "
        )
        if not self._is_byte_level:
            return joined.view(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _byte_level_alphabet() -> dict[str, int]:
    """Map symbols to bytes. Printable bytes keep their code point; the rest use 256 and up."""
    symbols = sorted(ByteLevel.alphabet())
    printable = [ord(symbol) for symbol in symbols if ord(symbol) < 256]
    return dict(zip(symbols, [*printable, *sorted(set(range(256)) - set(printable))]))
