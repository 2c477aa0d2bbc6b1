"""Tokenize documents and cut those that fit no sequence."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearsift.llm.arrays import (
    to_binary_array,
    bounded_slices,
    sizes_to_offsets,
    enumerate_runs,
    to_list_array,
)
from hearsift.llm.bpe.chunks import ChunkEncoder, load_tokenizer
from hearsift.llm.bpe.files import broadcast_tokenizer
from hearsift.llm.expressions import text_or_empty

SEQUENCE_TOKENS = 2048

# No chunk can hold this, because a space after another character starts the next chunk.
_CHUNK_SEPARATOR = "\0 \0"
_CHUNKS_PER_CALL = 200


def cut_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: the document's integer id, `piece`, `start`, `length` and `ids`.

    A document is its text's ids followed by `end_id`, so a null or empty text is one piece of
    length 1. Only a document longer than `capacity` is cut, into full pieces after a first one that
    may be shorter. `piece` counts from 0, `start` is the number of the document's ids before it,
    and `ids` holds little-endian unsigned 32-bit numbers. Every row is a document, also if its id
    is null or repeated. Other columns are ignored, and no rows give no pieces.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    load_tokenizer(definition.value)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _build_library_encoder(definition.value)
        for batch in batches:
            for part in bounded_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["id"][part], encode(batch["text"][part]), end_id, capacity
                )

    texts = docs.select(docs[id_col].cast("long"), text_or_empty(docs[text_col])).toDF(
        "id", "text"
    )
    cut = texts.mapInArrow(
        pieces, "id long, piece int, start long, length long, ids binary"
    )
    return cut.withColumnRenamed("id", id_col)


def _build_library_encoder(definition: str) -> ChunkEncoder:
    """Encodes new chunks many at a time, kept apart by a token that is added for the purpose."""
    # A task has one core, on which the library's own threads would only compete.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = load_tokenizer(definition)
    tokenizer.add_special_tokens([_CHUNK_SEPARATOR])
    between = tokenizer.token_to_id(_CHUNK_SEPARATOR)

    def encode_chunks(new: pa.Array) -> pa.ListArray:
        chunks, listed = new.to_pylist(), []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            joined = _CHUNK_SEPARATOR.join(
                [*chunks[start : start + _CHUNKS_PER_CALL], ""]
            )
            listed += tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(listed, np.int32)
        sizes = np.diff(np.flatnonzero(ids == between), prepend=-1) - 1
        return to_list_array(ids[ids != between], sizes_to_offsets(sizes))

    return ChunkEncoder(encode_chunks)


def _split_into_pieces(
    owners: pa.Array, encoded: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    sizes = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), end_id).astype(
        "<u4"
    )
    row, piece = enumerate_runs(sizes // capacity + 1)
    ends = (sizes % capacity + 1)[row] + piece * capacity
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "id": owners.take(row),
            "piece": piece.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(ids, sizes_to_offsets(ends - starts)),
        }
    )
