"""Tests for trie-based byte-pair encoding, using the `tokenizers` library as the reference."""

import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import BPE

from hearsift.llm.bpe import BpeCodec, chunks, tokenizer_path
from hearsift.llm.bpe.trie import TrieEncoder, build_trie
from hearsift.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tests.rows import values


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**9, 65, 127],)], "ids array<int>"
    )
    decoded = (
        BpeCodec(spark, tokenizer_path(BYTE_TOKENIZER)).decode("ids").alias("text")
    )
    assert values(ids_df.select(decoded), "text") == ["", "ab�"]


@settings(max_examples=300, deadline=None)
@given(st.randoms(), st.lists(st.text("abc", min_size=1, max_size=14), max_size=20))
def test_trie_encoder_matches_reference_for_any_merge_order(rng, words):
    vocabulary, merges = {"a": 0, "b": 1, "c": 2}, []
    for _ in range(25):
        left, right = rng.choices(list(vocabulary), k=2)
        if left + right not in vocabulary and len(left + right) < 7:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
    reference_bpe = BPE(vocabulary, merges)
    expected = [[token.id for token in reference_bpe.tokenize(word)] for word in words]
    assert TrieEncoder(vocabulary, merges).encode(words) == expected


def test_trie_stores_shared_prefix_once():
    trie = build_trie(["tea", "ten", "te", "tea", "x"])
    assert trie == {"t": {"e": {"a": "tea", "n": "ten", "": "te"}}, "x": "x"}


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(chunks, "_MAX_KNOWN_STRINGS", 5)
    encode = chunks.ChunkEncoder(
        lambda batch: pa.array(
            [[int(chunk)] for chunk in batch.to_pylist()], pa.list_(pa.int32())
        )
    )
    for start in range(0, 40, 3):
        numbers = [*range(start, start + 8), 1, start]
        assert encode(pa.array([" ".join(map(str, numbers))])).to_pylist() == [numbers]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text("utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(spark, str(tmp_path / "tokenizer.json"))
