"""Byte-pair encoding and decoding with the vocabulary of a `tokenizer.json` file."""

from hearsift.llm.bpe.codec import BpeCodec
from hearsift.llm.bpe.files import tokenizer_path

__all__ = ["BpeCodec", "tokenizer_path"]
