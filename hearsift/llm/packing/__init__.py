"""Split documents into pieces and bin-pack the pieces into training sequences."""

from hearsift.llm.packing.pieces import SEQUENCE_TOKENS, cut_pieces
from hearsift.llm.packing.repacking import assemble_sequences, pack

__all__ = ["SEQUENCE_TOKENS", "assemble_sequences", "cut_pieces", "pack"]
