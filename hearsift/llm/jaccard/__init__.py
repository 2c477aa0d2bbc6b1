"""Exact Jaccard self-join on word shingles, with adaptive multi-match prefix filtering.

`prefixes` converts texts to shingle sets and selects each set's prefix, `candidates` determines
which groups of sets must be compared, `tiles` compares them, and `join` provides the operators.
"""

from hearsift.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from hearsift.llm.jaccard.settings import JoinSettings

__all__ = [
    "JoinSettings",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "similar_pairs",
]
