"""Byte-pair encode a batch of words in a single depth-first traversal of their trie.

A token sequence is the encoding of its text if and only if each adjacent pair is the encoding of
its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A word's encoding
is therefore determined by the *last token* of each prefix: the unique token that ends there and can
follow the last token of the text before it. This state depends only on the prefix, so it is
computed once per trie node and shared by all words in that subtree.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

_WORD_START = -1

# Code point offset that makes a word's last character a distinct symbol (end-of-word suffix only).
_FINAL_SHIFT = 0x400

# Maps the next symbol ("" at end of word) to a child node, or to the only word in that subtree.
Node = dict[str, "Node | str"]


def build_trie(words: Iterable[str]) -> Node:
    root: Node = {}
    for word in words:
        node, depth = root, 0
        while (
            child := node.setdefault(symbol := word[depth : depth + 1], word)
        ) != word:
            depth += 1
            if isinstance(child, str):
                child = node[symbol] = {child[depth : depth + 1]: child}
            node = child
    return root


class TrieEncoder:
    """Encodes words in the byte-level alphabet using a BPE vocabulary and its merge rules."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ):
        self._shift = _FINAL_SHIFT if word_suffix else 0
        id_to_text = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        for symbol in list(id_to_text.values()):
            id_to_text[vocabulary[symbol + word_suffix]] = self._in_symbols(symbol)
        self._token_of = {text: token for token, text in id_to_text.items()}
        self._made_at = dict.fromkeys([_WORD_START, *id_to_text], -1)
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank: dict[tuple[int, int], int] = {}
        for rank, (left_text, right_text) in enumerate(merges):
            left, right = pair = vocabulary[left_text], vocabulary[right_text]
            token = vocabulary[left_text + right_text]
            if token in id_to_text or left not in id_to_text or right not in id_to_text:
                raise ValueError(
                    "every token must be made by one merge, after its parts"
                )
            id_to_text[token] = id_to_text[left] + id_to_text[right]
            # A token can appear in an encoding only if it is the encoding of its own text.
            if all(
                id_to_text[part] in self._token_of for part in pair
            ) and self._stay_apart(*pair):
                self._token_of[id_to_text[token]] = token
            self._made_at[token], self._parts[token], self._rank[pair] = (
                rank,
                pair,
                rank,
            )

        self._length = {_WORD_START: 0} | {
            token: len(text) for token, text in id_to_text.items()
        }
        self._longest = max(self._length.values())
        # Try extending the last token by one symbol first (the common case), then shortest first.
        self._lengths_to_try = [
            (
                extended,
                *(
                    length
                    for length in range(1, self._longest + 1)
                    if length != extended
                ),
            )
            for extended in range(1, self._longest + 2)
        ]

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """Return the token IDs of each word. Words must be non-empty."""
        symbol_strings = [self._in_symbols(word) for word in words]
        encodings = self._walk(build_trie(symbol_strings))
        return [encodings[word] for word in symbol_strings]

    def _in_symbols(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._shift)

    def _walk(self, root: Node) -> dict[str, list[int]]:
        get_token = self._token_of.get
        lengths = self._length
        search_order = self._lengths_to_try
        encodings, pair_cache = {}, {}
        # last_tokens[n] is the last token of the length-n prefix on the path to the current node.
        last_tokens = [_WORD_START]
        stack = [(0, "", symbol, child) for symbol, child in root.items()]
        while stack:
            depth, suffix, edge, node = stack.pop()
            del last_tokens[depth + 1 :]
            is_leaf = isinstance(node, str)
            for symbol in node[depth:] if is_leaf else edge:
                suffix = suffix[-self._longest :] + symbol
                for length in search_order[lengths[last_tokens[-1]]]:
                    token = get_token(suffix[-length:])
                    if token is not None:
                        is_valid = pair_cache.get(pair := (last_tokens[-length], token))
                        if is_valid is None:
                            is_valid = pair_cache[pair] = self._stay_apart(*pair)
                        if is_valid:
                            break
                last_tokens.append(token)
            if is_leaf:
                ids, end = [], len(node)
                while end:
                    ids.append(last_tokens[end])
                    end -= lengths[last_tokens[end]]
                encodings[node] = ids[::-1]
            else:
                stack += [
                    (depth + 1, suffix, symbol, child) for symbol, child in node.items()
                ]
        return encodings

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated text of two tokens yields the same pair.

        Undoes their merges in reverse rank order. At each step, the two parts at the boundary must
        not have a merge that would have been applied first. Ties go to the leftmost merge.
        """
        token_ranks, rank_limit = self._made_at, math.inf
        while self._rank.get((left, right), rank_limit) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = self._parts[left][1]
            elif token_ranks[right] >= 0:
                rank_limit = token_ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False
