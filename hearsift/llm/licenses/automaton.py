"""Compile template markup into a word-level automaton.

The markup follows the SPDX license template syntax:

- `<<beginOptional>> ... <<endOptional>>` marks an optional region. These can be nested.
- `<<var;name="holder";match=".+">>` matches up to `MAX_REPLACED_WORDS` arbitrary words. If `match`
  is a list of literal phrases, such as `"software|materials"`, it matches one of those.

All other words are mandatory and must match exactly, ignoring case and punctuation.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

MAX_REPLACED_WORDS = 16

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_WORD = re.compile(b"[^%s]+" % re.escape(SEPARATORS))
_TAG = re.compile(r"<<(\w+)(.*?)>>", re.DOTALL)
_PHRASES = re.compile(r'match="\(?([\w ,\'|/-]*)\)?"')


def split_lowercase_words(text: str) -> list[bytes]:
    return _WORD.findall(text.encode().lower())


class Automaton:
    """An acyclic nondeterministic finite automaton (NFA) with start state 0."""

    def __init__(self, markup: str):
        self._on_word: dict[tuple[int, bytes], list[int]] = defaultdict(list)
        self._on_any_word: dict[int, int] = {}
        self._skips: list[list[int]] = [[]]
        self._final = self._compile(markup)
        self._on_word = dict(self._on_word)

        # Epsilon transitions only lead to higher states, so closures can be built in reverse order.
        self._closure: dict[int, frozenset[int]] = {}
        for state, targets in reversed(list(enumerate(self._skips))):
            self._closure[state] = frozenset(
                {state}.union(*(self._closure[t] for t in targets))
            )
        if self._final in self._closure[0]:
            raise ValueError("a template needs at least one mandatory word")

    def openings(self) -> set[tuple[bytes, ...]]:
        """Return the possible match prefixes: two words, or one if any word may follow it."""
        prefixes = set()
        for first in self._expected(self._closure[0]):
            next_states = self._step(
                dict.fromkeys(self._closure[0], 0), first, is_opening=True
            )
            if (
                self._final in next_states
                or next_states.keys() & self._on_any_word.keys()
            ):
                prefixes.add((first,))
            else:
                prefixes.update(
                    (first, second) for second in self._expected(frozenset(next_states))
                )
        return prefixes

    def match(
        self, words: Sequence[bytes], start: int, stop: int
    ) -> tuple[int, int] | None:
        """Return the end position and literal word count of the best match at `start`, or None.

        The best match has the most literal words; a replaceable region at either edge stays empty.
        """
        states = dict.fromkeys(self._closure[0], 0)
        best = None
        for position in range(start, stop):
            states = self._step(states, words[position], is_opening=position == start)
            if not states:
                break
            if states.get(self._final, 0) > (best[1] if best else 0):
                best = position + 1, states[self._final]
        return best

    def _step(
        self, states: dict[int, int], word: bytes, is_opening: bool
    ) -> dict[int, int]:
        """Consume one word, tracking the highest literal word count of any path to each state."""
        next_states: dict[int, int] = {}
        for state, literal_count in states.items():
            transitions = [
                (target, literal_count + 1)
                for target in self._on_word.get((state, word), ())
            ]
            if state in self._on_any_word and not is_opening:
                transitions.append((self._on_any_word[state], literal_count))
            for target, count in transitions:
                for next_state in self._closure[target]:
                    next_states[next_state] = max(count, next_states.get(next_state, 0))
        return next_states

    def _expected(self, states: frozenset[int]) -> set[bytes]:
        return {word for state, word in self._on_word if state in states}

    def _compile(self, markup: str) -> int:
        state, optional_starts, offset = 0, [], 0
        for tag in _TAG.finditer(markup):
            state, offset = (
                self._wording(state, markup[offset : tag.start()]),
                tag.end(),
            )
            if tag[1] == "beginOptional":
                optional_starts.append(state)
            elif tag[1] == "endOptional" and optional_starts:
                state = self._meeting([optional_starts.pop(), state])
            elif tag[1] == "var" and (phrases := _PHRASES.search(tag[2])):
                state = self._meeting(
                    [self._wording(state, p) for p in phrases[1].split("|")]
                )
            elif tag[1] == "var":
                state = self._replaceable(state)
            else:
                raise ValueError(f"unexpected {tag[0]} in a template")
        if optional_starts:
            raise ValueError("an optional region of a template is not closed")
        return self._wording(state, markup[offset:])

    def _new_state(self) -> int:
        self._skips.append([])
        return len(self._skips) - 1

    def _wording(self, state: int, text: str) -> int:
        for word in split_lowercase_words(text):
            next_state = self._new_state()
            self._on_word[state, word].append(next_state)
            state = next_state
        return state

    def _replaceable(self, state: int) -> int:
        chain = [state, *(self._new_state() for _ in range(MAX_REPLACED_WORDS))]
        self._on_any_word.update(zip(chain, chain[1:]))
        return self._meeting(chain)

    def _meeting(self, states: list[int]) -> int:
        """Create a merge state with an epsilon transition from each of `states`."""
        merge_state = self._new_state()
        for state in states:
            self._skips[state].append(merge_state)
        return merge_state
