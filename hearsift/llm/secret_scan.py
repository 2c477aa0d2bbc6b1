"""Detect credentials by regex patterns and sliding-window entropy, using only Spark built-ins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import ColumnOrName
from hearsift.llm.expressions import let, find_match_spans, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose leftmost, non-overlapping matches are secrets if they also match `check`."""

    kind: str
    pattern: str
    check: str | None = None


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII character set with its entropy `window` size and threshold in bits per character."""

    name: str
    characters: str
    window: int
    min_bits: float

    def __post_init__(self):
        if not 1 <= self.window < _ASCII_SIZE:
            raise ValueError(f"a window holds 1 to {_ASCII_SIZE - 1} characters")


_ASCII_SIZE = 128
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        _ASSIGNMENT + "[A-Za-z0-9+/_.=-]+",
        rf"\A{_ASSIGNMENT}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}={0,2}"

# Narrowest class first. About 99% of random strings of the window's length reach the threshold.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9A-Fa-f", window=24, min_bits=3.0),
    CharacterClass("upper", "0-9A-Z", window=20, min_bits=3.4),
    CharacterClass("mixed", "0-9A-Za-z+/_-", window=20, min_bits=3.6),
)

# Candidates that contain a match for any of these are ignored, regardless of their entropy.
ALLOW_LIST = (
    r"\A\D*\z",  # words and identifiers
    r"\A[^A-Za-z]*\z",  # numbers and dates
    r"\A(?:[-_/+]|(?:[A-Za-z]++\d{0,4}+|\d++)(?![A-Za-z\d]))++\z",  # paths and file names
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"\Asha(?:1|256|384|512)-",  # integrity digests
    r"(?i)example|sample|placeholder|changeme|dummy|xxxxx|abcdefgh|12345678",  # placeholders
)

# Entropy terms are summed in fixed point so that sliding the window accumulates no rounding error.
_FIXED_POINT_SCALE = 2**32


def find_secrets(
    text: ColumnOrName,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return all secrets in a text as an array of (kind, start, end, entropy) structs.

    Offsets are in code points, end exclusive. Matches of `shapes` are always reported, with null
    entropy. A `CANDIDATE_PATTERN` match that is not on the allow list is reported as
    `entropy_<class>` for the first class whose threshold it reaches; its entropy is the maximum
    over its windows, in bits per character. Spans of different kinds may overlap. They are sorted
    by start, then by position in `shapes`, with entropy spans last.

    Null or empty text yields an empty array. Long texts are never truncated.
    Each row is evaluated independently: duplicate rows get identical results, empty input yields
    empty output, and the names and values of other columns have no effect.
    """

    def build_span(match: Column, order: int, kind: Column, entropy: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            F.lit(order).alias("order"),
            match["end"].alias("end"),
            kind.alias("kind"),
            entropy.cast("double").alias("entropy"),
        )

    def find_pattern_spans(
        full_text: Column, order: int, rule: SecretPattern
    ) -> Column:
        matches = find_match_spans(full_text, rule.pattern)
        if rule.check:
            matches = F.filter(matches, lambda match: match["value"].rlike(rule.check))
        return F.transform(
            matches,
            lambda match: build_span(match, order, F.lit(rule.kind), F.lit(None)),
        )

    def is_not_allowlisted(match: Column) -> Column:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        return ~match["value"].rlike(allow_pattern) if allow_pattern else F.lit(True)

    def check_entropy(match: Column, char_class: CharacterClass) -> Column:
        kind = F.lit(f"entropy_{char_class.name}")
        return let(
            peak_entropy(match["value"], char_class),
            lambda bits: F.when(
                bits >= char_class.min_bits, build_span(match, len(shapes), kind, bits)
            ),
        )

    def find_entropy_spans(full_text: Column) -> Column:
        candidates = F.filter(
            find_match_spans(full_text, CANDIDATE_PATTERN), is_not_allowlisted
        )
        return F.array_compact(
            F.transform(
                candidates,
                lambda match: F.coalesce(*(check_entropy(match, c) for c in classes)),
            )
        )

    def find_all_spans(full_text: Column) -> Column:
        pattern_spans = [
            find_pattern_spans(full_text, order, rule)
            for order, rule in enumerate(shapes)
        ]
        return F.sort_array(
            F.concat(
                *pattern_spans, *([find_entropy_spans(full_text)] if classes else [])
            )
        )

    return F.transform(
        let(text_or_empty(text), find_all_spans),
        lambda s: F.struct(
            *(s[name].alias(name) for name in ("kind", "start", "end", "entropy"))
        ),
    )


def peak_entropy(value: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy over windows of `char_class` characters; null if none."""
    pattern = f"[{char_class.characters}]{{{char_class.window},}}"
    runs = F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<binary>")
    return F.array_max(
        F.transform(runs, lambda run: _sliding_window_entropy(run, char_class.window))
    )


def _sliding_window_entropy(run: Column, window: int) -> Column:
    """Return the maximum sliding-window entropy of a run of bytes, updating two counts per step.

    The entropy of a window is log2(window) - sum(c * log2(c)) / window over its character counts
    c, so only that sum is accumulated. The counts are stored as a string with one character per
    ASCII code, because a string is the cheapest type for Spark to update at a single position.
    """
    terms = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(window + 1)
    ]
    term_lookup = F.lit(terms).cast("array<long>")

    def build_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("sum"), min_sum.alias("lowest")
        )

    def update_count(state: Column, position: Column, delta: int) -> Column:
        code = F.ascii(F.substring(run, position + 1, 1).cast("string"))
        return let(
            F.ascii(F.substring(state["counts"], code + 1, 1)),
            lambda count: build_state(
                F.overlay(state["counts"], F.char(count + delta), code + 1, 1),
                state["sum"] - term_lookup[count] + term_lookup[count + delta],
                state["lowest"],
            ),
        )

    def slide_window(acc: Column, i: Column) -> Column:
        def update_min_sum(state: Column) -> Column:
            min_sum = F.when(i >= window - 1, F.least(state["lowest"], state["sum"]))
            return build_state(state["counts"], state["sum"], min_sum)

        after_eviction = F.when(
            i >= window, update_count(acc, i - window, -1)
        ).otherwise(acc)
        return let(
            let(after_eviction, lambda state: update_count(state, i, 1)), update_min_sum
        )

    zero_counts = F.repeat(F.char(F.lit(0)), _ASCII_SIZE)
    return F.aggregate(
        F.sequence(F.lit(0), F.length(run) - 1),
        build_state(zero_counts, F.lit(0).cast("long"), F.lit(None).cast("long")),
        slide_window,
        lambda acc: math.log2(window) - acc["lowest"] / (_FIXED_POINT_SCALE * window),
    )
