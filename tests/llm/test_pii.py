"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearsift.llm.pii import find_spans
from hearsift.llm.queries import pii_scan
from tests.llm.spans import reference_spans


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        14 <= len(extract_digits(match)) <= 19
        and sum(d - 9 * (d > 9) for d in weighted) % 10 == 0
    )


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@._+- (0é",
    "@b.c",
    "1.2",
    ".3.4",
    "256",
    "+1 ",
    "00000",
    "4111111111111111",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in KINDS
    ] == reference_spans(text, KINDS)


def test_context_adjusts_score_without_dropping_validated_spans():
    penalized, neutral, boosted = (
        find_spans(f"{cue} 10.2.0.1")[0] for cue in ("version", "see", "Server")
    )
    assert penalized.score < neutral.score < boosted.score


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a.", "a@", "+1", "1:"])
def test_finds_pii_after_long_repetitive_prefix(unit):
    text = unit * 300_000 + " ; ann@example.org"
    assert find_spans(text)[-1][:3] == ("email", len(text) - 15, len(text))
