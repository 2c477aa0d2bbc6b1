"""Tests for license scanning. All notices, names and years are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from hearsift.llm.licenses.automaton import (
    MAX_REPLACED_WORDS,
    Automaton,
    split_lowercase_words,
)
from hearsift.llm.queries import license_scan

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BSD = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions
 * and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 * conditions and the following disclaimer in the documentation and/or other materials provided with
 * the distribution.
"""
THIRD_CLAUSE = """3. Neither the name of Acme Widgets, Inc. nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""


TEMPLATE_PARTS = st.sampled_from(
    [
        ("a", "a"),
        ("b c", "bc"),
        ("<<beginOptional>>a b<<endOptional>>", "(ab)?"),
        (
            "<<beginOptional>>c <<beginOptional>>a<<endOptional>><<endOptional>>",
            "(ca?)?",
        ),
        ('<<var;name="x";match="a|b b">>', "(a|bb)"),
        ('<<var;name="x";original="o";match=".+">>', f".{{0,{MAX_REPLACED_WORDS}}}"),
    ]
)


@given(st.lists(TEMPLATE_PARTS, max_size=4), st.text("abc", max_size=20))
def test_automaton_matches_equivalent_regex(parts, letters):
    automaton = Automaton(" ".join(["s", *(markup for markup, _ in parts), "e"]))
    words = split_lowercase_words(" ".join(f"s{letters}e"))
    should_match = (
        re.fullmatch("".join(pattern for _, pattern in parts), letters) is not None
    )
    assert (automaton.match(words, 0, len(words)) is not None) == should_match
    if should_match:
        assert automaton.openings() & {tuple(words[:1]), tuple(words[:2])}


@pytest.mark.parametrize(
    "markup",
    ["", "<<beginOptional>>a<<endOptional>>", "a <<beginOptional>> b", "a <<other>>"],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton(markup)
