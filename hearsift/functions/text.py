"""Unicode-aware helpers for words, sentences and whitespace."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import ColumnOrName

# Java's regex character class for letters and decimal digits.
WORD = r"\p{LD}+"


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return F.coalesce(~F.rlike(text, F.lit(r"(?U)\S")), F.lit(True))


def first_sentence(text: ColumnOrName) -> Column:
    """Return the text through the first `.`, `!` or `?` followed by whitespace, or else all of it.

    Consecutive whitespace is collapsed to a single space. Blank text returns null.
    """
    sentence = F.regexp_extract(text, r"(?U)(?=\S)(?:[^.!?]++|[.!?](?!\s))*+[.!?]?", 0)
    return F.nullif(F.rtrim(F.regexp_replace(sentence, r"(?U)\s+", " ")), F.lit(""))


def lookup(key_col: str, mapping: Mapping[str, str]) -> Column:
    """Look up a column's value in a small mapping, returning null if there is no match."""
    return F.coalesce(
        *(F.when(F.col(key_col) == key, value) for key, value in mapping.items())
    )


def most_frequent(sorted_words: str, top_n: int) -> Column:
    """Return the `top_n` most frequent elements of a sorted array, breaking ties by sort order.

    Only repeated words need ranking; the rest are appended in order. Equal words are adjacent, so
    frequencies are computed as run lengths, which avoids quadratic work on long texts.
    """
    repeats = f"filter({sorted_words}, (word, i) -> word = get({sorted_words}, i - 1))"
    run_starts = "array_compact(transform(repeats, (w, i) -> if(w = get(repeats, i - 1), NULL, i)))"
    runs = """transform(starts, (start, run) -> struct(
                  start - coalesce(get(starts, run + 1), size(repeats)) AS minus_length,
                  repeats[start] AS word))"""
    ranked = _let("starts", run_starts, f"sort_array({runs}).word")
    candidates = (
        f"array_union({ranked}, slice({sorted_words}, 1, {top_n} + size(repeats)))"
    )
    return F.slice(F.expr(_let("repeats", repeats, candidates)), 1, top_n)


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
