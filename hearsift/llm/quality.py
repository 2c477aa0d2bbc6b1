"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import ColumnOrName
from hearsift.llm.expressions import let, text_or_empty, array_sum, split_words

# What a rule can refer to. Words are split at ASCII white space and lines at line feeds.
COUNT_DESCRIPTIONS = {
    "n_words": "words",
    "word_chars": "characters in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_capitals": "upper-case letters",
    "n_letter_words": "words with a letter",
    "n_stop_words": "stop words, in lower case or capitalized",
    "n_repeat_words": "words in a run of three that the text has more than once",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_bullet_lines": "such lines that start with a bullet",
    "n_ellipsis_lines": "such lines that end in an ellipsis",
}

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this have from
    der die und den von zu das sich mit auf für des ist im dem nicht ein eine
    de la le et les en un du une que est pour par avec qui dans pas au
    el y los se las del por con no una para su es al
    """.split())

_LETTERLESS_WORD = r"(?<!\S)[^\s\p{L}]++(?!\S)"


@dataclass(frozen=True)
class Rule:
    """A text fails unless `count`, or its ratio to the count `per`, is within the given limits.

    A value on a limit passes. A ratio of 0 to 0 passes too.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if unknown := {self.count, self.per or self.count} - COUNT_DESCRIPTIONS.keys():
            raise ValueError(f"rule {self.name} uses unknown counts: {sorted(unknown)}")

    def is_broken(self, counts: Column) -> Column:
        def limit(ratio: float) -> Column:
            return F.lit(Decimal(str(ratio))) * (counts[self.per] if self.per else 1)

        count = counts[self.count]
        too_low = (
            F.lit(False) if self.at_least is None else count < limit(self.at_least)
        )
        too_high = F.lit(False) if self.at_most is None else count > limit(self.at_most)
        return too_low | too_high


RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
    Rule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("shouting", "n_capitals", per="word_chars", at_most=0.4),
    Rule("few_letter_words", "n_letter_words", per="n_words", at_least=0.7),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def assess_quality(
    text: ColumnOrName,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """A struct of the `COUNTS`, the names of the `failed_rules` in table order, and `kept`.

    A null text counts as empty: all its counts are 0. Counts are exact for a text of any length,
    at the cost of one sort of its words. A value that ties with a limit passes.
    Rows are independent: repeated ones get equal results, no rows give none, and other columns play
    no part, whatever their names and values.
    """

    def verdict(counts: Column) -> Column:
        names = F.array(*(F.when(rule.is_broken(counts), rule.name) for rule in rules))
        return let(
            F.array_compact(names).cast("array<string>"),
            lambda failed: counts.withField("failed_rules", failed).withField(
                "kept", F.size(failed) == 0
            ),
        )

    return let(
        let(text_or_empty(text), lambda whole: _compute_text_counts(whole, stop_words)),
        verdict,
    )


def filter_passing_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """The rows whose text breaks no rule, with all their columns as they are."""
    return docs.where(assess_quality(docs[text_col], rules, stop_words)["kept"])


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def matching(parts: Column, pattern: str) -> Column:
        return F.size(F.filter(parts, lambda part: part.rlike(pattern)))

    def counted(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_letter_words": F.size(words)
            - F.regexp_count(text, F.lit(_LETTERLESS_WORD)),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": matching(lines, r"\A\s*+[-*•‣◦▪]\s"),
            "n_ellipsis_lines": matching(lines, r"[.…](?<=\.\.\.|…)\s*+\z"),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_DESCRIPTIONS)
        )

    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        F.struct(split_words(text).alias("words"), filled_lines.alias("lines")), counted
    )


def _count_repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window that occurs twice or more.

    A 32-bit hash rules out most windows cheaply, and the others are compared as text. Either way a
    window's position goes at the end of its entry, so that sorting puts equal windows side by side.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(width)]

    def as_number(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*window(start)).cast("long"), 32) + start

    def as_text(number: Column) -> Column:
        start = number.bitwiseAND(2**32 - 1).cast("int")
        return F.concat_ws(" ", *window(start), start.cast("string"))

    def covered(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts, lambda at, i: F.least(F.lit(width), F.get(starts, i + 1) - at)
            )
        )

    firsts = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    suspects = _find_duplicate_entries(
        F.transform(firsts, as_number), lambda entry: F.shiftright(entry, 32)
    )
    twins = _find_duplicate_entries(
        F.transform(suspects, as_text), lambda e: F.substring_index(e, " ", width)
    )
    starts = F.transform(
        twins, lambda entry: F.substring_index(entry, " ", -1).cast("int")
    )
    return let(F.sort_array(starts), covered)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose `key`, a leading part, is also that of another."""

    def among(ordered: Column, keys: Column) -> Column:
        return F.filter(
            ordered, lambda _, i: keys[i].isin(F.get(keys, i - 1), F.get(keys, i + 1))
        )

    return let(
        F.sort_array(entries),
        lambda ordered: let(
            F.transform(ordered, key), lambda keys: among(ordered, keys)
        ),
    )
