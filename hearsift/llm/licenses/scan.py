"""Scan texts for licenses using the compiled template automata."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hearsift.functions.arithmetic import ColumnOrName
from hearsift.llm.arrays import map_slices
from hearsift.llm.expressions import text_or_empty
from hearsift.llm.licenses.automaton import SEPARATORS, Automaton
from hearsift.llm.licenses.templates import TEMPLATES, Template
from hearsift.llm.words import WordSpans, window_hashes

# A match with this many literal template words scores 0.5.
_WORDS_AT_HALF_SCORE = 4

_PREFILTER_SIZE = 1 << 20

_RESULT_SCHEMA = """struct<
    n_words: long,
    matches: array<struct<label: string, form: string, start: long, end: long, score: double>>
>"""


def scan_licenses(
    text: ColumnOrName, templates: Sequence[Template] = TEMPLATES
) -> Column:
    """Return a struct of the text's `n_words` and `matches` (label, form, start, end, score).

    Positions are zero-based word offsets, with an exclusive end. Each template reports all its
    matches, including overlapping ones, but only the longest per end position. Matches are ordered
    by start, then by order in `templates`. The score approaches 1 as more literal words match.

    Null or empty text has no words and no matches. Texts are never truncated.
    Rows are processed independently: duplicates get identical results, empty input gives empty
    output, and other columns are ignored, regardless of their names and values.
    """
    automata = [Automaton(template.markup) for template in templates]
    result_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    def build_scan_fn():
        scanner = _Scanner(templates, automata)
        return lambda texts: pa.array(scanner.scan(texts), result_type)

    return map_slices(text_or_empty(text), build_scan_fn, _RESULT_SCHEMA)


class _Scanner:
    """Applies a vectorized prefilter, then runs automata only at candidate start positions."""

    def __init__(self, templates: Sequence[Template], automata: Sequence[Automaton]):
        self._templates = templates
        self._automata = automata
        self._opened_by = defaultdict(list)
        for template_index, automaton in enumerate(automata):
            for prefix in automaton.openings():
                self._opened_by[prefix].append(template_index)
        self._sieves = defaultdict(lambda: np.zeros(_PREFILTER_SIZE, bool))
        for prefix in self._opened_by:
            hashes = WordSpans(pa.array(prefix), SEPARATORS).hashes()
            self._sieves[len(prefix)][_prefilter_slots(hashes, len(prefix))] = True

    def scan(self, texts: pa.Array) -> list[tuple[int, list[tuple]]]:
        words = WordSpans(texts, SEPARATORS, fold_case=True)
        hashes = words.hashes()
        is_candidate = np.zeros(len(words), bool)
        for width, prefilter in self._sieves.items():
            hits = prefilter[_prefilter_slots(hashes, width)]
            is_candidate[: len(hits)] |= hits

        starts = np.flatnonzero(is_candidate)
        offsets = words.bounds.tolist()
        rows = np.searchsorted(words.bounds, starts, side="right") - 1
        matches = [{} for _ in range(len(texts))]
        for row, start in zip(rows.tolist(), starts.tolist()):
            row_start, row_end = offsets[row : row + 2]
            lookahead = tuple(
                words[position] for position in range(start, min(start + 2, row_end))
            )
            template_indices = {
                *self._opened_by.get(lookahead[:1], ()),
                *self._opened_by.get(lookahead, ()),
            }
            for template_index in sorted(template_indices):
                if result := self._automata[template_index].match(
                    words, start, row_end
                ):
                    (end, literal_count), template = (
                        result,
                        self._templates[template_index],
                    )
                    score = literal_count / (literal_count + _WORDS_AT_HALF_SCORE)
                    match = (
                        template.label,
                        template.form,
                        start - row_start,
                        end - row_start,
                        score,
                    )
                    matches[row].setdefault((template_index, end), match)
        return [
            (count, list(row_matches.values()))
            for count, row_matches in zip(words.counts.tolist(), matches)
        ]


def _prefilter_slots(hashes: np.ndarray, width: int) -> np.ndarray:
    starts = np.arange(max(len(hashes) - width + 1, 0))
    return window_hashes(hashes, starts, width).view(np.int64) & (_PREFILTER_SIZE - 1)
