"""Detect and mask PII using regex patterns, validators and context-based scoring."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import ColumnOrName
from hearsift.llm.arrays import map_slices

MIN_SCORE = 0.5

# Size of the context window before and after a span, in characters.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_WEIGHT = 0.3


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN (ISO 13616)."""
    compact = account.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(digits) % 97 == 1


def is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone_number(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Leftmost, non-overlapping matches of `pattern` that pass the `confirm` validator get the base
    `score`. A nearby word from the space-separated `cues` raises the score, and one from
    `NEGATIVE_CUES` lowers it. If `is_tentative` is set, a match is reported only if it reaches the
    minimum score and is not fully covered by spans from earlier recognizers; otherwise it is always
    reported. `trigger` is a cheap RE2 prefilter that must match every text containing a match.
    """

    kind: str
    pattern: str
    trigger: str
    confirm: Callable[[str], bool]
    score: float
    cues: str
    is_tentative: bool = False


_CARD_CUES = (
    "card credit debit visa mastercard amex payment karte kreditkarte carte tarjeta"
)
_PHONE_CUES = (
    "phone tel telephone mobile cell call fax telefon handy téléphone teléfono móvil"
)
_IP_CUES = "ip address host server client login adresse dirección"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_LONG_DIGIT_SEQUENCE = r"\d([ -]?\d){13}"

# Context words that suggest a non-sensitive number or a dummy value.
NEGATIVE_CUES = frozenset(
    "version release build isbn sku serial invoice order dummy fictional".split()
)

RECOGNIZERS = (
    Recognizer(
        "email",
        # Anchor at the search position or the start of a run to avoid rescanning long runs.
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        bool,
        0.8,
        "email mail contact write reply kontakt courriel correo",
    ),
    Recognizer(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.\d+\.\d", is_ipv4, 0.6, _IP_CUES
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _LONG_DIGIT_SEQUENCE,
        is_card_number,
        0.7,
        _CARD_CUES,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+\d", is_phone_number, 0.65, _PHONE_CUES
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        r"[A-Z]{2}\d\d",
        passes_mod_97,
        0.8,
        "iban account bank transfer konto compte cuenta",
        is_tentative=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        r"\d{3}-\d\d-\d{4}",
        is_social_security_number,
        0.4,
        "ssn social security taxpayer",
        is_tentative=True,
    ),
    Recognizer(
        "long_ip",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        ":[[:xdigit:]]{0,4}:",
        is_ipv6,
        0.6,
        _IP_CUES,
        is_tentative=True,
    ),
    # The next two also catch values "card" and "phone" miss by greedily matching adjacent digits.
    Recognizer(
        "adjoining_card",
        r"(?<![\w.])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?!\w)",
        _LONG_DIGIT_SEQUENCE,
        is_card_number,
        0.6,
        _CARD_CUES,
        is_tentative=True,
    ),
    Recognizer(
        "area_code_phone",
        r"(?:\+[0-9]{1,3} ?)?\([2-9][0-9]{2}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        r"\(\d{3}\)",
        is_phone_number,
        0.55,
        _PHONE_CUES,
        is_tentative=True,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w.+-])[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}(?![\w-])",
        r"\d\d[ ./-]\d\d",
        is_phone_number,
        0.3,
        _PHONE_CUES,
        is_tentative=True,
    ),
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def find_pii(
    text: ColumnOrName,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans as (kind, start, end, score), with end-exclusive code point offsets.

    Spans are sorted by start, then by recognizer order; spans of different kinds may overlap.
    Scores range from 0 to 1. Null or empty text has no spans. Texts of any length are scanned in
    full, in linear time.
    Rows are processed independently: duplicates get identical results, empty input gives empty
    output, and other columns have no effect.
    """
    field_types = (pa.string(), pa.int32(), pa.int32(), pa.float64())
    arrow_type = pa.list_(pa.struct(list(zip(Span._fields, field_types))))

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = dict(_scan(texts, recognizers, min_score))
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], arrow_type
        )

    return_type = "array<struct<kind: string, start: int, end: int, score: double>>"
    return map_slices(F.make_valid_utf8(text), lambda: scan_batch, return_type)


def mask_pii(
    text: ColumnOrName,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each span from `find_pii` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        has_pii = np.zeros(len(texts), bool)
        masked_texts = []
        for row, spans in _scan(texts, recognizers, min_score):
            has_pii[row] = True
            masked_texts.append(_mask_spans(texts[row].as_py(), spans))
        return pc.replace_with_mask(
            texts, pa.array(has_pii), pa.array(masked_texts, texts.type)
        )

    return map_slices(F.make_valid_utf8(text), lambda: mask_batch, "string")


def _scan(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> Iterator[tuple[int, list[Span]]]:
    """Yield (row, spans) for rows with PII, in order. Only trigger matches are scanned in Python."""
    trigger_masks = {
        trigger: pc.match_substring_regex(texts, trigger)
        .fill_null(False)
        .to_numpy(False)
        for trigger in {recognizer.trigger for recognizer in recognizers}
    }
    for row in np.flatnonzero(np.any(list(trigger_masks.values()), axis=0)).tolist():
        active = [
            recognizer
            for recognizer in recognizers
            if trigger_masks[recognizer.trigger][row]
        ]
        if spans := find_spans(texts[row].as_py(), active, min_score):
            yield row, spans


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the PII spans in a single string, with the same semantics as `find_pii`."""
    spans, is_covered = [], np.zeros(len(text), bool)
    for recognizer in recognizers:
        for match in regex.finditer(recognizer.pattern, text):
            if not recognizer.confirm(match[0]):
                continue
            start, end = match.span()
            score = _score_with_context(recognizer, text, start, end)
            if recognizer.is_tentative and (
                score < min_score or is_covered[start:end].all()
            ):
                continue
            is_covered[start:end] = True
            spans.append(Span(recognizer.kind, start, end, score))
    return sorted(spans, key=lambda span: span.start)


def _score_with_context(
    recognizer: Recognizer, text: str, start: int, end: int
) -> float:
    context = f"{text[max(0, start - CONTEXT_BEFORE) : start]} {text[end : end + CONTEXT_AFTER]}"
    words = set(regex.findall(r"\p{L}+", context.lower()))
    cue_sign = bool(words.intersection(recognizer.cues.split())) - bool(
        words & NEGATIVE_CUES
    )
    return round(min(1.0, max(0.0, recognizer.score + cue_sign * CONTEXT_WEIGHT)), 3)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
