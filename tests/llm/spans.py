"""Compare a scan's span summary with a regex-based reference implementation."""

import hashlib
import re
from collections.abc import Callable


def assert_base_spans(
    actual: dict[int, dict],
    texts: dict[int, str | None],
    kinds: dict[str, tuple[str, Callable[[re.Match], bool]]],
) -> None:
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        spans = reference_spans(texts[doc_id] or "", kinds)
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [
            span for span in row["spans"].split(",") if span.split(":")[0] in kinds
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in kinds:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def reference_spans(text: str, kinds: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in kinds.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
