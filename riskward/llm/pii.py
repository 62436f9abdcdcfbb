"""PII detection and redaction, using regexes for fixed-format types and a tagger for context-dependent ones."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from riskward.llm.pii_examples import SPANS_TYPE
from riskward.llm.tagger import ShapeTagger
from riskward.llm.texts import bytes_isin, flatten, map_texts
from riskward.runtime.parallel import ensure_parallelism

Span = tuple[str, int, int]


def _is_ip(match: re.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_card(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


# Regex and match validator for each PII kind. To avoid rescanning a long run from each of its characters, the email
# regex also consumes a local part with no domain, and the IP regex only starts at the first digit of a run.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= sum(map(str.isdigit, match[0])) <= 15,
    ),
}


def find_personal_data(
    docs: DataFrame, tagger: ShapeTagger, text_col: str = "text"
) -> DataFrame:
    """Detect and redact PII in the full text of each document, without a shuffle.

    Spans have a ``kind``, plus ``start`` and exclusive ``end`` offsets in code points. Adds these columns:

    - ``pattern_spans``: the leftmost matches of each regex in ``PATTERNS`` that pass its validator. Spans of different
      kinds may overlap.
    - ``model_spans``: the spans predicted by the tagger.
    - ``spans``: all pattern spans, plus the model spans that overlap none of them.
    - ``redacted_text``: the text with each span replaced by its kind in brackets.

    Spans are sorted by start, with ties broken by the order of ``PATTERNS``. A null or empty text has no spans and is
    returned unchanged. Runtime is linear in text length.
    """
    result_schema = f"pattern_spans {SPANS_TYPE}, model_spans {SPANS_TYPE}, spans {SPANS_TYPE}, redacted_text string"
    annotated = map_texts(
        ensure_parallelism(docs),
        text_col,
        partial(_detect_and_redact, tagger),
        result_schema,
    )
    return annotated.withColumn("redacted_text", coalesce("redacted_text", text_col))


def _detect_and_redact(tagger: ShapeTagger, texts: pa.LargeBinaryArray) -> dict:
    pattern_spans, model_spans, spans = (
        [[] for _ in range(len(texts))] for _ in range(3)
    )
    redacted = [None] * len(texts)
    for index, *span in tagger.tag(texts):
        model_spans[index].append(span)
    offsets, content = flatten(texts)
    may_match = (
        np.diff(
            np.flatnonzero(bytes_isin(content, b"@0123456789")).searchsorted(offsets)
        )
        > 0
    )
    for index in range(len(texts)):
        if may_match[index] or model_spans[index]:
            raw = content[offsets[index] : offsets[index + 1]]
            text = raw.decode(errors="replace")
            pattern_spans[index], model_spans[index] = _match_patterns(text), list(
                _to_code_point_spans(raw, model_spans[index])
            )
            spans[index] = _merge_spans(pattern_spans[index], model_spans[index])
            redacted[index] = _redact(text, spans[index]) if spans[index] else None
    return {
        "pattern_spans": pattern_spans,
        "model_spans": model_spans,
        "spans": spans,
        "redacted_text": redacted,
    }


def _match_patterns(text: str) -> list[Span]:
    detectors = (
        (kind, *detector)
        for kind, detector in PATTERNS.items()
        if kind != "email" or "@" in text
    )
    spans = [
        (kind, *match.span())
        for kind, regex, is_valid in detectors
        for match in regex.finditer(text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def _to_code_point_spans(raw: bytes, spans: list[Span]) -> Iterator[Span]:
    byte_offset = char_offset = 0
    for kind, start, end in spans:
        char_start = char_offset + len(raw[byte_offset:start].decode(errors="replace"))
        byte_offset = end
        char_offset = char_start + len(raw[start:end].decode(errors="replace"))
        yield kind, char_start, char_offset


def _merge_spans(pattern_spans: list[Span], model_spans: list[Span]) -> list[Span]:
    starts = [start for _, start, _ in pattern_spans]
    max_ends = list(accumulate((end for *_, end in pattern_spans), max, initial=0))
    non_overlapping = [
        (kind, start, end)
        for kind, start, end in model_spans
        if max_ends[bisect_left(starts, end)] <= start
    ]
    return sorted(pattern_spans + non_overlapping, key=lambda span: span[1])


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
