"""Detect sensitive text spans with regular expressions, format them, and redact them."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat_ws, transform

SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
)
ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A code point range ``[start, end)``, with a flag for whether a ``Rule`` detected it."""

    kind: str
    start: int
    end: int
    by_rule: bool = False


@dataclass(frozen=True)
class Rule:
    """A rule that detects the leftmost, non-overlapping matches of ``pattern`` accepted by ``passes``.

    Rejected matches are not retried.

    If the pattern starts with a repeated character class, set ``lead`` to that prefix. A pattern that fails at
    the start of such a run fails throughout it, so the whole run is skipped to keep matching time linear.

    Spans from an ``interleaved`` rule are merged with those of earlier rules by start offset instead of appended.
    """

    kind: str
    pattern: str
    passes: Callable[[re.Match], bool] = bool
    lead: str = "(?!)"
    interleaved: bool = False

    def find(self, text: str) -> Iterator[Span]:
        """Yield the matching spans in ``text`` from left to right."""
        for match in re.finditer(
            f"{self.pattern}|(?P<passed_over>{self.lead})", text, re.ASCII
        ):
            if match["passed_over"] is None and self.passes(match):
                yield Span(self.kind, *match.span(), by_rule=True)


def find_rule_spans(
    texts: pa.Array, rules: Sequence[Rule]
) -> defaultdict[int, list[Span]]:
    """Apply the rules in order and return spans by row index. Arrow's regex engine prefilters to the few matching rows."""
    spans = defaultdict(list)
    for rule in rules:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            spans[row].extend(rule.find(texts[row].as_py()))
            if rule.interleaved:
                spans[row].sort(key=lambda span: span.start)
    return spans


def filter_uncovered(
    candidates: Iterable[Span], existing: Sequence[Span]
) -> list[Span]:
    """Return the ``candidates`` that are not fully covered by ``existing`` spans."""
    covered = _coverage_mask(existing)
    return [
        span
        for span in candidates
        if covered.count(1, span.start, span.end) < span.end - span.start
    ]


def filter_non_overlapping(
    candidates: Iterable[Span], existing: Sequence[Span]
) -> list[Span]:
    """Return the ``candidates`` that do not overlap any ``existing`` span."""
    covered = _coverage_mask(existing)
    return [span for span in candidates if not covered.count(1, span.start, span.end)]


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share the first span's placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _coverage_mask(spans: Sequence[Span]) -> bytearray:
    covered = bytearray(max((span.end for span in spans), default=0))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return covered
