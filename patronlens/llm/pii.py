"""Detect and redact PII with regex rules, plus a trained character-level tagger for formats the rules miss."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, xxhash64

from patronlens.llm.arrays import (
    strings_to_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    is_char_start,
    is_run_start,
)
from patronlens.llm.frames import doc_text, map_in_chunks
from patronlens.llm.pii_rules import KINDS, RULES, is_plausible
from patronlens.llm.samples import bounded_sample
from patronlens.llm.spans import (
    ARROW_SPANS_TYPE,
    SPANS_SCHEMA,
    Span,
    redact_spans,
    filter_uncovered,
    find_rule_spans,
)
from patronlens.llm.tagger import Tagger, encode_characters, fit_tagger

MAX_TRAINING_ROWS = 10_000
TRAINING_STEPS = 600

# Each window has a core, whose predicted tags are used, and a context margin on both sides.
CORE_CHARS, MARGIN_CHARS = 256, 24

_TRAINING_WINDOW = 64
_WINDOW_BATCH_SIZE = 1024
_PADDING = ord("\n")


def train_tagger(
    labeled: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on passages (``text``) labeled with ``spans`` of ``kind``, ``start`` and ``end``.

    At most ``max_rows`` rows are sampled by hash and collected to the driver. Null ``spans`` are treated as
    empty. If there are no spans at all, the tagger learns to predict none.
    """
    sample = bounded_sample(
        labeled.select(doc_text(), "spans"),
        max_rows,
        xxhash64(lit(seed), "text", "spans"),
    )
    codes = [np.array([_PADDING], np.uint8)]
    tags = [np.zeros(1, np.uint8)]
    for row in sample.toArrow().to_pylist():
        codes.append(
            encode_characters(
                np.frombuffer(f"{row['text']}\n".encode("utf-32-le"), "<u4")
            )
        )
        tags.append(row_tags := np.zeros(len(codes[-1]), np.uint8))
        for span in row["spans"] or ():
            row_tags[span["start"] : span["end"]] = 2 * KINDS.index(span["kind"]) + 2
            row_tags[span["start"] : span["end"]][:1] -= 1
    return fit_tagger(
        np.concatenate(codes),
        np.concatenate(tags),
        len(KINDS),
        steps,
        _TRAINING_WINDOW,
        seed,
    )


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans`` of emails, IP addresses, cards and phones, sorted in that order and then by start. No shuffle.

    All rule matches are kept, even where kinds overlap. The tagger scans every character, and its plausible spans
    are added unless rule matches fully cover them. Null or empty texts have no spans. Results depend only on the
    row's text, so duplicate rows get identical spans. Longer texts are simply split into more windows.
    """
    return docs.withColumn(
        "spans",
        map_in_chunks(partial(_detect_spans_arrow, tagger), SPANS_SCHEMA, doc_text()),
    )


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace PII spans in ``text`` with placeholders such as ``[EMAIL]``. Nulls and PII-free texts are unchanged."""
    return docs.withColumn(
        "text",
        coalesce(
            map_in_chunks(partial(_redact_texts, tagger), "string", doc_text()), "text"
        ),
    )


def predict_spans(tagger: Tagger, texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield a (text index, span) pair for each span the tagger predicts.

    Overlapping windows are decoded independently. Each character takes its tag from the window whose core
    contains it, and spans are extracted from the whole text's tags, so window boundaries never split a span.
    """
    data, byte_offsets = strings_to_bytes(texts)
    is_lead_byte = is_char_start(data)
    codes = encode_characters(data[is_lead_byte])
    lengths = segment_sums(is_lead_byte, byte_offsets)
    text_offsets = lengths_to_offsets(lengths)
    window_offsets = lengths_to_offsets(-(-lengths // CORE_CHARS))
    text_ids = offsets_to_segment_ids(window_offsets)
    core_starts = (
        text_offsets[text_ids]
        + (np.arange(len(text_ids)) - window_offsets[text_ids]) * CORE_CHARS
    )

    tags = np.zeros(len(codes), np.uint8)
    core = slice(MARGIN_CHARS, -MARGIN_CHARS)
    for batch in (
        np.array_split(
            np.arange(len(text_ids)), len(text_ids) // _WINDOW_BATCH_SIZE + 1
        )
        if len(text_ids)
        else ()
    ):
        positions = (
            core_starts[batch]
            + np.arange(-MARGIN_CHARS, CORE_CHARS + MARGIN_CHARS)[:, None]
        )
        in_bounds = (positions >= text_offsets[text_ids[batch]]) & (
            positions < text_offsets[text_ids[batch] + 1]
        )
        decoded = tagger.decode(
            np.where(in_bounds, codes.take(positions, mode="clip"), _PADDING)
        )
        tags[positions[core][in_bounds[core]]] = decoded[core][in_bounds[core]]

    tagged = np.flatnonzero(tags)
    rows = np.searchsorted(text_offsets, tagged, side="right") - 1
    kinds = (tags[tagged] - 1) // 2
    run_starts = np.flatnonzero(
        is_run_start(rows, kinds, tagged - np.arange(len(tagged)))
        | (tags[tagged] % 2 == 1)
    )
    starts = tagged[run_starts] - text_offsets[rows[run_starts]]
    sizes = np.diff(run_starts, append=len(tagged))
    for row, kind, start, size in zip(
        *(
            column.tolist()
            for column in (rows[run_starts], kinds[run_starts], starts, sizes)
        )
    ):
        yield row, Span(KINDS[kind], start, start + size)


def _detect_spans(tagger: Tagger, texts: pa.Array) -> list[list[Span]]:
    spans = find_rule_spans(texts, RULES)
    predictions_by_row = defaultdict(list)
    for row, span in predict_spans(tagger, texts):
        predictions_by_row[row].append(span)
    for row, predictions in predictions_by_row.items():
        text = texts[row].as_py()
        trimmed = [_trim_span(span, text) for span in predictions]
        spans[row] += [
            span
            for span in filter_uncovered(trimmed, spans[row])
            if _is_valid_span(span, text)
        ]
        spans[row].sort(key=lambda span: (KINDS.index(span.kind), span.start))
    return [spans.get(row, []) for row in range(len(texts))]


def _trim_span(span: Span, text: str) -> Span:
    """Strip trailing non-alphanumeric characters from an email span, since addresses end in a letter or digit."""
    while (
        span.kind == "email"
        and span.end > span.start
        and not text[span.end - 1].isalnum()
    ):
        span = span._replace(end=span.end - 1)
    return span


def _is_valid_span(span: Span, text: str) -> bool:
    """Return whether a predicted span is plausible and is not part of a longer word or number."""
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start],
        text[span.end : span.end + 1],
    )
    return not any(map(str.isalnum, adjacent_chars)) and is_plausible(
        span.kind, text[span.start : span.end]
    )


def _detect_spans_arrow(tagger: Tagger, texts: pa.Array) -> pa.Array:
    return pa.array(_detect_spans(tagger, texts), ARROW_SPANS_TYPE)


def _redact_texts(tagger: Tagger, texts: pa.Array) -> pa.Array:
    """Redact each text. Return null for texts without spans, to avoid serializing them back to the JVM."""
    detections = zip(texts, _detect_spans(tagger, texts))
    return pa.array(
        [
            redact_spans(text.as_py(), spans) if spans else None
            for text, spans in detections
        ],
        pa.string(),
    )
