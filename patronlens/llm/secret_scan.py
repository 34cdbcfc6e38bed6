"""Secret detection using regex rules and randomness tests with false discovery rate (FDR) control.

Passing the randomness tests is weak evidence for a short string, since ordinary strings pass too. Each candidate
is therefore compared with *decoys*: prose from the same document, with the same alphabet and length. Its p-value
is the fraction of decoys across the corpus that look at least as random. The Benjamini-Hochberg procedure then runs
per stratum (encoding and length bucket), so a short candidate needs stronger evidence than a long one.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    inline,
    lit,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from patronlens.llm.frames import doc_id, doc_text, map_in_chunks, materialize
from patronlens.llm.randomness import (
    MAX_DEVIATION,
    TokenEncoding,
    deviations,
    infer_encoding,
)
from patronlens.llm.spans import (
    SPANS_SCHEMA,
    Rule,
    Span,
    filter_uncovered,
    find_rule_spans,
)
from patronlens.runtime.small_tables import collect_bounded

RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}", interleaved=True),
    Rule("hex", "[0-9a-f]{32,}", interleaved=True),
)
RANDOM = "random"
KINDS = (*(rule.kind for rule in RULES), RANDOM)

FALSE_DISCOVERY_RATE = 0.05
MIN_LENGTH = 20

_CANDIDATE_CHAR_CLASS = "[A-Za-z0-9+/_-]"
# Split tokens that match no encoding. Punctuation may be part of a key or just a delimiter, so try both.
_PART_CHAR_CLASSES = ("[A-Za-z0-9_-]", "[A-Za-z0-9+/]", "[A-Za-z0-9]")
# Sampled per candidate, so the minimum p-value shrinks as fast as the threshold that a single secret must meet.
_N_DECOYS = 128
_CANDIDATE_BATCH_SIZE = 16
# Capping the decoy length is conservative, because shorter prose looks more random.
_MAX_DECOY_LENGTH = 256
_CONTEXT_CHARS = 1000
# Deviations are binned into this many grades, plus an overflow grade for strings that fail the randomness tests.
_N_GRADES = 96
# Appended when a document has too little prose to sample decoys from.
_FALLBACK_PROSE = (
    "When the morning train was late again the travellers gathered under the old station clock and talked about "
    "harvest prices while children counted pigeons along the roof until a distant whistle brought everyone back "
    "to the platform with their baskets and newspapers ready for another ordinary journey through the valley"
)

_SCAN_SCHEMA = f"""struct<
    spans: {SPANS_SCHEMA},
    candidates: array<struct<
        start: bigint, end: bigint, stratum: string, grade: int, wider: array<struct<stratum: string, grade: int>>>>,
    tallies: array<struct<stratum: string, grade: int, n_candidates: bigint, n_decoys: bigint>>>"""


def detect_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, with spans sorted by start offset and then ``KINDS`` order.

    All rule-based spans are kept. A candidate is a token of at least ``min_length`` characters in one of the
    ``randomness.ENCODINGS``. It is reported as ``random`` if it passes the randomness tests, is significant at
    ``false_discovery_rate`` and is not covered by the rules. Texts are read once; only counts are shuffled.

    If a token matches no encoding, such as a key joined to a prefix or path, its parts become the candidates. It
    is split on ``/`` and ``+``, on ``-`` and ``_``, and on all four. A significant candidate contained in
    another is not reported separately.

    Null or empty text has no spans, and candidates are never truncated. Within a stratum, candidates with the same
    grade are accepted or rejected together. Duplicate rows and null ids are preserved, and every row is counted.
    """
    scan = partial(
        _scan_texts,
        min_length=min_length,
        result_type=to_arrow_type(DataType.fromDDL(_SCAN_SCHEMA)),
    )
    scanned = docs.select(
        doc_id(), map_in_chunks(scan, _SCAN_SCHEMA, doc_text()).alias("scan")
    )
    scanned = materialize(scanned.select("doc_id", "scan.*"), "secret-candidates")
    cutoffs = collect_bounded(
        compute_fdr_cutoffs(scanned.select(inline("tallies")), false_discovery_rate),
        "strata",
    )
    cutoff_map = create_map(*(lit(value) for row in cutoffs for value in row)).cast(
        "map<string, int>"
    )

    def is_significant(candidate: Column) -> Column:
        return coalesce(
            candidate.grade <= try_element_at(cutoff_map, candidate.stratum), lit(False)
        )

    def to_span(candidate: Column) -> Column:
        return struct(lit(RANDOM), candidate.start, candidate.end, lit(False))

    def with_sort_key(span: Column) -> Column:
        return struct(
            span.start, array_position(lit(list(KINDS)), span.kind), span.alias("span")
        )

    detections = F.filter(
        "candidates", lambda c: is_significant(c) & ~exists(c.wider, is_significant)
    )
    spans = concat("spans", transform(detections, to_span).cast(SPANS_SCHEMA))
    return scanned.select(
        "doc_id", array_sort(transform(spans, with_sort_key))["span"].alias("spans")
    )


def compute_fdr_cutoffs(
    grade_counts: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the highest significant ``grade``, if any, per ``stratum`` under the Benjamini-Hochberg step-up rule."""
    counts = grade_counts.groupBy("stratum", "grade").agg(
        *(F.sum(n).alias(n) for n in ("n_candidates", "n_decoys"))
    )
    by_stratum = Window.partitionBy("stratum")
    cumulative = by_stratum.orderBy("grade")
    p_value = (F.sum("n_decoys").over(cumulative) + 1) / (
        F.sum("n_decoys").over(by_stratum) + 1
    )
    threshold = (
        false_discovery_rate
        * F.sum("n_candidates").over(cumulative)
        / F.sum("n_candidates").over(by_stratum)
    )
    evaluated = counts.withColumn(
        "holds", (p_value <= threshold) & (col("grade") < _N_GRADES)
    )
    return (
        evaluated.where("holds").groupBy("stratum").agg(F.max("grade").alias("grade"))
    )


def _scan_texts(texts: pa.Array, min_length: int, result_type: pa.DataType) -> pa.Array:
    token_pattern, *part_patterns = (
        re.compile(f"(?<!{chars}){chars}{{{min_length},}}")
        for chars in (_CANDIDATE_CHAR_CLASS, *_PART_CHAR_CLASSES)
    )
    spans = find_rule_spans(texts, RULES)
    rows = [
        (spans[i], *_test_candidates(text, token_pattern, part_patterns, spans[i]))
        for i, text in enumerate(texts.to_pylist())
    ]
    return pa.array(rows, result_type)


def _find_candidates(
    text: str, token_pattern: re.Pattern, part_patterns: list[re.Pattern]
) -> Iterator[tuple[re.Match, TokenEncoding]]:
    """Yield each token that matches an encoding or, failing that, its distinct parts that do."""
    for token in token_pattern.finditer(text):
        if encoding := infer_encoding(token[0]):
            yield token, encoding
        else:
            parts = {
                match.span(): match
                for pattern in part_patterns
                for match in pattern.finditer(text, *token.span())
            }
            yield from (
                (match, part_encoding)
                for match in parts.values()
                if (part_encoding := infer_encoding(match[0]))
            )


def _test_candidates(
    text: str,
    token_pattern: re.Pattern,
    part_patterns: list[re.Pattern],
    rule_spans: list[Span],
) -> tuple[list[tuple], list[tuple]]:
    """Return graded candidates not covered by ``rule_spans``, and candidate and decoy counts per stratum and grade."""
    match_groups = defaultdict(list)
    for match, encoding in _find_candidates(text, token_pattern, part_patterns):
        match_groups[encoding, len(match[0])].append(match)
    span_grades, n_candidates, n_decoys = {}, Counter(), Counter()
    for (encoding, length), matches in match_groups.items():
        stratum = f"{encoding.name}/{int(2 * np.log2(min(length, _MAX_DECOY_LENGTH)))}"
        for batch_start in range(0, len(matches), _CANDIDATE_BATCH_SIZE):
            batch = matches[batch_start : batch_start + _CANDIDATE_BATCH_SIZE]
            grades = _compute_grades(
                np.stack([encoding.symbols(match[0]) for match in batch]), encoding
            )
            span_grades |= {
                Span(RANDOM, *match.span()): (stratum, grade)
                for match, grade in zip(batch, grades)
            }
            n_candidates.update((stratum, grade) for grade in grades)
            decoys = np.concatenate(
                [_sample_decoys(match, encoding, token_pattern) for match in batch]
            )
            n_decoys.update(
                (stratum, grade) for grade in _compute_grades(decoys, encoding)
            )
    candidates = [
        (
            span.start,
            span.end,
            *span_grades[span],
            [span_grades[other] for other in enclosing_spans],
        )
        for span, enclosing_spans in _with_enclosing_spans(
            filter_uncovered(span_grades, rule_spans)
        )
    ]
    return candidates, [
        (*key, n_candidates[key], n_decoys[key]) for key in n_candidates | n_decoys
    ]


def _with_enclosing_spans(spans: list[Span]) -> Iterator[tuple[Span, list[Span]]]:
    """Yield each span with the other spans that contain it."""
    active_spans = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        active_spans = [other for other in active_spans if other.end > span.start]
        yield span, [other for other in active_spans if other.end >= span.end]
        active_spans.append(span)


def _sample_decoys(
    match: re.Match, encoding: TokenEncoding, token_pattern: re.Pattern
) -> np.ndarray:
    """Sample evenly spaced windows from the encoded prose surrounding a candidate."""
    left_context = match.string[max(match.start() - _CONTEXT_CHARS, 0) : match.start()]
    context = token_pattern.sub(
        " ",
        f"{left_context} {match.string[match.end() : match.end() + _CONTEXT_CHARS]}",
    )
    words = " ".join(re.findall(r"\b[^\W\d_]+\b", context))
    symbols = encoding.spell(words)
    if len(symbols) < len(_FALLBACK_PROSE):
        symbols = encoding.spell(f"{words} {_FALLBACK_PROSE}")
    starts = np.arange(_N_DECOYS)[:, None] * len(symbols) // _N_DECOYS
    return symbols.take(
        starts + np.arange(min(len(match[0]), _MAX_DECOY_LENGTH)), mode="wrap"
    )


def _compute_grades(symbols: np.ndarray, encoding: TokenEncoding) -> list[int]:
    scaled = deviations(symbols, encoding) * _N_GRADES / MAX_DEVIATION
    return np.minimum(scaled, _N_GRADES).astype(int).tolist()
