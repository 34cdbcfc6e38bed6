"""Quality rules that filter out short and repetitive documents, using a word-level suffix array to find repeats."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, struct

from patronlens.llm.arrays import (
    Words,
    to_list_array,
    offsets_to_segment_ids,
    segment_sums,
    is_char_start,
    is_run_start,
    to_struct_array,
)
from patronlens.llm.frames import doc_text, map_in_chunks, with_struct_fields

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,
    n_covered_words: bigint, longest_repeat: bigint, repeat_spans: array<struct<start: bigint, end: bigint>>>"""


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a document must meet to be kept. Lengths are in words.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    phrases of length ``phrase_words``. Prose repeats such short phrases by chance, but rarely passages of
    ``passage_words`` or more, which may cover at most ``max_covered_fraction`` of the words. The longest repeat
    is limited to ``max_repeat_words`` or ``max_repeat_fraction`` of the words, whichever is greater, so that a
    single repeated passage does not disqualify a long document.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_repeat_percent: int = 50
    passage_words: int = 8
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 100
    max_repeat_fraction: float = 0.1


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Add repetition metrics and the ``base_failed`` and ``kept`` flags to each document, without a shuffle.

    The metrics are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``; ``n_dup_lines``,
    the non-blank lines that duplicate an earlier line; ``n_repeat_words`` and ``n_covered_words``, the words in
    any occurrence of a repeated phrase or passage, respectively; ``repeat_spans``, the union of those passages
    as word offsets; and ``longest_repeat``. Occurrences may overlap.

    Null or empty text gets all-zero metrics and is not kept. Thresholds are inclusive. Results depend only on
    the row's text, so duplicate rows get the same result. Memory usage is linear in the longest text.
    """
    with_metrics = with_struct_fields(docs, _metrics_column(limits))
    metrics = struct("n_words", "n_repeat_words", "n_covered_words", "longest_repeat")
    return with_metrics.withColumns(
        {
            "base_failed": _fails_base_rules(metrics, limits),
            "kept": _passes_all_rules(metrics, limits),
        }
    )


def drop_repetitive(
    docs: DataFrame, limits: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return the rows that ``evaluate_repetition`` marks as ``kept``, preserving the input schema."""
    return docs.filter(_passes_all_rules(_metrics_column(limits), limits))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    Each iteration sorts only the suffixes that are still tied. In prose, few ties remain after the second.
    """
    n = len(symbols)
    order = np.arange(n)
    rank = np.zeros(n, np.int64)
    unresolved = np.arange(n)
    keys, prefix_length = symbols, 1
    while len(unresolved):
        key_order = np.argsort(keys)
        order[unresolved] = suffixes = order[unresolved[key_order]]
        is_group_start = is_run_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(unresolved * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unresolved = unresolved[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * n + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor.

    A match that continues the match at the previous position has the same end. Only the remaining
    matches are compared explicitly, doubling the stride on each iteration.
    """
    positions = np.arange(len(symbols))
    predecessor = np.empty_like(order)
    predecessor[order] = np.roll(order, 1)
    is_match = (symbols == symbols[predecessor]) & (predecessor != positions)
    is_continuation = np.append(False, is_match[:-1] & (np.diff(predecessor) == 1))
    lcp = np.zeros_like(order)
    unresolved = np.flatnonzero(is_match & ~is_continuation)
    stride = 2
    while len(unresolved):
        offsets = lcp[unresolved] + np.arange(stride)[:, None]
        is_equal = symbols.take(unresolved + offsets, mode="clip") == symbols.take(
            predecessor[unresolved] + offsets, mode="clip"
        )
        all_equal = is_equal.all(axis=0)
        lcp[unresolved] += np.where(all_equal, stride, is_equal.argmin(axis=0))
        unresolved = unresolved[all_equal]
        stride = 2 * stride
    return (np.maximum.accumulate(positions + lcp) - positions)[order]


def _metrics_column(limits: RepetitionThresholds) -> Column:
    return map_in_chunks(
        partial(_compute_metrics, limits=limits), _METRICS_SCHEMA, doc_text()
    )


def _fails_base_rules(metrics: Column, limits: RepetitionThresholds) -> Column:
    too_repetitive = (
        100 * metrics["n_repeat_words"] > limits.max_repeat_percent * metrics["n_words"]
    )
    return (metrics["n_words"] < limits.min_words) | too_repetitive


def _passes_all_rules(metrics: Column, limits: RepetitionThresholds) -> Column:
    max_repeat_length = greatest(
        lit(limits.max_repeat_words), limits.max_repeat_fraction * metrics["n_words"]
    )
    return (
        ~_fails_base_rules(metrics, limits)
        & (
            metrics["n_covered_words"]
            <= limits.max_covered_fraction * metrics["n_words"]
        )
        & (metrics["longest_repeat"] <= max_repeat_length)
    )


def _compute_metrics(texts: pa.Array, limits: RepetitionThresholds) -> pa.StructArray:
    words = Words.of(texts)
    text_ids = offsets_to_segment_ids(words.text_offsets)
    byte_offsets = words.offsets[words.text_offsets]
    repeat_lengths = _repeat_lengths(words, text_ids)
    in_passage = _repeat_coverage_mask(repeat_lengths, limits.passage_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_ids, repeat_lengths)
    return to_struct_array(
        n_words=words.counts,
        word_chars=segment_sums(is_char_start(words.data), byte_offsets) - words.counts,
        n_symbols=segment_sums(
            np.isin(np.arange(256), list(SYMBOLS))[words.data], byte_offsets
        ),
        n_dup_lines=_count_repeated_lines(texts),
        n_repeat_words=segment_sums(
            _repeat_coverage_mask(repeat_lengths, limits.phrase_words),
            words.text_offsets,
        ),
        n_covered_words=segment_sums(in_passage, words.text_offsets),
        longest_repeat=longest_repeat,
        repeat_spans=_mask_to_spans(in_passage, text_ids, words.text_offsets),
    )


def _repeat_lengths(words: Words, text_ids: np.ndarray) -> np.ndarray:
    """Return the length of the longest n-gram starting at each word that also occurs elsewhere in the same text.

    This is the depth of the innermost LCP interval containing the suffix, i.e. the larger of its two adjacent
    LCP values. All texts share one suffix array; each has a disjoint symbol range and a unique end sentinel.
    """
    vocabulary, word_ids = words.distinct()
    alphabet_size = len(vocabulary) + 1
    text_ends = words.text_offsets[1:]
    symbols = np.insert(
        text_ids * alphabet_size + word_ids + 1,
        text_ends,
        np.arange(len(text_ends)) * alphabet_size,
    )
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    depth = np.empty_like(order)
    depth[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    return depth[np.arange(len(words)) + text_ids]


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by any maximal repeat of at least ``min_length`` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_length)
        )
        > positions
    )


def _mask_to_spans(
    mask: np.ndarray, text_ids: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    bounds = np.append(np.flatnonzero(is_run_start(text_ids, mask)), len(mask))
    is_span = mask[bounds[:-1]]
    starts = bounds[:-1][is_span]
    ends = bounds[1:][is_span]
    text_starts = text_offsets[text_ids[starts]]
    return to_list_array(
        to_struct_array(start=starts - text_starts, end=ends - text_starts),
        np.searchsorted(starts, text_offsets),
    )


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_ids = offsets_to_segment_ids(lines_by_text.offsets.to_numpy())
    keys = np.sort(
        (text_ids * len(lines) + lines.dictionary_encode().indices.to_numpy())[has_word]
    )
    return np.bincount(keys[~is_run_start(keys)] // len(lines), minlength=len(texts))
