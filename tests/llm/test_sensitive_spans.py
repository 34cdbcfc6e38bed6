"""Tests for PII and secret detection. All addresses, numbers and keys are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm import pii, pii_rules, randomness, secret_scan
from patronlens.llm.queries import documents
from patronlens.llm.spans import Span, redact_spans, find_rule_spans
from patronlens.llm.tagger import Tagger, viterbi
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force

FRAGMENTS = [
    *'@.-+ (_=:"a0é',
    "25",
    "256",
    "1.2.3",
    "4111",
    "4" + "1" * 15,
    "Token",
    "AKIA",
    "ABCDEF",
    "a1" * 8,
]
ALPHABETS = {encoding.name: encoding.alphabet for encoding in randomness.ENCODINGS}


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_rule_spans_match_reference_patterns(text):
    for rules, reference_fn in (
        (pii_rules.RULES, brute_force.personal_data),
        (secret_scan.RULES, brute_force.secrets),
    ):
        assert [
            span[:3] for span in find_rule_spans(pa.array([text]), rules)[0]
        ] == reference_fn(text)


def test_rules_scan_long_character_runs_in_linear_time():
    spans = find_rule_spans(
        pa.array([f"{'a' * 500_000} {'9' * 500_000}.1.1.1 x {'9' * 500_000} a@b.c"]),
        pii_rules.RULES,
    )
    assert [span.kind for span in spans[0]] == ["email"]


def test_tagger_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger(
        *(
            weights + rng.normal(0, 0.1, weights.shape)
            for weights in Tagger.untrained(2, rng)
        )
    )
    codes = rng.integers(128, size=(7, 3))
    tags = rng.integers(5, size=(7, 3))
    for name, gradient in tagger.loss_and_gradient(codes, tags)[1]._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        plus, minus = (
            tagger._replace(**{name: getattr(tagger, name) + delta})
            for delta in (step, -step)
        )
        finite_difference = (
            plus.loss_and_gradient(codes, tags)[0]
            - minus.loss_and_gradient(codes, tags)[0]
        ) / 2
        assert finite_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(product(range(3), repeat=5)))
    padded = np.pad(paths, [(0, 0), (1, 1)])
    scores = (
        emissions[np.arange(5), paths].sum(axis=1)
        + transitions[padded[:, :-1], padded[:, 1:]].sum(axis=1)[:, None]
    )
    assert (viterbi(emissions, transitions).T == paths[scores.argmax(axis=0)]).all()


def test_detects_no_pii_in_documents_without_numbers_or_emails(
    spark, sample_dir, tagger
):
    clean_df = documents(spark, sample_dir).filter("text NOT RLIKE '[0-9]{2}|@'")
    assert pii.detect_pii(clean_df, tagger).filter("size(spans) > 0").isEmpty()


def test_redaction_merges_overlapping_spans():
    assert (
        redact_spans(
            "0123456789", [Span("card", 2, 6), Span("phone", 1, 4), Span("ip", 6, 7)]
        )
        == "0[PHONE][IP]789"
    )


@pytest.mark.parametrize(
    ("encoding", "length"), list(product(randomness.ENCODINGS, (20, 64, 500)))
)
def test_randomness_checks_accept_random_and_reject_sequential_strings(
    encoding, length
):
    size = len(encoding.alphabet)
    deviations = randomness.deviations(
        np.random.default_rng(2).integers(size, size=(5000, length)), encoding
    )
    assert (
        deviations.mean() == pytest.approx(4, abs=0.4)
        and (deviations > randomness.MAX_DEVIATION).mean() < 0.005
    )
    assert (
        randomness.deviations(np.arange(2 * length)[None] % size, encoding)
        > randomness.MAX_DEVIATION
    )


def test_infer_encoding_selects_smallest_matching_alphabet():
    expected = {
        "0A1F": "hex",
        "mzxw6": "base32",
        "Z901": "base36",
        "aB": "base62",
        "a+B": "base64",
        "a_B": "base64url",
    }
    assert {
        token: randomness.infer_encoding(token).name for token in expected
    } == expected
    assert not any(
        map(randomness.infer_encoding, ["Word", "WORD", "12345", "snake_case_2"])
    )


def test_fdr_cutoffs_follow_step_up_procedure_per_stratum(table):
    # The p-values for "long" are 0.02, 0.03 and 0.5; the first exceeds its critical value, but the second does not.
    counts = [
        ("long", 0, 1, 1),
        ("long", 1, 6, 0),
        ("long", 1, 1, 1),
        ("long", 2, 2, 47),
        ("long", 9, 0, 50),
    ]
    counts += [("short", 0, 1, 1), ("short", 9, 9, 98)]
    counts = table(
        "stratum string, grade int, n_candidates bigint, n_decoys bigint", counts
    )
    assert collect_sorted_rows(secret_scan.compute_fdr_cutoffs(counts, 0.05)) == [
        ("long", 1)
    ]


def test_secret_spans_of_different_kinds_are_sorted_by_start_offset():
    # Both keys are synthetic.
    spans = find_rule_spans(
        pa.array(["a1" * 16 + "AKIA" + "1" * 16]), secret_scan.RULES
    )[0]
    assert [span[:3] for span in spans] == [("hex", 0, 32), ("access", 32, 52)]
