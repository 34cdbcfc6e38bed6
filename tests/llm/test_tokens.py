"""Tests for tokenization, token counting and sequence packing."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronlens.llm.bpe import TrieEncoder, WordTrie
from patronlens.llm.packing import SequenceShape, balance_pieces
from patronlens.llm.token_counts import TokenLedger
from patronlens.llm.tokenizing import (
    BYTE_BPE,
    WORD_BPE,
    TextEncoder,
    resolve_tokenizer_path,
)
from patronlens.sources.commits import VersionedTable
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import load_reference_tokenizer

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x85",
    " ",
    "　",
    "'s",
    "'LL",
    "the",
    "1",
    "<|endoftext|>",
    "́",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
        "".join
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def trie_encoder():
    return TrieEncoder(resolve_tokenizer_path(WORD_BPE).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def encoders():
    return {
        name: (TextEncoder.from_file(name), load_reference_tokenizer(name))
        for name in (BYTE_BPE, WORD_BPE)
    }


def test_trie_shares_nodes_for_common_prefixes():
    assert WordTrie(pa.array(["tea", "team", "tear", "to"])).depths.tolist() == [
        1,
        2,
        3,
        3,
        4,
        4,
        2,
    ]


@given(st.lists(st.integers(1, 70), max_size=30))
def test_packing_assigns_each_piece_to_lowest_cost_sequence_with_capacity(doc_tokens):
    shape = SequenceShape(capacity=20, model_width=2)
    expected = []
    pending = [
        (-min(20, n - start), doc, start)
        for doc, n in enumerate(doc_tokens)
        for start in range(0, n, 20)
    ]
    sequences = range(-(-sum(doc_tokens) // 20))
    used = [0 for _ in sequences]
    cost = [0.0 for _ in sequences]
    while pending := sorted(pending):
        negative_length, doc, start = pending.pop(0)
        candidates = [
            (cost[s], s) for s in sequences if used[s] - negative_length <= 20
        ]
        target = min(candidates or [(used[s], cost[s], s) for s in sequences])[-1]
        length = min(-negative_length, 20 - used[target])
        expected.append([doc, start, length, target, used[target]])
        used[target], cost[target] = used[target] + length, cost[target] + shape.cost(
            length
        )
        pending += (
            [(negative_length + length, doc, start + length)]
            if length < -negative_length
            else []
        )
    assert sorted(balance_pieces(np.array(doc_tokens, int), shape).tolist()) == sorted(
        expected
    )


def test_ledger_totals_reflect_upserts_and_deletes_exactly_once(
    spark, table, tmp_path, monkeypatch
):
    def make_docs(*rows):
        return table(
            "doc_id int, source string, lang string, text string", rows
        ).coalesce(1)

    def collect_totals(after=None):
        return [
            (*row[:2], row[2].partition("_")[0], *row[3:])
            for row in collect_sorted_rows(ledger.totals(after))
        ]

    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit(
        1,
        make_docs(
            (1, "web", "en", "a b c"), (2, "web", "en", "a"), (3, "book", "de", "a b")
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTable, "replace")
        ledger.commit(
            3,
            make_docs((1, "web", "fr", "a b c d")),
            table("doc_id int", [(3,), (99,)]),
        )
    assert collect_totals() == [
        ("book", "de", "byte", 1, 2),
        ("web", "en", "byte", 2, 4),
    ]
    for batch_id in (2, 4):
        with pytest.raises(ValueError, match="cannot follow batch 3"):
            ledger.commit(batch_id)

    assert [
        ledger.commit(3, make_docs((1, "web", "fr", "a b c d"))) for _ in range(2)
    ] == [True, False]
    assert ledger.commit(4, make_docs((2, "web", "en", "a  b")), tokenizer=WORD_BPE)
    assert collect_totals(after=3) == [
        ("web", "en", "byte", 1, 1),
        ("web", "fr", "byte", 1, 4),
    ]
    assert collect_totals() == [
        ("web", "en", "word", 1, 2),
        ("web", "fr", "byte", 1, 4),
    ]
