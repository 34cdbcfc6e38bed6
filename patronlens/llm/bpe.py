"""Byte-pair encoding (BPE) and decoding. Encoding takes a single traversal of a trie of the distinct words.

The encoding of a prefix is the encoding of a shorter prefix plus one final token: the only token that ends the
prefix and would not be merged with the preceding token. Each trie node therefore only needs its final token,
which is derived from those of its ancestors. Words with a common prefix share that computation.
"""

import json
import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, make_valid_utf8, rtrim
from tokenizers import Tokenizer

from patronlens.llm.arrays import (
    Words,
    strings_to_bytes,
    gather_and_concat,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    chunk_slices,
    to_struct_array,
)
from patronlens.llm.frames import (
    CHUNK_SIZE,
    doc_text,
    map_in_chunks,
    with_struct_fields,
)
from patronlens.llm.tokenizing import WORD_BPE, resolve_tokenizer_path

# Vocabulary files store printable bytes as their Latin-1 characters, and other bytes as code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TO_BYTE = {
    256 + i: byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# Words are strings of symbols, one character per byte. This offset is added to the last one to mark the end.
_WORD_END = 256
# Latin letters up to this code point are already NFC-composed and classified the same in all Unicode versions.
_LAST_LATIN = chr(0x17F)

# The normalization and pre-tokenization steps that a supported tokenizer file must declare.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [("Split", "Removed", True), ("ByteLevel", None, None)]
_EMPTY_VOCABULARY = {"vocab": {}, "merges": []}

_CHUNK_BYTES = 8 * 2**20
_RUN_BYTES = 2**16
_STEP_CACHE_SIZE = 2**17


def encode_texts(docs: DataFrame, tokenizer: str = WORD_BPE) -> DataFrame:
    """Add token ``ids`` that match the ``tokenizers`` library with no special tokens added. Requires no shuffle.

    ``tokenizer`` must be a lowercasing byte-level BPE with an end-of-word suffix. Special tokens that appear in
    the text map to their own ids. Null, empty or blank text yields no ids. Encoding depends only on the text, so
    duplicate rows get identical ids. When a merge matches twice, as in "aaa", the leftmost match is applied.
    """
    encoder = TrieEncoder(resolve_tokenizer_path(tokenizer).read_text(encoding="utf-8"))
    return docs.withColumn(
        "ids",
        map_in_chunks(encoder.encode, "array<int>", doc_text(), slab_size=_CHUNK_BYTES),
    )


def decode_ids(
    encoded: DataFrame, tokenizer: str = WORD_BPE, readable: bool = False
) -> DataFrame:
    """Add ``decoded``: the tokens for ``ids``, including special tokens, joined by spaces as in ``tokenizers``.

    If ``readable`` is set, tokens are reassembled into the original lowercased words instead. Null and
    unknown ids are skipped, and a null list is treated as empty.
    """
    decode = _build_decoder(
        resolve_tokenizer_path(tokenizer).read_text(encoding="utf-8"), readable
    )
    text = map_in_chunks(
        decode, "binary", coalesce(col("ids").cast("array<int>"), F.array())
    ).cast("string")
    return encoded.withColumn(
        "decoded", rtrim(make_valid_utf8(text)) if readable else text
    )


def encode_and_decode(docs: DataFrame, tokenizer: str = WORD_BPE) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_ids`` in one Python worker to avoid sending the ids to a second worker."""
    tokenizer_json = resolve_tokenizer_path(tokenizer).read_text(encoding="utf-8")
    encoder = TrieEncoder(tokenizer_json)
    decode = _build_decoder(tokenizer_json, readable=False)

    def round_trip(texts: pa.Array) -> Iterator[pa.StructArray]:
        return (
            to_struct_array(ids=ids, decoded=decode(ids).cast(pa.string()))
            for ids in encoder.encode(texts)
        )

    result_type = "struct<ids: array<int>, decoded: string>"
    return with_struct_fields(
        docs, map_in_chunks(round_trip, result_type, doc_text(), slab_size=_CHUNK_BYTES)
    )


class WordTrie:
    """A trie stored as the ``symbols`` and ``depths`` of its nodes in depth-first order. Each word ends in a leaf.

    Distinct words are inserted in byte order, so each word reuses the nodes of its common prefix with the
    previous word and adds a single branch.
    """

    def __init__(self, sorted_words: pa.Array):
        data, offsets = strings_to_bytes(sorted_words)
        symbols = data.astype("<u2")
        lengths = np.diff(offsets).astype(np.int32)
        symbols[offsets[1:] - 1] += _WORD_END
        positions = np.arange(len(data), dtype=np.int32)
        word_starts = np.repeat(positions[offsets[:-1]], lengths)
        prev_word_positions = positions - np.repeat(np.roll(lengths, 1), lengths)
        is_mismatch = (symbols != symbols.take(prev_word_positions, mode="clip")) | (
            word_starts == 0
        )
        is_new_node = np.maximum.accumulate(positions * is_mismatch) >= word_starts
        self.symbols = symbols[is_new_node].tobytes().decode("utf-16-le")
        self.depths = (positions - word_starts + 1)[is_new_node]


class MergeRules:
    """BPE merge rules, exposed as the two cached lookups used in trie traversal: ``stay_apart`` and ``step``."""

    def __init__(self, model: dict):
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"]

        def to_symbols(token: str) -> str:
            symbols = token.removesuffix(suffix).translate(_TO_BYTE)
            return (
                symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END)
                if token.endswith(suffix)
                else symbols
            )

        self._tokens = {
            symbols: token_id
            for token, token_id in ids.items()
            if len(symbols := to_symbols(token)) == 1
        }
        self._ranks, self._origins = {}, {
            token_id: (-1, None, None) for token_id in self._tokens.values()
        }
        defined_ids = set(self._origins)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            if not defined_ids.issuperset(pair):
                raise ValueError(
                    f"The merge of {left} and {right} comes before those that make its parts"
                )
            defined_ids.add(ids[left + right])
            # A token is unreachable if an earlier merge would combine its parts differently.
            if all(part in self._origins for part in pair) and self._stay_apart(*pair):
                self._origins[ids[left + right]] = rank, *pair
                self._tokens[to_symbols(left + right)] = ids[left + right]
            self._ranks[pair] = rank
        self._prefixes = {
            token[:end] for token in self._tokens for end in range(len(token))
        }
        self.stay_apart = lru_cache(_STEP_CACHE_SIZE)(self._stay_apart)
        self.step = lru_cache(_STEP_CACHE_SIZE)(self._step)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenation of two tokens encodes to the same two tokens.

        Undoes their merges in reverse order, checking that no merge across the boundary would have applied first.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_inner), (right_rank, right_inner, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False

    def _step(self, suffix: str, symbol: str) -> tuple[str, list[tuple[int, int]]]:
        """Consume a symbol and return the longest suffix that can still extend to a token, and tokens ending here."""
        suffixes = [suffix[start:] + symbol for start in range(len(suffix) + 1)]
        matches = [
            (self._tokens[text], len(text)) for text in suffixes if text in self._tokens
        ]
        return next((text for text in suffixes if text in self._prefixes), ""), matches


def encode_trie_words(trie: WordTrie, merges: MergeRules) -> Iterator[list[int]]:
    """Yield the token ids of each word in trie order. Each node's final token is computed once, from its ancestors."""
    height = trie.depths.max(initial=0) + 1
    suffixes = [""] * height
    last_tokens = [0] * height
    token_starts = [0] * height
    step = merges.step
    is_valid_pair = merges.stay_apart
    first_leaf_symbol = chr(_WORD_END)
    for symbol, depth in zip(trie.symbols, memoryview(trie.depths)):
        suffixes[depth], matches = step(suffixes[depth - 1], symbol)
        for token, length in matches:
            if (
                length == depth
                or length == 1
                or is_valid_pair(last_tokens[depth - length], token)
            ):
                break
        last_tokens[depth], token_starts[depth] = token, depth - length
        if symbol >= first_leaf_symbol:
            ids = []
            while depth:
                ids.append(last_tokens[depth])
                depth = token_starts[depth]
            yield ids[::-1]


class TrieEncoder:
    """Encodes batches of texts. It is serialized with the tokenizer JSON, from which each task builds its tables."""

    def __init__(self, tokenizer_json: str):
        config = _validate_settings(json.loads(tokenizer_json))
        self._definition = tokenizer_json
        self._splitter = Tokenizer.from_str(
            json.dumps(config | {"model": config["model"] | _EMPTY_VOCABULARY})
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(self._special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = re.compile(f"({special_pattern})")
        self._unusual = re.compile(f"[^\0-{_LAST_LATIN}]|{special_pattern}")
        self._word_or_space = regex.compile(
            " |" + config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of the texts in batches. Each distinct whitespace-delimited chunk is encoded once."""
        chunks = Words.of(texts)
        (distinct_chunks, indices), text_offsets = (
            chunks.distinct(),
            chunks.text_offsets,
        )
        # Release this memory now, or Arrow would retain it while the trie traversal allocates more in Python.
        del chunks
        pa.default_memory_pool().release_unused()
        encoded_chunks = self._encode_chunks(distinct_chunks)
        for rows in chunk_slices(texts, CHUNK_SIZE):
            offsets = text_offsets[rows.start : rows.stop + 1]
            yield gather_and_concat(
                encoded_chunks, indices[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        batches = (
            strings_to_bytes(chunks[rows])[0].tobytes().decode()
            for rows in chunk_slices(chunks, _RUN_BYTES)
        )
        pre_tokens = pa.chunked_array(
            [pa.array(self._split(batch), pa.string()) for batch in batches],
            pa.string(),
        )
        chunk_offsets = np.append(
            0, np.flatnonzero(pc.equal(pre_tokens, " ").to_numpy()) + 1
        )
        words = pre_tokens.dictionary_encode().combine_chunks()
        return gather_and_concat(
            self._encode_words(words.dictionary), words.indices, chunk_offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        fixed_encodings = {" ": []} | {
            f" {token}": [token_id] for token, token_id in self._special_ids.items()
        }
        regular_words = words.filter(pc.invert(pc.starts_with(words, " "))).sort()
        ids, offsets = array("i"), array("i", [0])
        for word_token_ids in chain(
            encode_trie_words(WordTrie(regular_words), self._merges),
            fixed_encodings.values(),
        ):
            ids.extend(word_token_ids)
            offsets.append(len(ids))
        encoded = to_list_array(np.asarray(ids), np.asarray(offsets))
        return encoded.take(
            pc.index_in(
                words,
                pa.concat_arrays([regular_words, pa.array(list(fixed_encodings))]),
            )
        )

    def _split(self, chunks: str) -> list[str]:
        """Pre-tokenize chunks into words, emitting a space after each chunk. A leading space marks a special token."""
        words, cursor = [], 0
        while fallback_match := self._unusual.search(chunks, cursor):
            start = chunks.rfind(" ", 0, fallback_match.start()) + 1
            end = chunks.index(" ", fallback_match.start())
            words += self._word_or_space.findall(chunks[cursor:start].lower())
            for i, part in enumerate(self._special.split(chunks[start:end])):
                words += [f" {part}"] if i % 2 else self._split_by_library(part)
            cursor = end
        return words + self._word_or_space.findall(chunks[cursor:].lower())

    def _split_by_library(self, text: str) -> list[str]:
        """Pre-tokenize with ``tokenizers``. Several times slower, but non-Latin text needs its Unicode tables."""
        words = self._splitter.pre_tokenizer.pre_tokenize_str(
            self._splitter.normalizer.normalize_str(text)
        )
        return [
            word.translate(_TO_BYTE).encode("latin-1").decode() for word, _ in words
        ]

    @cached_property
    def _merges(self) -> MergeRules:
        return MergeRules(json.loads(self._definition)["model"])


def _validate_settings(config: dict) -> dict:
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "add_prefix_space",
        "use_regex",
    )
    unsupported_token_options = ("normalized", "lstrip", "rstrip", "single_word")
    if not (
        model.get("end_of_word_suffix")
        and config["decoder"] is None
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [
            (step["type"], step.get("behavior"), step.get("invert"))
            for step in pre_tokenizers
        ]
        == _PRE_TOKENIZERS
        and not any(
            (model | pre_tokenizers[1]).get(option) for option in unsupported_options
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
        and all(
            "!" <= character <= "~"
            for token in config["added_tokens"]
            for character in token["content"]
        )
    ):
        raise ValueError(
            "The tokenizer is no lower-casing byte-level BPE with word ends"
        )
    return config


def _build_decoder(
    tokenizer_json: str, readable: bool
) -> Callable[[pa.ListArray], pa.BinaryArray]:
    config = _validate_settings(json.loads(tokenizer_json))
    suffix = config["model"]["end_of_word_suffix"]
    id_to_bytes = {
        token_id: (
            token.replace(suffix, " ").translate(_TO_BYTE).encode("latin-1")
            if readable
            else token.encode()
        )
        for token, token_id in config["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: (token["content"] + " " * readable).encode()
        for token in config["added_tokens"]
    }
    lookup_table = pa.array(
        [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )
    return partial(_decode, lookup_table, b"" if readable else b" ")


def _decode(
    spellings: pa.BinaryArray, separator: bytes, ids: pa.ListArray
) -> pa.BinaryArray:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    in_vocab = (flat_ids >= 0) & np.append(spellings.is_valid(), False).take(
        flat_ids, mode="clip"
    )
    offsets = lengths_to_offsets(
        segment_sums(in_vocab, lengths_to_offsets(pc.list_value_length(ids).to_numpy()))
    )
    return pc.binary_join(
        to_list_array(spellings.take(flat_ids[in_vocab]), offsets), separator
    )
