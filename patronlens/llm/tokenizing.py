"""Load tokenizer files and encode text with the ``tokenizers`` library, encoding each distinct word once."""

import hashlib
import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from patronlens.llm.arrays import (
    SPACE,
    strings_to_bytes,
    gather_and_concat,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    chunk_slices,
    bytes_to_strings,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

_CHUNK_BYTES = 2**20
# The library uses on the order of a hundred bytes of memory per token, so keep each call's input small.
_CALL_BYTES = 2**16
_WORDS_PER_RUN = 256


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve a relative path against the ``TOKENIZER_DIR`` environment variable, if set. Absolute paths are unchanged."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


class EncodedChunk(NamedTuple):
    """Dictionary-encoded texts, where ``places`` indexes into ``word_ids``. Much smaller than materialized token ids."""

    word_ids: pa.ListArray
    places: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the token count of each text."""
        word_offsets = self.word_ids.offsets.to_numpy()
        return segment_sums(
            word_offsets[1:][self.places] - word_offsets[self.places], self.offsets
        )

    def ids(self) -> pa.ListArray:
        """Return the token ids of each text."""
        return gather_and_concat(*self)


@dataclass
class TextEncoder:
    """A tokenizer serialized to tasks as its JSON ``definition``. It does not add special tokens, pad or truncate.

    ``version`` combines the file name with a content hash. ``by_word`` indicates a plain byte-level BPE,
    whose tokens reproduce the text exactly and never merge a word with the following space.
    """

    definition: str
    version: str
    by_word: bool

    @classmethod
    def from_file(cls, name: str) -> "TextEncoder":
        """Load a ``tokenizers`` JSON file; see ``resolve_tokenizer_path``."""
        path = resolve_tokenizer_path(name)
        definition = path.read_text(encoding="utf-8")
        version = f"{path.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        return cls(definition, version, _is_plain_byte_level(json.loads(definition)))

    def encode(self, batches: Iterable[pa.Array]) -> list[EncodedChunk]:
        """Encode all texts into chunks, preserving order. Larger inputs benefit more from word deduplication."""
        chunk_bytes = _CHUNK_BYTES if self.by_word else _CALL_BYTES
        chunks = [
            texts[rows]
            for texts in batches
            for rows in chunk_slices(texts, chunk_bytes)
        ]
        if not self.by_word:
            return [
                EncodedChunk(
                    self._call(chunk), np.arange(len(chunk)), np.arange(len(chunk) + 1)
                )
                for chunk in chunks
            ]
        split_chunks = list(map(_split_words, chunks))
        words = pa.chunked_array(
            [words for words, _ in split_chunks], pa.string()
        ).dictionary_encode()
        text_offsets = [offsets for _, offsets in split_chunks]
        del split_chunks
        words = words.combine_chunks()
        word_ids = [
            self._encode_words(words.dictionary[rows])
            for rows in chunk_slices(words.dictionary, _CALL_BYTES)
        ]
        word_ids = pa.chunked_array(word_ids, pa.list_(pa.int32())).combine_chunks()
        chunk_indices = np.split(
            words.indices.to_numpy(),
            lengths_to_offsets([offsets[-1] for offsets in text_offsets])[1:],
        )
        return [
            EncodedChunk(word_ids, indices, offsets)
            for indices, offsets in zip(chunk_indices, text_offsets)
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode runs of words as one text to halve the runtime, then split the ids per word by token byte length."""
        data, offsets = strings_to_bytes(words)
        is_text_start = ~_safe_split_mask(data)[offsets[:-1]]
        is_text_start[::_WORDS_PER_RUN] = True
        ids = self._call(
            bytes_to_strings(data, np.append(offsets[:-1][is_text_start], len(data)))
        ).values.to_numpy()
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _call(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(ids, lengths_to_offsets(list(map(len, encodings))))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            "!" <= character <= "~"
            for token in config["added_tokens"]
            for character in token["content"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading whitespace, and the word offset at which each text starts."""
    data, text_offsets = strings_to_bytes(texts)
    is_boundary = np.append(_safe_split_mask(data), True)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return bytes_to_strings(data, offsets).cast(pa.string()), np.searchsorted(
        offsets, text_offsets
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of space bytes that follow a known non-whitespace character. No token crosses these boundaries.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    is_boundary = data == SPACE
    is_boundary[1:] &= data[:-1] > SPACE
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary
