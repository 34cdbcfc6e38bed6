"""Vectorized helpers that represent the texts and words of an Arrow batch as flat arrays to avoid Python loops."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20


def chunk_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    """Slice strings or lists into balanced chunks of up to about ``max_size`` bytes or items, keeping values whole."""
    is_list = pa.types.is_list(values.type)
    offsets = lengths_to_offsets(
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    n_chunks = offsets[-1] // max_size + 1
    chunk_ids = offsets[:-1] * n_chunks // (offsets[-1] + 1)
    bounds = [*np.flatnonzero(is_run_start(chunk_ids)).tolist(), len(values)]
    return map(slice, bounds, bounds[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and every position where any key changes."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets. Inverse of ``strings_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data`` holds the bytes of each word followed by one space. ``offsets`` holds each word's byte offset
    in ``data``, and ``text_offsets`` holds the index of each text's first word.
    """

    data: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on runs of ASCII whitespace."""
        raw, raw_offsets = strings_to_bytes(
            pc.binary_join_element_wise(texts, *pa.array(["", " "], texts.type))
        )
        is_whitespace = is_space(raw)
        is_word_end = np.zeros_like(is_whitespace)
        is_word_end[1:] = is_whitespace[1:] & ~is_whitespace[:-1]
        keep_mask = is_word_end | ~is_whitespace
        data = raw[keep_mask]
        ends = np.flatnonzero(is_word_end[keep_mask])
        data[ends] = SPACE
        return cls(
            data,
            np.append(0, ends + 1),
            np.searchsorted(np.flatnonzero(is_word_end), raw_offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.text_offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words (with trailing spaces) and each word's index."""
        encoded = bytes_to_strings(self.data, self.offsets).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, in an array of shape ``(2, n_words)``."""
        vocabulary, indices = self.distinct()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                vocabulary.cast(pa.large_binary()).to_numpy(False),
            )
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(indices, axis=1)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, separated by single spaces."""
        lengths = np.diff(self.offsets)
        texts = bytes_to_strings(
            self.data[np.repeat(keep_mask, lengths)],
            lengths_to_offsets(lengths * keep_mask)[self.text_offsets],
        )
        return pc.ascii_rtrim(texts, " ").cast(pa.string())


def gather_and_concat(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """For each segment of ``indices``, concatenate the lists at those indices."""
    gathered = lists.take(indices)
    return to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])
