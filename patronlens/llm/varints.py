"""Encode integer sequences as varints (LEB128, seven bits per byte) to reduce shuffle size for small values."""

import numpy as np
import pyarrow as pa

from patronlens.llm.arrays import strings_to_bytes, lengths_to_offsets, bytes_to_strings

_CONTINUATION_BIT = 0x80
_SIZE_LIMITS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of 64-bit ``values``, delimited by ``offsets``, as one binary value."""
    remaining = values.astype(np.uint64)
    byte_offsets = lengths_to_offsets(
        np.searchsorted(_SIZE_LIMITS, remaining, side="right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | _CONTINUATION_BIT
        has_more = remaining >= _CONTINUATION_BIT
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    data[byte_offsets[1:] - 1] ^= _CONTINUATION_BIT
    return bytes_to_strings(data, byte_offsets[offsets]).cast(pa.binary())


def unpack(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into the values and their segment offsets."""
    data, byte_offsets = strings_to_bytes(packed)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset_from_end)
        values[pending] = values[pending] << 7 | (
            data[ends[pending] - offset_from_end] ^ _CONTINUATION_BIT
        )
    return values, np.searchsorted(ends, byte_offsets)
