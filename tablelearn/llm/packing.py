"""Binary encodings for arrays of non-negative integers, so that one row can hold many values."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<BI"


def compress_array(numbers: np.ndarray) -> bytes:
    """Downcast to the smallest dtype, compress with zstd, and prepend the item size and length."""
    downcast = numbers.astype(np.min_scalar_type(int(numbers.max())))
    payload = pa.compress(downcast, "zstd", asbytes=True)
    return struct.pack(_HEADER_FORMAT, downcast.itemsize, len(downcast)) + payload


def decompress_array(data: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_array`, keeping the downcast dtype."""
    (itemsize, length), payload = (
        struct.unpack_from(_HEADER_FORMAT, data),
        data[struct.calcsize(_HEADER_FORMAT) :],
    )
    return np.frombuffer(
        pa.decompress(payload, itemsize * length, "zstd"), f"u{itemsize}"
    )


def pack_arrays(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``numbers`` between consecutive offsets into one binary value."""
    byte_offsets = pa.array(offsets * numbers.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_arrays(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Unpack the output of :func:`pack_arrays` into one flat array."""
    packed = packed.cast(pa.large_binary())
    _, byte_offsets, data = packed.buffers()
    start, stop = np.frombuffer(byte_offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data[start:stop], dtype)


def pack_varints(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack like :func:`pack_arrays`, as varints: seven data bits and a continuation bit per byte."""
    lengths = np.ones(len(numbers), np.uint8)
    for shift in range(7, int(numbers.max()).bit_length(), 7):
        lengths += numbers >= 1 << shift
    byte_offsets = np.append(0, lengths.cumsum(dtype=np.int64))
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(numbers):
        has_more = numbers > 127
        data[positions] = numbers.astype(np.uint8) | has_more.view(np.uint8) * 128
        remaining = np.flatnonzero(has_more)
        positions = positions[remaining] + 1
        numbers = numbers[remaining] >> 7
    return pack_arrays(data, byte_offsets[offsets])


def unpack_varints(packed: pa.Array) -> np.ndarray:
    """Decode the output of :func:`pack_varints` into one flat array."""
    data = unpack_arrays(packed, np.dtype(np.uint8))
    positions = np.flatnonzero(data < 128)
    numbers = data[positions].astype(np.int64)
    pending_indices = np.arange(len(positions))
    while len(remaining := np.flatnonzero(data[positions - 1] > 127)):
        pending_indices = pending_indices[remaining]
        positions = positions[remaining] - 1
        numbers[pending_indices] = numbers[pending_indices] << 7 | data[positions] & 127
    return numbers
