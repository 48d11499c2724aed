"""Lossless compression for arrays that are shuffled or stored.

Values are split into byte planes: the first byte of every value, then the second, and so on. The
unused high-order bytes of small values form runs of zeros, which compress very well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CODEC = "zstd"
_SIZE_BYTES = 4


def pack(values: np.ndarray) -> bytes:
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    size_header = values.nbytes.to_bytes(_SIZE_BYTES)
    return size_header + pa.compress(byte_planes.tobytes(), _CODEC, asbytes=True)


def unpack(packed: bytes, dtype: np.dtype) -> np.ndarray:
    data = pa.decompress(
        packed[_SIZE_BYTES:], int.from_bytes(packed[:_SIZE_BYTES]), _CODEC
    )
    byte_planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(byte_planes, axis=1).ravel().view(dtype)


def pack_keys(keys: np.ndarray) -> bytes:
    """Pack ascending uint64 keys with XOR delta encoding, which zeroes shared leading bits."""
    deltas = keys.copy()
    deltas[1:] ^= keys[:-1]
    return pack(deltas)


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.bitwise_xor.accumulate(unpack(packed, np.uint64))
