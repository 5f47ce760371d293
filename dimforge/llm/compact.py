"""Compressed arrays of 32-bit values and of bytes, for rows that are written or shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CODEC = pa.Codec("zstd")


def squeeze(values: np.ndarray) -> bytes:
    """Compress 32-bit values byte by byte: first all lowest bytes, then all next ones."""
    return len(values).to_bytes(8, "little") + _CODEC.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 4).T).tobytes(), asbytes=True)


def spread(data: bytes, kind: str = "<u4") -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(_CODEC.decompress(data[8:], 4 * n), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def squeeze_bytes(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + _CODEC.compress(values.tobytes(), asbytes=True)


def spread_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(_CODEC.decompress(data[8:], int.from_bytes(data[:8], "little")), np.uint8)
