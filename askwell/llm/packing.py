"""Compact binary columns for arrays that travel between tasks."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_BYTES_PER_RANGE = 16_000_000  # what one group has to hold then takes about 200 MB


def ranges_for(docs: DataFrame, text_col: str = "text") -> int:
    """Into how many hash ranges to deal the words of all texts, so that a range does not grow with the corpus."""
    size = docs.agg(F.sum(F.octet_length(text_col).cast("bigint"))).first()[0] or 0
    return 1 + size // TEXT_BYTES_PER_RANGE


def pack(values: np.ndarray) -> bytes:
    """An integer array, byte plane by byte plane, compressed.

    In a sorted array the high planes hardly change, so they take no room.
    """
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(dtype).reshape(-1)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers scrambled so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ranges(keys: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Where sorted keys of so many bits pass from one of ``parts`` equal ranges to the next."""
    bounds = [(p << bits) // parts for p in range(1, parts)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(bounds, np.uint64)), [len(keys)]]).astype(np.int64)
