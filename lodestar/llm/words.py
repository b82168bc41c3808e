"""Vectorised word hashing of Arrow text columns, for work inside Python tasks.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09 to 0x0D.
A word's 64-bit hash depends on its bytes only, so equal words get equal hashes
in every task of every job.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once in a task; a longer text is handled alone.
SLICE_BYTES = 4 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII punctuation and control characters separate words too.
_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            cls.up = np.full(size, _BASE, dtype=np.uint64)
            cls.down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
            cls.up[0] = cls.down[0] = 1
            np.multiply.accumulate(cls.up, out=cls.up)
            np.multiply.accumulate(cls.down, out=cls.down)
        return cls.up[:size], cls.down[:size]


def segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash values[start:end] for every pair of bounds; equal content gives equal hashes."""
    up, down = _Powers.of(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts: hashes, byte bounds, and for each text its range of words."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and each text's offsets; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, lower: bool = False, punctuation: bool = False) -> Words:
    """Find and hash the words of every text.

    lower: hash A-Z like a-z. punctuation: ASCII punctuation separates words too.
    """
    data, offsets = text_bytes(texts)
    inside = ~(_SPACE | _PUNCTUATION if punctuation else _SPACE)[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    hashes = segment_hashes((_LOWER_VALUES if lower else _BYTE_VALUES)[data], starts, ends)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts come to about SLICE_BYTES."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end
