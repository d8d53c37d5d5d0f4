"""Words and word hashes of whole Arrow batches, without a Python object per document or word.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r. Its hash is a polynomial over
random byte values, so the hashes of all words come from one running sum over the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
MODULUS = 1 << 64


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row and the offsets of each text in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` text bytes; a longer text comes alone, whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(utf8(batch.column(batch.schema.get_field_index(text)))[1])
        group = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


@lru_cache(12)
def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base % MODULUS, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def powers(size: int, base: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; tables grow in doublings so that few are built."""
    return _powers(1 << max(16, int(size).bit_length()), base)[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes marked ``inside``, and the number of the text it lies in."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def running(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers(len(data), BASE), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    inverse = powers(len(sums), pow(BASE, -1, MODULUS))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def words(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start, end and text number of every word; ``lower`` folds A-Z first."""
    data, offsets = utf8(column)
    if lower:
        data = LOWER[data]
    starts, ends, owner = spans(data, offsets, ~WHITE[data])
    return span_hashes(running(data), starts, ends), starts, ends, owner


def window_hashes(hashes: np.ndarray, width: int, base: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring word hashes, whichever texts they lie in."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(len(hashes), base), out=sums[1:])
    inverse = powers(n, pow(base, -1, MODULUS))
    return mix((sums[width:] - sums[:n]) * inverse)
