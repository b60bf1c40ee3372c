"""Hash the words of whole Arrow batches of texts at once.

Words are runs of characters other than space and the controls 0x09 to 0x0D; A-Z count
as a-z. A word's hash is a polynomial in its UTF-8 bytes modulo 2^64, taken from running
sums over the batch, so the cost is a few vector operations for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C55)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The hash base to the powers 0 to n."""
    global _powers
    if len(_powers) <= n:
        grown = np.full(max(n + 1, SLICE_BYTES + 1), _BASE, dtype=np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


@dataclass
class Words:
    """The words of consecutive texts: a hash each, and where each text's words begin."""

    first_row: int
    data: np.ndarray  # lower-cased UTF-8 bytes of the texts
    text_starts: np.ndarray  # byte offset of each text, and the end of the last
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # index of each text's first word, and the number of words

    def __len__(self) -> int:
        return len(self.bounds) - 1


def scan_words(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Words of every text, in slices of about ``slice_bytes`` or one longer text; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    raw = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield _words(raw[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], row)
        row = stop


def _words(raw: np.ndarray, text_starts: np.ndarray, first_row: int) -> Words:
    data = _LOWER[raw]
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = ~_SPACE[data]
    cut = np.zeros(n + 1, dtype=bool)  # a text's first byte: no word crosses it
    cut[text_starts] = True
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = inside[:n]
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    scale = powers(max(n, SLICE_BYTES))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(data.astype(np.uint64) * scale[:n], out=sums[1:])
    top = max(n, SLICE_BYTES)
    # Multiplying by the complementary power gives every word the same scale for a given slice
    # length; texts beyond the usual slice are brought back to that scale by the inverse.
    hashes = (sums[ends] - sums[starts]) * scale[top - starts]
    if top > SLICE_BYTES:
        hashes *= np.uint64(pow(int(_BASE), -(top - SLICE_BYTES), 1 << 64))
    bounds = np.searchsorted(starts, text_starts)
    bounds[-1] = len(starts)
    return Words(first_row, data, text_starts, starts, ends, mix(hashes ^ (ends - starts).astype(np.uint64)), bounds)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size``-word shingles of one text; the whole sequence if it is shorter."""
    size = min(size, len(hashes))
    if not size:
        return hashes[:0]
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for i in range(1, size):
        out = mix(out) + hashes[i : i + n]
    return mix(out + np.uint64(size))
