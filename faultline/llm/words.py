"""Word and shingle hashes of whole texts, computed on Arrow buffers.

A word is a run of bytes other than space and U+0009 to U+000D, with A-Z in
lower case. Hashes are 64 bits wide; equal words have equal hashes in every
task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text hashed at once; longer texts go through in pieces cut at white space.
SLICE_BYTES = 1 << 20
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers[:] = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


def _hash_bytes(data: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word; no word reaches over a row start."""
    n = len(data)
    inside = ~((data == 32) | ((data - np.uint8(9)) < 5))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = row_starts[(row_starts > 0) & (row_starts < n)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    lower = data + np.uint8(32) * ((data - np.uint8(65)) < 26)
    power, inverse = _power_tables(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start]), start


def _hash_long(data: np.ndarray) -> np.ndarray:
    """Word hashes of one long text, piece by piece."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data):  # up to the next white space, so that no word is cut
            step = data[end:end + SLICE_BYTES]
            gap = np.flatnonzero((step == 32) | ((step - np.uint8(9)) < 5))
            if len(gap):
                end += int(gap[0])
                break
            end += len(step)
        parts.append(_hash_bytes(data[at:end], np.zeros(1, dtype=np.int64))[0])
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text in order; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        part, local = data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        if stop == row + 1 and len(part) > SLICE_BYTES:
            yield _hash_long(part)
        else:
            hashes, starts = _hash_bytes(part, local)
            bounds = np.searchsorted(starts, local)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield hashes[a:b]
        row = stop


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct hashes of all runs of ``width`` words, in ascending order.
    A shorter text is one shingle; one without words has none."""
    if not len(words):
        return words
    span = min(width, len(words))
    count = len(words) - span + 1
    value = np.full(count, span, dtype=np.uint64)
    for k in range(span):
        value = value * np.uint64(0xD6E8FEB86659FD93) + words[k:k + count]
        value ^= value >> np.uint64(32)
    value = np.sort(mix(value))
    keep = np.ones(count, dtype=bool)
    np.not_equal(value[1:], value[:-1], out=keep[1:])
    return value[keep]
