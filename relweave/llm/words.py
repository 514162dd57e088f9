"""Words and word windows of texts as 64-bit values, computed in numpy inside Spark tasks.

Words are the runs between space, tab, line feed, vertical tab, form feed and
carriage return (what ``bytes.split()`` yields). A word's value is a
polynomial over its bytes, a window's value a polynomial over its words; both
come from running sums, so a window costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_POWERS: dict[int, np.ndarray] = {}
BLOCK_BYTES = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64; kept and grown as needed."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return values ^ (values >> np.uint64(29))


def _running(values: np.ndarray, base: int) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=out[1:])
    return out


def _between(running: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    back = _powers(pow(base, -1, 2**64), len(running))
    return mix((running[ends] - running[starts]) * back[starts])


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Values and spans (starts, ends) of the words of ``data``, worked through in blocks that end between words."""
    codes = np.frombuffer(data, dtype=np.uint8)
    hashes, spans, at = [], [], 0
    while at < len(codes):
        end = min(at + BLOCK_BYTES, len(codes))
        while end < len(codes) and not _IS_SPACE[codes[end - 1]]:
            gaps = np.flatnonzero(_IS_SPACE[codes[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) else min(end + BLOCK_BYTES, len(codes))
        block = codes[at:end]
        inside = np.zeros(len(block) + 2, dtype=bool)
        np.logical_not(_IS_SPACE[block], out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[0::2], edges[1::2]
        hashes.append(_between(_running(_BYTE_VALUES[block], _BASES[0]), starts, ends, _BASES[0]))
        spans.append(np.stack([starts, ends]) + at)
        at = end
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.empty((2, 0), dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(spans, axis=1)


def hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """Values of all windows of ``length`` consecutive words (none if there are fewer words)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    starts = np.arange(n)
    return _between(_running(words, _BASES[1]), starts, starts + length, _BASES[1])


def text_groups(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash texts in groups of about a block: (first, last, word values, word spans, first word of each text and the end)."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= BLOCK_BYTES):
            size += len(texts[last]) + 1
            last += 1
        words, spans = hash_words(b" ".join(texts[first:last]))
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[first:last])])
        yield first, last, words, spans, np.searchsorted(spans[0], begins)
        first = last


def slices(batch: pa.RecordBatch, column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose values in a binary ``column`` have at most ``limit`` bytes (or one longer row)."""
    sizes = [len(v.as_buffer() or b"") if v.is_valid else 0 for v in batch.column(column)]
    first = size = 0
    for i, n in enumerate(sizes):
        if i > first and size + n > limit:
            yield batch.slice(first, i - first)
            first, size = i, 0
        size += n
    yield batch.slice(first)
