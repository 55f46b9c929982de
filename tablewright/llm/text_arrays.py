"""Texts of an Arrow batch as one byte array, and their words as arrays.

The functions work on whole batches with numpy: the UTF-8 bytes of all texts
stand in one array, words are found by byte class, and each word gets a
64-bit hash from prefix sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240229)
_BASE = np.uint64(0x9E3779B97F4A7C17 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# One random value per byte; upper-case A-Z share the value of their lower-case letter.
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(which: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base ("up") or of its inverse ("down") modulo 2**64."""
    if len(_powers[which]) < n:
        steps = np.full(max(n, 1 << 20), _BASE if which == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold at most ``max_bytes``; a longer text stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after another, and where each begins (one entry more than texts). NULL is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def prefix_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of bytes follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table("up", len(data)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch [start, end), the same wherever the stretch stands."""
    raw = (sums[ends] - sums[starts]) * _power_table("down", len(sums))[starts]
    return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes of which ``inside`` (256 booleans) holds: starts, ends and text numbers."""
    member = inside[data]
    before = np.empty_like(member)
    before[1:] = member[:-1]
    after = np.empty_like(member)
    after[:-1] = member[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    if len(data):
        after[-1] = False
        after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(member & ~before)
    ends = np.flatnonzero(member & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """256 booleans, true for the bytes in the given inclusive ranges."""
    inside = np.zeros(256, bool)
    for low, high in ranges:
        inside[low:high + 1] = True
    return inside
