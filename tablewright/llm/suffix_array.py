"""Suffix arrays by induced sorting, and common prefixes in text order, with numpy.

Suffixes are classified as smaller (S) or larger (L) than the next one. The
stretches between leftmost smaller suffixes (LMS) are sorted by one induction
and named; names that repeat are told apart recursively, by the names of pairs
of twice the length; a second induction from the sorted LMS suffixes places all
others. An induction visits one first character after another and places the
predecessors of a whole bucket at once, so its cost is linear in the text.
"""

from __future__ import annotations

import numpy as np

from tablewright.llm.text_arrays import BYTE_VALUES, prefix_sums, stretch_hashes


class _Buckets:
    """Suffixes by first character, appended in order of arrival."""

    def __init__(self, counts: np.ndarray):
        self.first = np.cumsum(counts) - counts
        self.fill = self.first.copy()
        self.places = np.empty(int(counts.sum()), np.int32)

    def add(self, suffixes: np.ndarray, characters: np.ndarray) -> None:
        order = np.argsort(characters, kind="stable")
        characters = characters[order]
        counts = np.bincount(characters, minlength=len(self.fill))
        shift = self.fill - (np.cumsum(counts) - counts)
        self.places[np.arange(len(order)) + shift[characters]] = suffixes[order]
        self.fill += counts


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given LMS suffixes in order (or only grouped by character)."""
    n = len(text)
    size = int(text.max()) + 1
    lms_starts = np.searchsorted(text[lms], np.arange(size + 1))
    larger = _Buckets(np.bincount(text[~smaller], minlength=size))
    less = _Buckets(np.bincount(text[smaller], minlength=size))

    def pass_on(sources: np.ndarray, kind: bool, into: _Buckets) -> None:
        before = sources[sources > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            into.add(before, text[before])

    for c in range(size):
        done = larger.first[c]
        while done < larger.fill[c]:
            part = larger.places[done:larger.fill[c]]
            done = int(larger.fill[c])
            pass_on(part, False, larger)
        pass_on(lms[lms_starts[c]:lms_starts[c + 1]], False, larger)
    less.add(np.array([n - 1], np.int32), text[n - 1:])
    for c in range(size - 1, -1, -1):    # S buckets fill from their largest suffix down
        done = less.first[c]
        while done < less.fill[c]:
            part = less.places[done:less.fill[c]]
            done = int(less.fill[c])
            pass_on(part, True, less)
        pass_on(larger.places[larger.first[c]:larger.fill[c]][::-1], True, less)
    order = np.empty(n, np.int32)
    at = 0
    for c in range(size):
        for part in (larger.places[larger.first[c]:larger.fill[c]], less.places[less.first[c]:less.fill[c]][::-1]):
            order[at:at + len(part)] = part
            at += len(part)
    return order


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of names, by the names of ever longer pairs."""
    rank, step = names, 1
    while True:
        follow = np.zeros(len(rank), np.int64)
        follow[:-step or None] = rank[step:] + 1
        keys = rank * (int(rank.max()) + 2) + follow
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[False], keys[order][1:] != keys[order][:-1]])
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.cumsum(new)
        step *= 2
        if rank[order[-1]] == len(rank) - 1 or step >= len(rank):
            return order


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one, which the first change of character decides."""
    differs = np.flatnonzero(text[:-1] != text[1:]).astype(np.int32)
    rises = text[differs] < text[differs + 1]
    return np.append(np.repeat(rises, np.diff(differs, prepend=np.int32(-1))), True)


def _stretch_names(text: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Names of the stretches from one LMS suffix to the next, both ends included, as ordered as the stretches."""
    at = np.full(len(text), -1, np.int32)
    at[lms] = np.arange(len(lms), dtype=np.int32)
    ordered = at[order]
    ordered = ordered[ordered >= 0]
    hashes = stretch_hashes(prefix_sums(text, BYTE_VALUES), lms, np.append(lms[1:] + 1, len(text)))[ordered]
    names = np.empty(len(lms), np.int64)
    names[ordered] = np.cumsum(np.concatenate([[False], hashes[1:] != hashes[:-1]]))
    return names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes in order. The text is an array of bytes whose last one is 0 and stands nowhere else."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    smaller = _smaller_than_next(text)
    lms = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    names = _stretch_names(text, lms, _induce(text, smaller, lms[np.argsort(text[lms], kind="stable")]))
    repeated = names.max() + 1 < len(lms)
    return _induce(text, smaller, lms[_sort_names(names) if repeated else np.argsort(names)])


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the suffix just before its own in order, and the length of their common prefix.

    Where the characters before both are equal the length is one less than at
    the place before, so only the other places are compared. The first suffix has -1 and 0.
    """
    n = len(text)
    previous = np.empty(n, np.int32)
    previous[order[1:]] = order[:-1]
    previous[order[0]] = -1
    places = np.arange(n, dtype=np.int32)
    before = previous - 1
    same = (places > 0) & (before >= 0) & (previous >= 0)
    same[same] = text[places[same] - 1] == text[before[same]]
    compared = np.flatnonzero(~same)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray((n,), "<u8", padded, strides=(1,))
    length = np.zeros(len(compared), np.int64)
    active = np.flatnonzero(previous[compared] >= 0)
    while len(active):
        a, b = compared[active] + length[active], previous[compared[active]] + length[active]
        apart = eight[a] ^ eight[b]
        low = (apart & (~apart + np.uint64(1))).astype(np.float64)
        length[active] += np.where(apart == 0, 8, np.log2(np.maximum(low, 1)).astype(np.int64) // 8)
        active = active[apart == 0]
    last = np.maximum.accumulate(np.where(same, np.int32(-1), places))
    known = np.zeros(n, np.int32)
    known[compared] = length
    return previous, np.maximum(known[last] - (places - last), 0)
