"""Suffix arrays by induced sorting, in numpy.

Suffixes are classified as smaller (S) or larger (L) than the next one. The
leftmost S suffixes of each run are sorted by their substrings, recursively by
pairs, and all others are induced from them in linear time. Induction works
bucket by bucket (all suffixes with one first byte) and moves each bucket's
entries in one step, in the order in which a scan would meet them.
"""

from __future__ import annotations

import numpy as np

from claimflow.llm.fingerprints import mix, span_hashes


def _smaller(codes: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next (the last is not)."""
    last = np.flatnonzero(np.append(codes[1:] != codes[:-1], True))
    rises = np.append(codes[last[:-1] + 1] > codes[last[:-1]], False)
    return np.repeat(rises, np.diff(last, prepend=-1))


def _induce(codes: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost S suffixes in order."""
    n, size = len(codes), int(codes.max()) + 1
    ends = np.cumsum(np.bincount(codes, minlength=size))
    heads = ends - np.bincount(codes, minlength=size)
    own = codes[seeds]
    first = np.searchsorted(own, np.arange(size + 1))
    out = np.empty(n, dtype=np.int64)

    def place(at: np.ndarray, free: np.ndarray, step: int) -> None:
        keys = codes[at]
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        begin = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.diff(np.append(begin, len(keys)))
        rank = np.arange(len(keys)) - np.repeat(begin, counts)
        out[free[keys] + step * rank - (step < 0)] = at
        free[keys[begin]] += step * counts

    def before(entries: np.ndarray, kind: bool) -> np.ndarray:
        at = entries[entries > 0] - 1
        return at[smaller[at] == kind]

    free = heads.copy()
    place(np.array([n - 1]), free, 1)
    for c in range(size):
        done = heads[c]
        while done < free[c]:
            upto = free[c]
            place(before(out[done:upto], False), free, 1)
            done = upto
        place(before(seeds[first[c]:first[c + 1]], False), free, 1)
    larger_ends = free
    free = ends.copy()
    for c in range(size - 1, -1, -1):
        done = ends[c]
        while done > free[c]:
            upto = free[c]
            place(before(out[upto:done][::-1], True), free, -1)
            done = upto
        place(before(out[heads[c]:larger_ends[c]][::-1], True), free, -1)
    return out


def _ranks(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a string of names: pairs of neighbours get
    names of their own until all differ."""
    step = 1
    while True:
        following = np.append(names[step:] + 1, np.zeros(min(step, len(names)), dtype=np.int64))
        keys = names * (len(names) + 2) + following
        order = np.argsort(keys, kind="stable")
        fresh = np.cumsum(np.diff(keys[order], prepend=-1) != 0) - 1
        names = np.empty_like(names)
        names[order] = fresh
        if fresh[-1] == len(names) - 1:
            return order
        step *= 2


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of an array of small integers, in order."""
    codes = codes.astype(np.int64)
    if len(codes) < 2:
        return np.arange(len(codes))
    smaller = _smaller(codes)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        rough = _induce(codes, smaller, leftmost[np.argsort(codes[leftmost], kind="stable")])
        flags = np.zeros(len(codes), dtype=bool)
        flags[leftmost] = True
        ordered = rough[flags[rough]]
        ends = np.minimum(np.append(leftmost[1:] + 1, len(codes)), len(codes))
        hashes = np.zeros(len(codes), dtype=np.uint64)
        hashes[leftmost] = span_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), leftmost, ends)
        names = np.zeros(len(codes), dtype=np.int64)
        names[ordered] = np.cumsum(np.append(False, hashes[ordered][1:] != hashes[ordered][:-1]))
        leftmost = leftmost[_ranks(names[leftmost])]
    return _induce(codes, smaller, leftmost)


def common_prefixes(codes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in text order the bytes that it shares with the one before
    it in ``order``.

    Only where the preceding bytes differ is anything compared; the next suffix
    then shares one byte less, and so on.
    """
    n = len(codes)
    previous = np.full(n, -1, dtype=np.int64)
    previous[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (at > 0) & (previous > 0)
    follows[follows] = codes[at[follows] - 1] == codes[previous[follows] - 1]
    follows[1:] &= previous[1:] == previous[:-1] + 1
    active = np.flatnonzero(~follows & (previous >= 0))
    shared = np.zeros(n, dtype=np.int64)
    for length in range(n):
        other = previous[active]
        active, other = (x[(np.maximum(active, other) + length) < n] for x in (active, other))
        active = active[codes[active + length] == codes[other + length]]
        if not len(active):
            break
        shared[active] = length + 1
    starts = np.maximum.accumulate(np.where(follows, 0, at))
    return np.maximum(shared[starts] - (at - starts), 0)
