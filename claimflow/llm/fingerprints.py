"""Word, shingle and set fingerprints of whole texts, computed with numpy.

A word's fingerprint depends only on its bytes: sum of byte codes times powers
of an odd number, modulo 2**64, then mixed. Words are found and hashed for a
whole block of text at once, so there is no Python loop over words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over their range (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random-looking 64-bit code per byte; upper-case ASCII letters share the
#: code of their lower-case form.
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]


@lru_cache(maxsize=4)
def _powers_up_to(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """The first ``size`` powers of the hash base (or of its inverse)."""
    room = max(_BLOCK * 2, 1 << max(0, size - 1).bit_length())
    return _powers_up_to(_INVERSE if inverse else _BASE, room)[:size]


def byte_mask(members: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


#: Bytes of words: all but space and the ASCII control characters 9 to 13.
WORDS = ~byte_mask(b" \t\n\x0b\x0c\r")
#: Bytes of plain words: ASCII letters and digits and all non-ASCII letters.
PLAIN_WORDS = byte_mask(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of each span of ``codes`` (64-bit), from its content only."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(codes), inverse=True)[starts])


def word_hashes(text: bytes, members: np.ndarray = WORDS) -> np.ndarray:
    """Fingerprints of a text's words in order, ASCII letters in lower case.

    Long texts are hashed in blocks cut between words, so memory stays bounded.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + _BLOCK)
        while end < len(data) and members[data[end]]:
            rest = np.flatnonzero(~members[data[end:end + _BLOCK]])
            end = end + int(rest[0]) if len(rest) else min(len(data), end + _BLOCK)
        block = data[at:end]
        found.append(span_hashes(_CODES[block], *runs(members[block])))
        at = end
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted fingerprints; a shorter
    text is one shingle, a text without words has none."""
    if not len(words):
        return words
    width = min(size, len(words))
    joined = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        joined = mix(joined + words[k:len(words) - width + 1 + k] + np.uint64(k + 1))
    return np.unique(joined)
