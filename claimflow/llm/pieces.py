"""Byte-level BPE over distinct pieces of text.

A byte-level BPE tokenizer first cuts a text into pieces (words with their
leading space, numbers, punctuation, white space) and encodes each piece by
itself. ``PieceCutter`` finds all pieces of a block of texts with numpy, and
``PieceTable`` remembers what was computed for each distinct piece, so a
tokenizer sees a piece once per worker and not once per occurrence.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import regex

from claimflow.llm.fingerprints import mix, span_hashes

LETTER, NUMBER, OTHER, SPACE, END = range(5)
#: Code that separates texts in a block; no character has it.
_STOP = sys.maxunicode + 1
_BLOCK = 1 << 20
_SPACE, _APOSTROPHE = ord(" "), ord("'")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point, as the split pattern's \\p{L}, \\p{N} and \\s."""
    out = np.full(_STOP + 1, OTHER, dtype=np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, _STOP))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            codes = np.frombuffer(found[0].encode("utf-32-le"), dtype=np.uint32)
            out[codes] = kind
    out[_STOP] = END
    return out


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Where pieces start in a block of code points that ends in ``_STOP``.

    States the pattern 's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+ as rules on character classes. Stops are
    pieces of their own.
    """
    kind = _classes()[codes]
    before = np.concatenate(([END], kind[:-1]))
    after = np.concatenate((kind[1:], [END]))
    blank_before = np.concatenate(([False], codes[:-1] == _SPACE))
    space = kind == SPACE
    changed = (kind != before) | (kind == END)
    starts = changed & (space | ~blank_before | (kind == END))
    starts |= space & (after != SPACE) & (after != END)
    for at in np.flatnonzero((codes == _APOSTROPHE) & starts & (after == LETTER)):
        tail = codes[at + 1:at + 3].tobytes().decode("utf-32-le", "replace") if codes[at + 2] != _STOP else chr(codes[at + 1])
        length = 2 if tail[0] in "stmd" else 3 if tail in ("re", "ve", "ll") else 0
        if length:
            starts[at + 1] = False
            if kind[at + length] == LETTER:
                starts[at + length] = True
    return np.flatnonzero(starts)


@dataclass(frozen=True)
class Block:
    """Consecutive pieces of some texts: ``rows`` are their numbers in the table
    and ``texts`` the number of the text that each belongs to."""

    rows: np.ndarray
    texts: np.ndarray


class PieceTable:
    """Values of distinct pieces, in flat arrays: piece k has ``values`` from
    ``offsets[k]`` to ``offsets[k + 1]``.

    ``compute`` gets new pieces and returns an integer array for each. Past
    ``most`` pieces the table starts anew between blocks, which bounds its
    memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], list], most: int = 1_500_000):
        self.compute, self.most = compute, most
        self.clear()

    def clear(self) -> None:
        self.keys = np.empty(0, dtype=np.uint64)
        self.rows = np.empty(0, dtype=np.int64)
        self.values = np.empty(1 << 16, dtype=np.uint16)
        self.offsets = np.zeros(1, dtype=np.int64)

    def _add(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = self.compute(pieces)
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        used, more = int(self.offsets[-1]), int(lengths.sum())
        flat = np.fromiter((v for row in found for v in row), dtype=np.int64, count=more)
        if more and flat.max() > np.iinfo(self.values.dtype).max:
            self.values = self.values.astype(np.uint32)
        if used + more > len(self.values):
            self.values = np.concatenate((self.values[:used], np.empty(used + 2 * more, dtype=self.values.dtype)))
        self.values[used:used + more] = flat
        at = np.searchsorted(self.keys, keys)
        self.rows = np.insert(self.rows, at, np.arange(len(keys)) + len(self.keys))
        self.keys = np.insert(self.keys, at, keys)
        self.offsets = np.concatenate((self.offsets, used + np.cumsum(lengths)))

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Table rows and starts of all pieces of a block (stops left out)."""
        starts = piece_starts(codes)
        ends = np.append(starts[1:], len(codes))
        real = codes[starts] != _STOP
        starts, ends = starts[real], ends[real]
        keys, first, inverse = np.unique(
            span_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.most:
            self.clear()
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), dtype=bool)
        if new.any():
            pieces = [codes[a:b].tobytes().decode("utf-32-le") for a, b in zip(starts[first[new]], ends[first[new]])]
            self._add(keys[new], pieces)
        return self.rows[np.searchsorted(self.keys, keys)][inverse], starts

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The values of the given pieces, one after another."""
        begin, lengths = self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        ends = np.cumsum(lengths)
        return self.values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - lengths), lengths)]


def _segments(texts: list[str]) -> Iterator[tuple[int, str]]:
    """Texts by number, those over a block in length cut before a space that
    follows a visible character, where two pieces always meet."""
    cut = regex.compile(r"(?<=\S) (?=\S)")
    for k, text in enumerate(texts):
        at = 0
        while len(text) - at > _BLOCK and (found := cut.search(text, at + _BLOCK)):
            yield k, text[at:found.start()]
            at = found.start()
        yield k, text[at:]


def blocks(table: PieceTable, texts: list[str]) -> Iterator[Block]:
    """The pieces of all texts in order, about a million characters at a time."""
    held: list[tuple[int, str]] = []
    size = 0

    def done() -> Block:
        codes = np.frombuffer("".join(s + "\0" for _, s in held).encode("utf-32-le"), dtype=np.uint32).copy()
        ends = np.cumsum([len(s) + 1 for _, s in held])
        codes[ends - 1] = _STOP
        rows, starts = table.look_up(codes)
        return Block(rows, np.array([k for k, _ in held])[np.searchsorted(ends, starts, side="right")])

    for part in _segments(texts):
        held.append(part)
        size += len(part[1])
        if size >= _BLOCK:
            yield done()
            held, size = [], 0
    if held:
        yield done()
