"""Exact token counts of texts and of every prefix, by dynamic programming.

Of all tokens that end at a place, exactly one can be the last token of the
encoding up to there: the one that its own predecessor does not merge with. So a
single pass over a piece of text finds the last token, and with it the token
count, of every prefix. Counts of a text's earlier pieces are added up, which
answers how many tokens a prefix has, or how much of a text a budget holds,
without encoding again.

For byte-level BPE tokenizers in ``tokenizers`` JSON files. Strings of special
tokens inside a text count as one token each, as that library does by default.
A null text is an empty one.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimflow.llm.pieces import PieceTable, blocks


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the rest from code point 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class PrefixCounter:
    """Token counts of every prefix of a piece."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = tokenizer.model
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.vocabulary = set(tokenizer.get_vocab(with_added_tokens=False))
        self.longest = max(map(len, self.vocabulary))
        self.letters = str.maketrans({chr(b): c for b, c in enumerate(_byte_letters())})
        self.stays_apart = lru_cache(maxsize=1 << 17)(self._stays_apart)
        self.table = PieceTable(self.character_counts)

    def _stays_apart(self, left: str, right: str) -> bool:
        return [t.value for t in self.model.tokenize(left + right)] == ([left, right] if left else [right])

    def character_counts(self, pieces: list[str]) -> list[list[int]]:
        """For each piece the counts after 1, 2 ... characters. Pieces go in
        sorted order, so a beginning that two share is worked out once."""
        spelled = [p.encode().decode("latin-1").translate(self.letters) for p in pieces]
        found: list[list[int]] = [[]] * len(pieces)
        before, last, begins, counts = "", [""], [0], [0]
        vocabulary, stays_apart = self.vocabulary, self.stays_apart
        for k in sorted(range(len(pieces)), key=spelled.__getitem__):
            piece = spelled[k]
            same, most = 0, min(len(piece), len(before))
            while same < most and piece[same] == before[same]:
                same += 1
            del last[same + 1:], begins[same + 1:], counts[same + 1:]
            for end in range(same + 1, len(piece) + 1):
                # Only one start fits; most often the last token grows or a new one begins.
                for start in (begins[-1], end - 1, *range(max(0, end - self.longest), end - 1)):
                    token = piece[start:end]
                    if token in vocabulary and stays_apart(last[start], token):
                        last.append(token)
                        begins.append(start)
                        counts.append(counts[start] + 1)
                        break
                else:
                    raise ValueError("the vocabulary lacks a byte")
            before = piece
            if len(piece) == len(pieces[k]):
                found[k] = counts[1:]
            else:
                found[k] = [counts[e] for e in accumulate(len(c.encode()) for c in pieces[k])]
        return found

    def parts(self, text: str) -> tuple[list[str], int]:
        """A text without its special strings, and how many those were."""
        parts = self.special.split(text) if self.special else [text]
        return parts, len(parts) - 1

    def totals(self, texts: list[str]) -> np.ndarray:
        """Tokens of each whole text: the count at its last prefix."""
        split = [self.parts(t) for t in texts]
        out = np.array([n for _, n in split], dtype=np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(p) for p, _ in split])
        for block in blocks(self.table, [p for parts, _ in split for p in parts]):
            whole = self.table.values[self.table.offsets[block.rows + 1] - 1]
            out += np.bincount(owner[block.texts], whole, len(texts)).astype(np.int64)
        return out

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of the text's first 1, 2 ... characters, each as if that prefix
        were encoded alone (a special string counts once it is complete)."""
        out, before, at = np.zeros(len(text), dtype=np.int64), 0, 0
        bounds = [m.span() for m in self.special.finditer(text)] if self.special else []
        for start, end in [*bounds, (len(text), len(text))]:
            if end > start:  # a special string is ordinary text until it is complete
                self._fill(out, text, at, end - 1, before)
            before = self._fill(out, text, at, start, before)
            if end > start:
                before += 1
                out[end - 1] = before
            at = end
        return out

    def _fill(self, out: np.ndarray, text: str, start: int, end: int, before: int) -> int:
        """Counts of the characters from start to end; returns the last one."""
        at = start
        for block in blocks(self.table, [text[start:end]]):
            own = self.table.take(block.rows).astype(np.int64)
            sizes = self.table.offsets[block.rows + 1] - self.table.offsets[block.rows]
            ends = np.cumsum(sizes)
            earlier = np.cumsum(own[ends - 1]) - own[ends - 1] if len(ends) else ends
            out[at:at + len(own)] = before + np.repeat(earlier, sizes) + own
            at += len(own)
            before = int(out[at - 1]) if len(own) else before
        # A prefix that ends inside white space has that run as one piece.
        for run in regex.finditer(r"\s{2,}", text[start:end]):
            a, b = start + run.start(), start + run.end()
            out[a:b] = (out[a - 1] if a > start else out[a] - 1) + np.array(self.character_counts([text[a:b]])[0])
        return before


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_json)


def token_count(tokenizer_json: str, text: Column) -> Column:
    """Tokens of each whole text."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(tokenizer_json).totals([t or "" for t in texts.to_pylist()]))

    return F.arrow_udf(run, "long")(text)


def prefix_token_counts(tokenizer_json: str, text: Column) -> Column:
    """For each text an array with the token count of every prefix: element k is
    the count of its first k characters."""

    def run(texts: pa.Array) -> pa.Array:
        count = _counter(tokenizer_json)
        return pa.array([count.prefixes(t or "") for t in texts.to_pylist()], pa.list_(pa.int64()))

    return F.arrow_udf(run, "array<long>")(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                       token_count(tokenizer_json, text).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)
