"""Removal of repeated passages by sliding spans of consecutive sentences.

Every run of ``sentences`` consecutive sentences is hashed on its plain words, so
case, punctuation and line breaks do not matter. A text of fewer sentences is one
span. Spans are joined globally by hash. A sentence goes if a span that covers it
also occurs earlier (in a document with a smaller doc_id, or earlier in its own),
so the first occurrence stays.

A passage in long sentences may hold no whole run of sentences. So stretches of
``STRETCH`` words that few sentences share are spans too. They start at words
chosen by content: those whose hash is the least in some ``WINDOW`` words. Equal
passages therefore have equal stretches wherever they stand, and every passage of
50 words holds a repeated span.

Words of such a stretch go even if the rest of their sentence stays.

Rows without a doc_id are returned as they are and are not compared. Rows with the
same doc_id count as one document: none of them is earlier than another, whether
their texts are equal or not. A null text stays null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.fingerprints import PLAIN_WORDS, byte_mask, mix, runs, span_hashes, word_hashes
from claimflow.session import work_dir

_ENDS = byte_mask(b".!?\n\r")
#: Words of a stretch, and words of which at least one starts a stretch. With
#: WINDOW <= STRETCH the stretches of a long sentence leave no gap.
STRETCH, WINDOW = 17, 16


def sentence_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The number of each sentence's first word, and the byte where each word
    starts. A sentence is the words up to a full stop, question or exclamation
    mark or line end."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, _ = runs(PLAIN_WORDS[data])
    stops = np.searchsorted(np.flatnonzero(_ENDS[data]), starts)
    return np.flatnonzero(np.diff(stops, prepend=-1)), starts


def spans(first: np.ndarray, words: np.ndarray, sentences: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of a text's spans, in order, from the first words of
    its sentences and the fingerprints of its words."""
    if not len(words):
        return first, first
    width = min(sentences, len(first))
    starts, ends = first[:len(first) - width + 1], np.append(first, len(words))[width:]
    if len(words) > WINDOW + STRETCH:
        pairs = mix(words[:-1] + mix(words[1:]))
        chosen = np.unique(sliding_window_view(pairs, WINDOW).argmin(1) + np.arange(len(pairs) - WINDOW + 1))
        chosen = chosen[chosen + STRETCH <= len(words)]
        inside = np.searchsorted(first, chosen + STRETCH) - np.searchsorted(first, chosen, side="right")
        chosen = chosen[inside <= sentences]
        starts, ends = np.append(starts, chosen), np.append(ends, chosen + STRETCH)
    return np.divmod(np.unique(starts * (len(words) + 1) + ends), len(words) + 1)


def span_keys(text: bytes, sentences: int) -> np.ndarray:
    """A hash of every span, in order."""
    words = word_hashes(text, PLAIN_WORDS)
    return span_hashes(words, *spans(sentence_words(text)[0], words, sentences)).view(np.int64)


def repeats(keys: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """The numbers of a text's spans that are not the first of their kind: those
    that earlier documents hold too, and those that stand earlier in the text."""
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return np.flatnonzero(~first | np.isin(keys, earlier))


def cut(text: bytes, earlier: np.ndarray, sentences: int) -> tuple[bytes, int, int]:
    """The text without the words of repeated spans (``earlier`` has the hashes of
    those in earlier documents), its number of sentences and how many were removed
    whole."""
    first, at = sentence_words(text)
    words = word_hashes(text, PLAIN_WORDS)
    starts, ends = spans(first, words, sentences)
    repeated = repeats(span_hashes(words, starts, ends).view(np.int64), earlier)
    if not len(repeated):
        return text, len(first), 0
    depth = np.zeros(len(at) + 1, dtype=np.int64)
    np.add.at(depth, starts[repeated], 1)
    np.add.at(depth, ends[repeated], -1)
    gone = depth.cumsum()[:-1] > 0
    edges = np.append(at, len(text))
    kept, before = [], 0
    for a, b in zip(*runs(gone)):
        kept.append(text[before:edges[a]])
        before = edges[b]
    return b"".join([*kept, text[before:]]), len(first), int(np.logical_and.reduceat(gone, first).sum())


def _spans(text: Column, sentences: int) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(span_keys(t or b"", sentences)) for t in texts.to_pylist()], pa.list_(pa.int64()))

    return F.arrow_udf(run, "array<long>")(text.cast("binary"))


def _cut(text: Column, earlier: Column, alone: Column, sentences: int) -> Column:
    """``alone`` marks texts that are compared with nothing and stay whole."""

    def run(texts: pa.Array, lists: pa.Array, single: pa.Array) -> pa.Array:
        found = []
        for text, keys, whole in zip(texts.to_pylist(), lists, single.to_pylist()):
            if text is None:
                found.append((None, 0, 0))
            elif whole:
                found.append((text, len(sentence_words(text)[0]), 0))
            else:
                found.append(cut(text, np.array([]) if keys.values is None else keys.values.to_numpy(), sentences))
        columns = zip(*found) if found else ((), (), ())
        kinds = (pa.binary(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                          names=["text", "n_sentences", "n_removed"])

    return F.arrow_udf(run, "text binary, n_sentences long, n_removed long").asNondeterministic()(
        text.cast("binary"), earlier, alone)


def remove_repeated_spans(docs: DataFrame, sentences: int = 2) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, the remaining text, n_sentences
    and n_removed.

    A span's first document is found by partial minima, so a very frequent span
    is no burden there. Only spans of several documents are stored and joined;
    both sides of that join are plain, so Spark can split a frequent one.
    """
    spark = docs.sparkSession
    places = docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(_spans(F.col("text"), sentences)).alias("span"))
    shared = places.groupBy("span").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last").select("span", "first")
    folder = f"{work_dir(spark, 'sentence-spans')}/shared"
    shared.write.parquet(folder)

    earlier = places.join(spark.read.schema(shared.schema).parquet(folder), "span").where("doc_id > first").groupBy(
        "doc_id").agg(F.collect_list("span").alias("earlier"))
    done = _cut(F.col("text"), F.col("earlier"), F.col("doc_id").isNull(), sentences)
    return docs.select("doc_id", "text").join(earlier, "doc_id", "left").select("doc_id", done.alias("done")).select(
        "doc_id", F.col("done.text").cast("string").alias("text"), "done.n_sentences", "done.n_removed")
