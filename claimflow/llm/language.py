"""Language identification: multinomial naive Bayes over hashed character n-grams.

``fit`` counts n-grams of labelled documents in Spark tasks and turns the sums
into a small matrix of log-probabilities (languages x features). ``identify``
scores whole texts in batches against the broadcast matrix. A text that is null
or has no letter is ``und`` with score 0, as is every text when there was
nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.fingerprints import mix

UNKNOWN = "und"
FEATURES = 1 << 16
LONGEST = 3
_BLOCK = 1 << 20
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and log-probabilities of shape (languages, FEATURES)."""

    languages: list[str]
    weights: np.ndarray


def features(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all 1- to 3-character strings of a lower-cased text,
    in blocks."""
    text = text.lower()
    for at in range(0, len(text), _BLOCK):
        block = text[at:at + _BLOCK + LONGEST - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(block, dtype=np.uint32).astype(np.uint64)
        grams = np.zeros(len(codes), dtype=np.uint64)
        for n in range(1, LONGEST + 1):
            own = min(_BLOCK, len(codes) - n + 1)
            if own <= 0:
                break
            grams = (grams[:len(codes) - n + 1] << np.uint64(21)) + codes[n - 1:] + np.uint64(1)
            yield (mix(grams[:own]) >> np.uint64(48)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = counts.setdefault(lang, np.zeros(FEATURES, dtype=np.int64))
            for part in features(text):
                own += np.bincount(part, minlength=FEATURES)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(own[used])],
            names=["lang", "feature", "n"])


def fit(docs: DataFrame, per_language: int = 2000, key: str = "doc_id") -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of
    each language, chosen by a hash of ``key`` (all, if there are fewer). Rows
    with a null text or lang teach nothing."""
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.col(key).alias("_key"))
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("_share"))
    place = F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) / float(1 << 30)
    # One row per language; the model holds far more for each on the driver.
    chosen = labelled.join(F.broadcast(share), "lang").where(place < F.col("_share")).select("lang", "text")
    table = (chosen.mapInArrow(_count, "lang string, feature long, n long")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(table["lang"].to_pylist()))
    counts = np.ones((len(languages), FEATURES))
    rows = np.searchsorted(np.array(languages, dtype=object), table["lang"].to_numpy(zero_copy_only=False))
    if languages:
        counts[rows, table["feature"].to_numpy()] += table["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def classify(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The likeliest language of a text and its posterior probability."""
    if not model.languages or text is None or not _LETTER.search(text):
        return UNKNOWN, 0.0
    total = np.zeros(len(model.languages))
    for part in features(text):
        for k, row in enumerate(model.weights):
            total[k] += row[part].sum()
    best = int(total.argmax())
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct column (lang_pred, score) for a text column."""
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [classify(shared.value, t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=["lang_pred", "score"])

    # Marked nondeterministic so that a filter on the result does not run it twice.
    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(text)
