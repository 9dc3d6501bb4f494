"""Benchmark decontamination: test items contained in long documents.

Containment (the share of an item's shingles that a document holds) does not
depend on the document's length, so the search sketches the short side only.
Items are partitioned by size; each partition keeps as many of an item's
smallest shingle hashes (its MinHash) as that size needs. A document's whole
shingle set is probed for these hashes, the share found estimates the
containment, and every item that comes near the limit is confirmed on its full
shingle set in the same task. No row is shuffled.

The items are the stated query set: they are broadcast in blocks of bounded size
and every block is held against all documents. Items of fewer words than a
shingle match only a document that consists of those words; items and documents
without words match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.fingerprints import PLAIN_WORDS, shingles, word_hashes

#: Most shingles of items in one broadcast block (8 bytes each).
BLOCK_SHINGLES = 4_000_000


def sketch_size(n_shingles: int) -> int:
    """Hashes kept for an item: 16 in the smallest partition, 4 more each time
    the size doubles."""
    return 16 + 4 * max(0, int(n_shingles).bit_length() - 5)


@dataclass(frozen=True)
class ItemBlock:
    """Items of one block: ids, sorted full sets, and the sketch hashes of all
    items in order with the item that each belongs to."""

    ids: list
    sets: list[np.ndarray]
    hashes: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(cls, ids: list, sets: list[np.ndarray]) -> ItemBlock:
        # Fingerprints are evenly mixed, so a set's smallest ones are its MinHash.
        parts = [s[:sketch_size(len(s))] for s in sets]
        hashes = np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        owners = np.repeat(np.arange(len(parts)), sizes)
        order = np.argsort(hashes, kind="stable")
        return cls(ids, sets, hashes[order], owners[order], sizes)

    def contained(self, found: np.ndarray, limit: float) -> list[tuple[object, float]]:
        """(item id, containment) of the items that a document's shingles hold."""
        if not len(found) or not len(self.hashes):
            return []
        at = np.searchsorted(found, self.hashes) if len(found) > len(self.hashes) else None
        if at is None:
            low, high = np.searchsorted(self.hashes, found), np.searchsorted(self.hashes, found, side="right")
            hits = [np.arange(a, b) for a, b in zip(low[high > low], high[high > low])]
            owners = self.owners[np.concatenate(hits)] if hits else self.owners[:0]
        else:
            owners = self.owners[found[np.minimum(at, len(found) - 1)] == self.hashes]
        near = np.flatnonzero(np.bincount(owners, minlength=len(self.ids)) >= np.maximum(1, self.sizes * limit / 3))
        exact = ((k, float(np.isin(self.sets[k], found, assume_unique=True).mean())) for k in near)
        return [(self.ids[k], share) for k, share in exact if share >= limit - 1e-12]


def text_shingles(text: bytes | None, size: int) -> np.ndarray:
    return shingles(word_hashes(text or b"", PLAIN_WORDS), size)


def _item_blocks(items: DataFrame, shingle_words: int) -> Iterator[ItemBlock]:
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([text_shingles(t, shingle_words).tobytes() for t in texts.to_pylist()], pa.binary())

    sets = items.where("item_id IS NOT NULL").select(
        "item_id", F.arrow_udf(run, "binary")(F.col("text").cast("binary")).alias("items"))
    total = sets.agg(F.sum(F.length("items") / 8)).first()[0] or 0
    blocks = int(total // BLOCK_SHINGLES) + 1
    for k in range(blocks):
        rows = sets.where((F.length("items") > 0) & (F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k)).collect()
        yield ItemBlock.build([r[0] for r in rows], [np.frombuffer(r[1], dtype=np.uint64) for r in rows])


def contained_items(items: DataFrame, text: Column, shingle_words: int = 5, containment: float = 0.8) -> Column:
    """For a text column, the items (``item_id``, ``text``) that each text holds:
    an array of structs (item_id, containment), empty for a clean text."""
    id_type = dict(items.dtypes)["item_id"]
    arrow_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    out = pa.list_(pa.struct([("item_id", arrow_type), ("containment", pa.float64())]))

    def search(block: ItemBlock) -> Column:
        shared = items.sparkSession.sparkContext.broadcast(block)

        def run(texts: pa.Array) -> pa.Array:
            found = (shared.value.contained(text_shingles(t, shingle_words), containment) for t in texts.to_pylist())
            return pa.array([[{"item_id": i, "containment": c} for i, c in row] for row in found], out)

        kind = f"array<struct<item_id:{id_type},containment:double>>"
        return F.arrow_udf(run, kind).asNondeterministic()(text.cast("binary"))

    return reduce(lambda a, b: F.concat(a, b), map(search, _item_blocks(items, shingle_words)))


def contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id,
    item_id, containment. Clean documents have no row."""
    held = contained_items(items, F.col("text"), shingle_words, containment)
    return docs.select("doc_id", F.explode(held).alias("held")).select("doc_id", "held.*")
