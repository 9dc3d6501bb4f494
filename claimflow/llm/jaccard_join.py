"""Exact n-gram Jaccard join of documents by T-occurrence search.

Two shingle sets that reach the similarity share a least number T of shingles, so a
search over an inverted index retains the documents that occur in at least T of the
lists of the query's shingles. DivideSkip merges only the short lists; the longest are
left out and probed by binary search, for the documents that can still reach T.

The index is never built over all documents at once:

1. Equal sets collapse to one, so copies cost one row each.
2. Sets are cut into pieces by their shingles' hash. Two sets at the limit differ in so
   few shingles that many pieces are equal. Sets with an equal piece among the first
   ``PIECES`` are neighbours of the smallest such set. (Two sets at the limit have none in
   common with a probability below 1e-10.)
3. The neighbours of each set are searched in blocks of bounded size: first every set
   among those of its smallest neighbour, then, where neighbours are still in different
   components, the sets outside the main component against all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.fingerprints import mix, shingles, word_hashes
from claimflow.operators.networks import connected_components
from claimflow.session import work_dir

PIECES = 48
#: Shingles of a part of a large neighbourhood, and of a block of small ones.
PART_SHINGLES = 1 << 20
#: How readily lists count as long (the method's tuning constant).
SKIP = 0.0085
_SALTS = mix(np.arange(1, PIECES + 1, dtype=np.uint64))


def set_key(items: np.ndarray) -> bytes:
    """A 16-byte key that equal sets share."""
    return np.array((items.sum(dtype=np.uint64), mix(items ^ _SALTS[0]).sum(dtype=np.uint64))).tobytes()


def pieces(items: np.ndarray, similarity_percent: int) -> np.ndarray:
    """Fingerprints of the first pieces of a set of 64-bit hashes.

    Sets are cut alike if their sizes have the same number of binary digits; a set
    near the upper end is also cut like larger ones. Sets too small to be similar to a
    different one have no pieces.
    """
    size, rest = len(items), 100 - similarity_percent
    if size * rest < similarity_percent:
        return np.empty(0, dtype=np.uint64)
    width = max(1, similarity_percent // max(rest, 1) - 1)
    found = []
    for level in range(size.bit_length(), (size * 100 // similarity_percent).bit_length() + 1):
        parts = max(2, (1 << level) // width)
        salts = -(-PIECES // parts)
        hashes = mix(items ^ _SALTS[:salts, None])
        place = (hashes % np.uint64(parts)).astype(np.int64) + parts * np.arange(salts)[:, None]
        first = place < PIECES
        sums = np.zeros(PIECES, dtype=np.uint64)
        np.add.at(sums, place[first], mix(hashes[first]))
        filled = np.bincount(place[first], minlength=PIECES) > 0
        found.append(mix(sums + _SALTS * np.uint64(2 * level + 1))[filled])
    return np.concatenate(found)


class ShingleIndex:
    """Inverted lists over the shingles of some documents (numbered from 0)."""

    def __init__(self, items: np.ndarray, sizes: np.ndarray):
        self.sizes, self.ends = sizes, np.cumsum(sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        self.codes = np.unique(items, return_inverse=True)[1]
        self.entries = np.sort(self.codes * len(sizes) + owner)
        self.documents = self.entries % len(sizes)
        self.lengths = np.bincount(self.codes)
        self.begins = np.cumsum(self.lengths) - self.lengths

    def merged(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the given lists and in how many of them each occurs."""
        lengths = self.lengths[lists]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(self.begins[lists] - (ends - lengths), lengths)
        return np.unique(self.documents[places], return_counts=True)

    def similar(self, query: int, open_to: np.ndarray, similarity_percent: int) -> np.ndarray:
        """Documents similar to ``query`` among those where ``open_to`` is true."""
        size = int(self.sizes[query])
        lists = self.codes[self.ends[query] - size:self.ends[query]]
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        least = -(-similarity_percent * size // 100)
        longest = int(self.lengths[lists[-1]])
        skipped = min(least - 1, int(least / (SKIP * np.log2(longest + 1) + 1)))
        found, counts = self.merged(lists[:size - skipped])
        keep = open_to[found] & (counts >= least - skipped)
        found, counts = found[keep], counts[keep]
        # The overlap that a pair of these sizes needs.
        needed = -(-similarity_percent * (size + self.sizes[found]) // (100 + similarity_percent))
        at = size - skipped
        while True:
            keep = counts + (size - at) >= needed
            found, counts, needed = found[keep], counts[keep], needed[keep]
            if at == size or not len(found):
                return found
            probed = lists[at:at + 32, None] * len(self.sizes) + found
            place = np.minimum(np.searchsorted(self.entries, probed), len(self.entries) - 1)
            counts = counts + (self.entries[place] == probed).sum(axis=0)
            at = min(size, at + 32)


def _links(similarity_percent: int):
    """For ``applyInArrow``: links that connect the components of a block."""

    def run(table: pa.Table) -> pa.Table:
        sets = table["items"].combine_chunks()
        index = ShingleIndex(sets.flatten().to_numpy(), sets.value_lengths().to_numpy().astype(np.int64))
        component = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        src, dst = [], []
        for query in np.flatnonzero(table["asks"].to_numpy()):
            for other in index.similar(query, component != component[query], similarity_percent):
                if component[other] != component[query]:
                    src.append(query)
                    dst.append(other)
                    component[component == component[other]] = component[query]
        return pa.table({"src": table["node"].take(pa.array(src, pa.int64())),
                         "dst": table["node"].take(pa.array(dst, pa.int64()))})

    return run


def _summaries(shingle_words: int, similarity_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, parts = [], [], []
            for text in batch.column(1).to_pylist():
                items = shingles(word_hashes(text or b""), shingle_words)
                sizes.append(len(items))
                keys.append(set_key(items) if len(items) else None)
                parts.append(pieces(items, similarity_percent).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(parts, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "node", "pieces"])

    return run


def _sets(shingle_words: int):
    """Shingle sets of the texts that have the wanted key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sets = [], []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                items = shingles(word_hashes(text or b""), shingle_words)
                if len(items) and set_key(items) == node:
                    nodes.append(node)
                    sets.append(items.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["node", "items"])

    return run


def _searched(rows: DataFrame, sets: DataFrame, similarity_percent: int) -> DataFrame:
    """Links found in ``rows`` (part, node, component, asks, n_shingles), where small
    parts share a block."""
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = max(-(-total // PART_SHINGLES), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.join(sets, "node").groupBy(F.pmod(F.xxhash64("part"), F.lit(blocks)).alias("block")).applyInArrow(
        lambda table: _links(similarity_percent)(table), "src binary, dst binary")


def _first_search(members: DataFrame) -> DataFrame:
    """Every set among the neighbours of its smallest one. Large neighbourhoods are
    split; the smallest set itself is in each part."""
    near = members.groupBy("node").agg(F.min(F.struct("leader", "n_shingles")).alias("_least")).select("node", "_least.*")
    parts = near.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"))
    others = near.where("node <> leader").join(parts, "leader").select(
        "leader", F.pmod(F.xxhash64("node"), F.col("parts")).alias("_part"), "node", "n_shingles")
    own = members.where("node = leader").join(parts, "leader").select(
        "leader", F.explode(F.expr("sequence(0L, parts - 1L)")).alias("_part"), "node", "n_shingles")
    return others.unionByName(own).select(
        F.struct("leader", "_part").alias("part"), "node", F.xxhash64("node").alias("component"),
        F.lit(True).alias("asks"), "n_shingles")


def _second_search(members: DataFrame, component: DataFrame) -> DataFrame:
    """Neighbourhoods that are still in several components: the sets outside the
    component of the smallest one ask, all sets answer."""
    placed = members.join(component, "node")
    main = placed.where("node = leader").select("leader", F.col("component").alias("_main"))
    asks = F.col("component") != F.col("_main")
    placed = placed.join(main, "leader").withColumn("asks", asks)
    parts = placed.groupBy("leader").agg(
        F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("all_parts"),
        F.ceil(F.sum(F.when(F.col("asks"), F.col("n_shingles"))) / PART_SHINGLES).alias("asking_parts")
    ).where("asking_parts IS NOT NULL")
    placed = placed.join(parts, "leader")
    place = F.xxhash64("node")

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        own, other = ("asking_parts", "all_parts") if asks else ("all_parts", "asking_parts")
        rows = rows.withColumn("_own", F.pmod(place, F.col(own))).withColumn("_other", F.explode(F.expr(f"sequence(0L, {other} - 1L)")))
        first, second = ("_own", "_other") if asks else ("_other", "_own")
        return rows.select(F.struct("leader", F.col(first).alias("a"), F.col(second).alias("b")).alias("part"), "node",
                           F.xxhash64("component").alias("component"), F.lit(asks).alias("asks"), "n_shingles")

    return dealt(placed.where("asks"), True).unionByName(dealt(placed, False))


def similar_groups(docs: DataFrame, shingle_words: int = 3, similarity_percent: int = 90) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by similar shingle sets.

    A document's set holds its distinct runs of ``shingle_words`` words; a shorter text
    is one shingle. Documents link when their sets' intersection has at least
    ``similarity_percent`` of their union. Returns per row doc_id, n_shingles and
    component_id, the smallest doc_id that can be reached over links, itself included.

    Texts that are NULL or hold no word link with nothing. Every row is judged by its own
    text, also if rows share a doc_id. Rows without a doc_id join the group of an equal
    set, but link nothing themselves.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "jaccard-join")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = dict(texts.dtypes)["doc_id"]
    summaries = stored(texts.mapInArrow(
        _summaries(shingle_words, similarity_percent),
        f"doc_id {id_type}, n_shingles long, node binary, pieces array<long>"), "summaries")
    classes = stored(summaries.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node", "n_shingles").agg(
        F.min("doc_id").alias("doc_id")), "classes")

    distinct = summaries.where(F.size("pieces") > 0).join(classes, ["node", "n_shingles", "doc_id"]).dropDuplicates(["node"])
    cut = stored(distinct.select("node", "n_shingles", F.explode("pieces").alias("piece")), "pieces")
    leaders = cut.groupBy("piece").agg(F.min("node").alias("leader"), F.max("node").alias("_last")).where("leader < _last")
    members = stored(cut.join(leaders.drop("_last"), "piece").select("leader", "node", "n_shingles").distinct(), "members")

    wanted = members.select("node").distinct().join(classes, "node").select("node", "doc_id")
    sets = stored(texts.join(wanted, "doc_id").select("node", "text").mapInArrow(
        _sets(shingle_words), "node binary, items array<long>").dropDuplicates(["node"]), "sets")

    links = stored(_searched(_first_search(members), sets, similarity_percent), "first-links")
    nodes = members.select("node").distinct()
    component = stored(connected_components(nodes, links), "first-components")
    more = stored(_searched(_second_search(members, component), sets, similarity_percent), "second-links")
    if not more.isEmpty():
        component = stored(connected_components(nodes, links.unionByName(more)), "components")

    grouped = classes.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(smallest, "component").select("node", "component_id")
    return summaries.drop("pieces").join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
