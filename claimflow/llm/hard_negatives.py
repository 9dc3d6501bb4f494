"""Hard negatives: rows of another label that score nearly as high as a positive.

All rows are dealt to shards. A shard keeps its candidates in one list per
dimension, sorted by that dimension's value. For an anchor the threshold algorithm
reads the lists from the end where the anchor's sign makes products largest, scores
every candidate it meets with the exact integer inner product, and stops as soon as
no unseen candidate can reach what has been found: the products at the current depth
of all lists add up to less than the lowest score that still counts.

Anchors meet the shards in blocks: each block of anchors is sent to each shard, and
only a shard's best candidates come back. The first search finds the best rows of the
anchor's own label, the positives. Their scores set the windows of the second search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.vectors import integer_vectors
from claimflow.session import work_dir

#: Entries (rows times dimensions) of a shard, and anchors of a block.
SHARD_ENTRIES = 1 << 22
BLOCK_ANCHORS = 1 << 12
#: Places of each list that are read before the first test.
FIRST_DEPTH = 16
#: Wider than any score.
_ALL = 1 << 54
FOUND = "anchor_id long, slot int, vec_id long, score long"


def sorted_lists(table: pa.Table) -> pa.Table:
    """One shard's rows (vec_id, label, vector) by id, with a list of row numbers
    per dimension, sorted by that dimension's value."""
    table = table.combine_chunks()
    ids = table["vec_id"].to_numpy()
    by_id = np.argsort(ids)
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[by_id]
    lists = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
    packed = (ids[by_id], table["label"].to_numpy()[by_id], vectors, lists)
    return pa.table({"shard": table["shard"][:1]} | {
        name: pa.array([np.ascontiguousarray(x).tobytes()], pa.binary())
        for name, x in zip(("ids", "labels", "vectors", "lists"), packed)})


def best_in_windows(rows: np.ndarray, scores: np.ndarray, low: np.ndarray, high: np.ndarray,
                    most: int) -> tuple[list[np.ndarray], int]:
    """Of candidates sorted by falling score, then row: the first ``most`` of each
    window, and the score below which a further candidate changes nothing."""
    falling = -scores
    first, last = np.searchsorted(falling, -high), np.searchsorted(falling, -low, side="right")
    kept = [np.arange(a, min(b, a + most)) for a, b in zip(first, last)]
    return kept, min(int(scores[k[-1]]) if len(k) == most else int(limit) for k, limit in zip(kept, low))


def threshold_search(ids: np.ndarray, allowed, vectors: np.ndarray, lists: np.ndarray, anchors: np.ndarray,
                     low: list[np.ndarray], high: list[np.ndarray], most: int) -> tuple[list, int]:
    """For each anchor (row of ``anchors``) and window, its ``most`` best candidates.

    ``allowed(anchor, rows)`` tells which rows may count. Returns per anchor the row
    numbers and scores of each window, and how many rows were scored at all.
    """
    size = len(ids)
    values = np.take_along_axis(vectors, lists.T, axis=0).T.astype(float)
    exact, weights = vectors.astype(float), anchors.astype(float)
    unseen = np.ones(size, dtype=bool)
    held = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))] * len(anchors)
    windows: list = [[] for _ in anchors]
    bar = np.array([int(x.min()) for x in low])
    active, depth = np.arange(len(anchors)), 0
    while len(active):
        further = min(size, max(FIRST_DEPTH, 4 * depth))
        if further == size:
            fresh = np.flatnonzero(unseen)
        else:
            top, bottom = (weights[active] > 0).any(axis=0), (weights[active] < 0).any(axis=0)
            met = np.zeros(size, dtype=bool)
            met[lists[top, size - further:size - depth]] = True
            met[lists[bottom, depth:further]] = True
            fresh = np.flatnonzero(met & unseen)
        depth = further
        unseen[fresh] = False
        scores = weights[active] @ exact[fresh].T
        for k, anchor in enumerate(active):
            good = np.flatnonzero((scores[k] >= bar[anchor]) & (scores[k] <= high[anchor].max()))
            good = good[allowed(anchor, fresh[good])]
            rows = np.concatenate((held[anchor][0], fresh[good]))
            found = np.concatenate((held[anchor][1], scores[k][good].astype(np.int64)))
            order = np.lexsort((rows, -found))
            rows, found = rows[order], found[order]
            kept, bar[anchor] = best_in_windows(rows, found, low[anchor], high[anchor], most)
            windows[anchor] = [(rows[x], found[x]) for x in kept]
            used = np.unique(np.concatenate(kept))
            held[anchor] = rows[used], found[used]
        if depth == size:
            break
        at_depth = np.maximum(weights[active], 0) @ values[:, size - depth] + np.minimum(weights[active], 0) @ values[:, depth - 1]
        active = active[at_depth >= bar[active]]
    return windows, size - int(unseen.sum())


def _search(same_label: bool, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = (np.frombuffer(batch[c][row].as_py(), dtype=np.int64) for c in ("ids", "labels"))
                vectors, lists = (np.frombuffer(batch[c][row].as_py(), dtype=np.int32) for c in ("vectors", "lists"))
                block = batch["anchors"][row].values
                own, label = block.field("vec_id").to_numpy(), block.field("label").to_numpy()
                low, high = ([x.values.to_numpy() for x in block.field(c)] for c in ("low", "high"))

                def allowed(anchor: int, rows: np.ndarray) -> np.ndarray:
                    return ((labels[rows] == label[anchor]) == same_label) & (ids[rows] != own[anchor])

                windows, _ = threshold_search(
                    ids, allowed, vectors.reshape(len(ids), -1), lists.reshape(-1, len(ids)),
                    block.field("vector").flatten().to_numpy().reshape(len(own), -1), low, high, most)
                found = [(np.full(len(rows), own[a]), np.full(len(rows), slot, dtype=np.int32), ids[rows], scores)
                         for a, slots in enumerate(windows) for slot, (rows, scores) in enumerate(slots)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 names=["anchor_id", "slot", "vec_id", "score"])

    return run


def _best(lists: DataFrame, anchors: DataFrame, shards: int, blocks: int, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best candidates of all shards for each anchor and window
    (anchor_id, slot, vec_id, score, rank)."""
    packed = anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "label", "vector", "low", "high")).alias("anchors"))
    sent = packed.select("anchors", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"))
    found = lists.repartition(shards, "shard").join(sent.repartition(shards, "shard"), "shard").select(
        "ids", "labels", "vectors", "lists", "anchors").mapInArrow(_search(same_label, most), FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """Hard negatives of the anchors among ``rows`` (vec_id long, label, ``vector``).

    Scores are inner products of the vectors as whole numbers (see
    ``integer_vectors``); higher comes first, then the smaller vec_id. An anchor's
    positives are its best rows of the same label. A positive's hard negatives are the
    best rows of other labels that score at most as high as the positive and at least
    ``least_percent`` of it. Positives with a negative score have none.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows without a vec_id, a label or a usable vector take no part.
    Empty tables, and anchors without positives, give no rows.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "hard-negatives")
    usable = integer_vectors(rows.where("vec_id IS NOT NULL AND label IS NOT NULL"), scale)
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"), "vector",
                           F.coalesce(is_anchor, F.lit(False)).alias("_anchor"))
    size = usable.agg(F.sum(F.size("vector")).alias("entries"), F.count_if("_anchor").alias("anchors")).first()
    shards = max(-(-(size["entries"] or 0) // SHARD_ENTRIES), 2 * spark.sparkContext.defaultParallelism)
    blocks = -(-size["anchors"] // BLOCK_ANCHORS) or 1

    usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).drop("_anchor").groupBy("shard").applyInArrow(
        sorted_lists, "shard long, ids binary, labels binary, vectors binary, lists binary").write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    anchors = usable.where("_anchor").drop("_anchor")

    everything = anchors.withColumns({"low": F.array(F.lit(-_ALL)), "high": F.array(F.lit(_ALL))})
    _best(lists, everything, shards, blocks, True, positives).drop("slot").write.parquet(f"{folder}/positives")
    positive = spark.read.schema("anchor_id long, vec_id long, score long, rank int").parquet(f"{folder}/positives")

    windows = positive.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found"))
    least = F.transform("found", lambda p: F.ceil(p["score"] * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long"))
    bounded = anchors.join(windows, "vec_id").select(
        "vec_id", "label", "vector", least.alias("low"), F.col("found.score").alias("high"))
    negative = _best(lists, bounded, shards, blocks, False, negatives).select(
        "anchor_id", (F.col("slot") + 1).alias("_positive"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return positive.where("score >= 0").select(
        "anchor_id", F.col("rank").alias("_positive"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")).join(negative, ["anchor_id", "_positive"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
