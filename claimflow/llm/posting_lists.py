"""Nearest neighbours from balanced posting lists.

1. Centroids are fitted on a bounded sample; their number follows the number of
   vectors, so lists keep about the same length.
2. Every vector goes to its nearest centroid's list. A vector near a boundary is
   replicated to the other lists that are almost as near.
   These centroids are found by best-first search in an in-memory neighbour graph.
3. A search selects lists by distance ratio alone: all lists whose centroid is at
   most so many times as far as the nearest ones that hold a list's usual number of
   vectors. How far true neighbours lie
   depends on the vectors, so the ratio is measured: some queries are compared with
   every vector, and the ratio is raised until their lists hold enough of the true
   neighbours.
4. Lists stand on shelves. A query goes once to each shelf that has lists for it, with
   their numbers, and is compared there with those lists alone. Long shelves are split
   into parts and their queries into blocks, so a task compares bounded blocks. The best
   of all parts are merged per query.

Equal vectors tie, and ties go to the smaller id, so only the first k + 1 copies of
a vector are indexed and equal queries are searched once. This loses no result.

Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part, neither as queries nor as candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.session import work_dir

#: Vectors that a list holds on average, and vectors in the sample per centroid.
LIST_LENGTH, SAMPLE_PER_LIST = 512, 32
#: Most centroids; with it the sample is at most 524,288 vectors.
MOST_LISTS = 16_384
#: Lists on a shelf.
SHELF_LISTS = 32
#: Most rows of a part of a shelf, and of queries in a block.
PART_ROWS, BLOCK_QUERIES = 65_536, 8192
#: Distances that a task computes at a time.
PAIRS = 1 << 20
#: Queries compared with every vector to measure the ratio.
TRIAL_QUERIES = 128


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of a and of b."""
    return np.maximum((a ** 2).sum(1)[:, None] - 2 * a @ b.T + (b ** 2).sum(1), 0)


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, for each its nearest others (row k: neighbours of k), and how many
    vectors its list holds."""

    centroids: np.ndarray
    neighbours: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 8, degree: int = 24, seed: int = 7) -> CentroidGraph:
        """k-means; a centroid without vectors moves to the fullest list, which
        keeps lists balanced."""
        rng = np.random.default_rng(seed)
        centroids = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
        for _ in range(rounds):
            nearest = np.concatenate([distances(sample[k:k + 4096], centroids).argmin(1) for k in range(0, len(sample), 4096)])
            sizes = np.bincount(nearest, minlength=len(centroids))
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, sample)
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
            empty = np.flatnonzero(sizes == 0)
            fullest = np.isin(nearest, np.argsort(-sizes)[:len(empty) + 1])
            centroids[empty] = sample[rng.choice(np.flatnonzero(fullest), len(empty))]
        near = [distances(centroids[k:k + 1024], centroids).argsort(1)[:, 1:degree + 1] for k in range(0, len(centroids), 1024)]
        return cls(centroids, np.concatenate(near), np.full(len(centroids), LIST_LENGTH))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each vector, nearest first,
        with their squared distances. Starts from evenly spaced centroids and
        follows the graph until no vector gets a nearer one."""
        count = len(self.centroids)
        width = min(width, count)
        best = np.unique(np.linspace(0, count - 1, max(width, min(count, 256))).astype(np.int64))
        apart = distances(vectors, self.centroids[best])
        order = apart.argsort(1)[:, :width]
        best, apart = best[order], np.take_along_axis(apart, order, 1)
        while self.neighbours.shape[1]:
            tried = np.concatenate((best, self.neighbours[best[:, :8]].reshape(len(vectors), -1)), axis=1)
            tried.sort(axis=1)
            found = ((self.centroids[tried] - vectors[:, None]) ** 2).sum(2)
            found[:, 1:][tried[:, 1:] == tried[:, :-1]] = np.inf
            order = found.argsort(1)[:, :width]
            nearer = np.take_along_axis(found, order, 1)
            if not (nearer < apart - 1e-12).any():
                break
            best, apart = np.take_along_axis(tried, order, 1), nearer
        return best, apart

    def holding(self, vectors: np.ndarray, boundary: float) -> list[np.ndarray]:
        """The lists that hold each vector."""
        return [b[a <= a[0] * boundary ** 2] for b, a in zip(*self.search(vectors, 8))]

    def ratios(self, vectors: np.ndarray, enough: int) -> np.ndarray:
        """How many times as far every centroid is from each vector as the nearest ones
        that together hold ``enough`` vectors, at least 1. So a vector that is alone
        in its list still finds others. No distance counts as less than a
        millionth of the vector's length."""
        apart = np.sqrt(distances(vectors, self.centroids))
        order = apart.argsort(1)
        last = np.minimum((self.sizes[order].cumsum(1) < enough).sum(1), len(self.centroids) - 1)
        base = apart[np.arange(len(apart)), order[np.arange(len(apart)), last]]
        return np.maximum(apart / np.maximum(base, 1e-6 * np.sqrt((vectors ** 2).sum(1)))[:, None], 1)

    def searched(self, vectors: np.ndarray, ratio: float, enough: int) -> list[list[np.ndarray]]:
        """All lists that a search for each vector looks at, by shelf."""
        found = [np.flatnonzero(row <= ratio * (1 + 1e-9)) for row in self.ratios(vectors, enough)]
        return [np.split(row, np.flatnonzero(np.diff(row // SHELF_LISTS)) + 1) for row in found]


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    whole = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(vectors), -1)


def _lists(graph, choose: Callable[..., list], vector: Column, kind: str, *limits: float) -> Column:
    """The numbers of the lists chosen for a vector."""
    stored = {"array<long>": pa.list_(pa.int64()), "array<array<long>>": pa.list_(pa.list_(pa.int64()))}[kind]

    def run(vectors: pa.Array) -> pa.Array:
        parts = [pa.array(choose(graph.value, _matrix(vectors[k:k + 256]), *limits), stored) for k in range(0, len(vectors), 256)]
        return pa.concat_arrays(parts) if parts else pa.array([], stored)

    return F.arrow_udf(run, kind)(vector)


def _measured_ratio(graph, stored: DataFrame, asked: DataFrame, k: int, recall: float, enough: int) -> float:
    """The least ratio at which the lists searched for some of the queries hold
    the share ``recall`` of their true k nearest vectors."""
    trial = asked.orderBy(F.xxhash64("rep"), "rep").limit(TRIAL_QUERIES).toArrow()
    if not len(trial):
        return 1.0
    own, queries = trial["rep"].to_numpy(), _matrix(trial["vector"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = graph.value.ratios(queries, enough)
        numbers = np.arange(len(queries))[:, None]
        best = np.empty((3, len(queries), 0))
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors, lists = batch.columns
            ids = ids.to_numpy()
            score = distances(queries, vectors.flatten().to_numpy().reshape(len(ids), -1))
            score[own[:, None] == ids] = np.inf
            starts = np.cumsum(lists.value_lengths().to_numpy()) - lists.value_lengths().to_numpy()
            needed = np.minimum.reduceat(ratios[:, lists.flatten().to_numpy()], starts, axis=1)
            best = np.concatenate((best, np.stack((np.broadcast_to(numbers, score.shape), score, needed))), axis=2)
            best = np.take_along_axis(best, best[1].argsort(1)[None, :, :k], 2)
        query, score, needed = best.reshape(3, -1)
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int64)), pa.array(score), pa.array(needed)],
                                         names=["query", "score", "needed"])

    near = stored.select("vec_id", "vector", "lists").mapInArrow(run, "query long, score double, needed double")
    place = F.row_number().over(Window.partitionBy("query").orderBy("score", "needed"))
    needed = near.where(F.col("score") < float("inf")).withColumn("_place", place).where(F.col("_place") <= k).select("needed").toArrow()["needed"]
    return float(np.quantile(needed.to_numpy(), recall, method="higher")) if len(needed) else 1.0


def _nearest_rows(queries: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every query at least its k nearest rows, as numbers of queries, numbers
    of rows and distances. A matrix product finds them; rows too near the k-th for its
    rounding stay in, and distances are worked out from the vectors."""
    slack = 1e-12 * ((queries ** 2).sum(1) + (rows ** 2).sum(1).max())
    step = max(1, PAIRS // len(rows))
    for at in range(0, len(queries), step):
        apart = distances(queries[at:at + step], rows)
        if len(rows) > k:
            limit = np.partition(apart, k - 1, axis=1)[:, k - 1] + slack[at:at + step]
            query, row = np.nonzero(apart <= limit[:, None])
        else:
            query, row = (x.ravel() for x in np.indices(apart.shape))
        for low in range(0, len(query), 1 << 16):
            q, r = query[low:low + (1 << 16)] + at, row[low:low + (1 << 16)]
            yield q, r, np.sqrt(((rows[r] - queries[q]) ** 2).sum(1))


def _compare(k: int):
    """Each query of a block with the lists of a shelf that it searches: the best
    k + 1 rows, as it may find itself."""

    def best(found: list[np.ndarray]) -> list[np.ndarray]:
        query, ids, score = found
        order = np.lexsort((ids, score, query))
        query, ids, score = query[order], ids[order], score[order]
        # A row that stands in several lists is found several times.
        fresh = np.append(True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]))[:len(query)]
        query, ids, score = query[fresh], ids[fresh], score[fresh]
        first = np.arange(len(query)) - np.searchsorted(query, query) <= k
        return [query[first], ids[first], score[first]]

    def run(stored: pa.Table, asked: pa.Table) -> pa.Table:
        held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(stored) and len(asked):
            rows, queries = _matrix(stored["vector"]), _matrix(asked["query"])
            ids, lists = stored["vec_id"].to_numpy(), stored["list"].to_numpy()
            wanted = asked["lists"].combine_chunks()
            owner = np.repeat(np.arange(len(asked)), wanted.value_lengths().to_numpy())
            wanted = wanted.flatten().to_numpy()
            for number in np.unique(lists):
                own, who = np.flatnonzero(lists == number), owner[wanted == number]
                if len(who):
                    parts = [(who[q], ids[own[r]], score) for q, r, score in _nearest_rows(queries[who], rows[own], k + 1)]
                    held = best([np.concatenate((h, *p)) for h, p in zip(held, zip(*parts))])
        query, found, score = held
        return pa.table({"rep": asked["rep"].to_numpy()[query], "vec_id": found, "score": score})

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, boundary: float = 1.05, ratio: float = 1.15,
            recall: float = 0.98) -> DataFrame:
    """The k nearest vectors (Euclidean) of every row of ``vectors`` (vec_id,
    vector) for which ``is_query`` holds, itself left out.

    ``boundary`` is how much farther than the nearest a centroid may be for a
    vector to be replicated to it, ``ratio`` the least such bound for lists to
    search, and ``recall`` the share of true neighbours for which it is raised.
    Returns query_id, rank, vec_id, score.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("vector") == sizes[0])

    # Sorting by a hash first spares most comparisons of whole vectors.
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    folder = work_dir(spark, "posting-lists")
    valid.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= k + 1).select("vec_id", "vector").write.option(
        "compression", "zstd").parquet(f"{folder}/copies")
    copies = spark.read.schema(valid.schema).parquet(f"{folder}/copies")
    lists = min(MOST_LISTS, max(1, sizes[1] // LIST_LENGTH))
    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = copies.where(chance < lists * SAMPLE_PER_LIST / sizes[1]).select("vector").toArrow()["vector"]
    if not len(sample):
        sample = copies.select("vector").limit(1).toArrow()["vector"]
    fitted = CentroidGraph.fit(_matrix(sample), lists)
    graph = spark.sparkContext.broadcast(fitted)

    placed = copies.select("vec_id", "vector", _lists(
        graph, CentroidGraph.holding, F.col("vector"), "array<long>", boundary).alias("lists"))
    placed.write.option("compression", "zstd").parquet(f"{folder}/placed")
    held = spark.read.schema(placed.schema).parquet(f"{folder}/placed")
    filled = held.select(F.explode("lists").alias("list")).groupBy("list").count().toArrow()
    sizes = np.zeros(len(fitted.centroids), dtype=np.int64)
    sizes[filled["list"].to_numpy()] = filled["count"].to_numpy()
    graph = spark.sparkContext.broadcast(replace(fitted, sizes=sizes))
    # A vector stands in at most 8 lists, so these are k + 1 different ones.
    enough = max(LIST_LENGTH, 8 * (k + 1))
    asked = valid.where(is_query).groupBy("vector").agg(F.min("vec_id").alias("rep"))
    ratio = max(ratio, _measured_ratio(graph, held, asked, k, recall, enough))

    # Shelves are searched in parts and blocks whose numbers follow from their sizes.
    shelf = lambda number: F.floor(number / SHELF_LISTS).alias("shelf")
    stored = held.select("vec_id", "vector", F.explode("lists").alias("list")).select("*", shelf(F.col("list")))
    searched = _lists(graph, CentroidGraph.searched, F.col("vector"), "array<array<long>>", ratio, enough)
    busy = asked.select("rep", F.col("vector").alias("query"), F.explode(searched).alias("lists")).select(
        "*", shelf(F.col("lists")[0]))
    parts = stored.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts")).join(
        busy.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("blocks")), "shelf")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = stored.join(parts, "shelf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))).select(
        "shelf", "part", every("blocks").alias("block"), "list", "vec_id", "vector")
    right = busy.join(parts, "shelf").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks"))).select(
        "shelf", every("parts").alias("part"), "block", "rep", "query", "lists")
    keys = ("shelf", "part", "block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _compare(k), "rep long, vec_id long, score double").distinct()
    first = Window.partitionBy("rep").orderBy("score", "vec_id")
    found = found.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= k + 1)

    queries = valid.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").join(asked, "vector").drop("vector")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return queries.join(found, "rep").where(F.col("query_id") != F.col("vec_id")).select(
        "query_id", F.row_number().over(own).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
