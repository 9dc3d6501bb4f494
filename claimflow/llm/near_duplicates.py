"""Near-duplicate documents by HyperMinHash sketches, confirmed on full sets.

1. Every text becomes the set of its distinct word shingles and a sketch of
   200 registers. A register keeps the smallest of the set's hash values under
   its own hash function, compressed to a count of leading zeros and a few
   mantissa bits.
2. Documents with equal sets collapse to the smallest id at once, so thousands
   of exact copies cost one row each and never form pairs.
3. Registers are cut into bands. Documents that share a band are candidates:
   first each with the band's smallest document, its leader. Documents of one
   leader that are still in different components then meet in blocks of bounded
   size, which return only the links that connect components. So the rows grow
   with the documents and not with their pairs.
4. A pair's similarity is estimated from its registers, corrected for chance
   collisions, and pairs that come near the limit are decided on the full sets.

Two sets at the limit share no band with a probability of about 1e-7.

Texts without words link with nothing. Every row is judged by its own text. A
row without a doc_id joins the group of an equal set, but links nothing itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.fingerprints import mix, shingles, word_hashes
from claimflow.operators.networks import connected_components
from claimflow.session import work_dir

BANDS, ROWS = 40, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Chance that two different minima give the same register: the leading zeros
#: agree with probability 1/3, then the mantissa bits.
COLLISION = 2.0 ** -MANTISSA_BITS / 3
#: Pairs are dropped unseen only if the estimate is this far below the limit
#: (over six standard deviations of the estimate).
SLACK = 0.2
#: Shingles in one part of a large group; a block compares two parts.
PART_SHINGLES = 1 << 18
_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)).astype(np.uint32)
_XOR, _FACTOR = _SEEDS[:REGISTERS, None], _SEEDS[REGISTERS:, None] | np.uint32(1)


def sketch(items: np.ndarray) -> np.ndarray:
    """Registers (uint16) of a non-empty set of 64-bit fingerprints."""
    values = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(least, ((values[at:at + 512] ^ _XOR) * _FACTOR).min(axis=1), out=least)
    fraction, exponent = np.frexp(least.astype(np.float64) + 0.5)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return ((32 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of pairs of sketches (rows of ``a`` and ``b``)."""
    return ((a == b).mean(axis=1) - COLLISION) / (1 - COLLISION)


def _sketches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, registers = [], [], []
            for text in batch.column(1).to_pylist():
                items = shingles(word_hashes(text or b""), shingle_words)
                sizes.append(len(items))
                if len(items):
                    both = (items.sum(dtype=np.uint64), mix(items ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))
                    keys.append(np.array(both).tobytes())
                    registers.append(sketch(items).tobytes())
                else:
                    keys.append(None)
                    registers.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(registers, pa.binary())], names=["doc_id", "n_shingles", "set_key", "registers"])

    return run


def _shingle_column(shingle_words: int, text: Column) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        sets = [shingles(word_hashes(t or b""), shingle_words).view(np.int64) for t in texts.to_pylist()]
        return pa.array(sets, pa.list_(pa.int64()))

    return F.arrow_udf(run, "array<long>")(text.cast("binary"))


def _estimate_column(a: Column, b: Column) -> Column:
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = [np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS) for x in (left, right)]
        return pa.array(estimate(*sides))

    return F.arrow_udf(run, "double")(a, b)


def _confirmed(pairs: DataFrame, registers: DataFrame, sets: DataFrame, similarity_percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""

    def with_both(rows: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"_{side}")), side)
        return rows

    near = with_both(pairs, registers, "registers").where(
        _estimate_column(F.col("_a"), F.col("_b")) >= similarity_percent / 100 - SLACK).select("a", "b")
    shared = F.size(F.array_intersect("_a", "_b"))
    return with_both(near, sets, "items").withColumn("_shared", shared).where(
        F.col("_shared") * 100 >= (F.size("_a") + F.size("_b") - F.col("_shared")) * similarity_percent
    ).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _connect(similarity_percent: int):
    """For ``applyInArrow``: links between the texts of a block that are similar
    and connect components which are still separate."""

    def run(table: pa.Table) -> pa.Table:
        component = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        part = table["part"].to_numpy()
        within = table["low"][0] == table["high"][0]
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
        sets = table["items"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        distinct, items = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        known = np.zeros(len(distinct), dtype=np.int32)
        src, dst = [], []
        for i in range(len(sizes)):
            others = np.flatnonzero((component[i + 1:] != component[i]) & (within | (part[i + 1:] != part[i]))) + i + 1
            others = others[estimate(registers[others], registers[i]) >= similarity_percent / 100 - SLACK]
            if not len(others):
                continue
            own = items[ends[i] - sizes[i]:ends[i]]
            known[own] = 1
            shared = np.add.reduceat(known[items], ends - sizes)[others]
            known[own] = 0
            for j in others[shared * 100 >= (sizes[i] + sizes[others] - shared) * similarity_percent]:
                if component[j] != component[i]:
                    src.append(i)
                    dst.append(j)
                    component[component == component[j]] = component[i]
        return pa.table({"src": table["node"].take(pa.array(src, pa.int64())),
                         "dst": table["node"].take(pa.array(dst, pa.int64()))})

    return run


def _links_across(stars: DataFrame, component: DataFrame, registers: DataFrame, sets: DataFrame,
                  similarity_percent: int) -> DataFrame:
    """Links that connect different components among the documents of a leader."""
    sizes = registers.select(F.col("doc_id").alias("node"), "n_shingles")
    placed = stars.select(F.col("a").alias("leader"), F.col("b").alias("node")).join(component.join(sizes, "node"), "node")
    mixed = placed.groupBy("leader").agg(
        F.min("component").alias("_first"), F.max("component").alias("_last"),
        F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts")).where("_first < _last").select("leader", "parts")
    rows = placed.drop("n_shingles").join(mixed, "leader").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    for table, column in ((registers, "registers"), (sets, "items")):
        rows = rows.join(table.select(F.col("doc_id").alias("node"), column), "node")
    blocks = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "leader", F.least("part", "_other").alias("low"), F.greatest("part", "_other").alias("high"),
        "part", "node", "component", "registers", "items")
    id_type = dict(component.dtypes)["node"]
    return blocks.groupBy("leader", "low", "high").applyInArrow(
        _connect(similarity_percent), f"src {id_type}, dst {id_type}")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by similar shingle sets.

    Returns per row: doc_id, n_shingles, component_id (the smallest doc_id that
    can be reached over links, itself included) and kept (doc_id is that one).
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = dict(texts.dtypes)["doc_id"]
    sketches = stored(texts.mapInArrow(
        _sketches(shingle_words), f"doc_id {id_type}, n_shingles long, set_key binary, registers binary"), "sketches")

    filled = sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = filled.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("rep"))
    distinct = filled.join(classes.select(F.col("rep").alias("doc_id"), "n_shingles", "set_key"),
                           ["doc_id", "n_shingles", "set_key"]).select("doc_id", "n_shingles", "registers").dropDuplicates(["doc_id"])
    width = 2 * ROWS
    banded = distinct.select("doc_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("registers", i * width + 1, F.lit(width)))
    ).alias("band", "part")).select("doc_id", F.xxhash64("band", "part").alias("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(banded.join(leaders.drop("n"), "bucket"), "members")

    candidates = members.select("doc_id").distinct()
    sets = stored(texts.join(candidates, "doc_id").select(
        "doc_id", _shingle_column(shingle_words, F.col("text")).alias("items")).dropDuplicates(["doc_id"]), "sets")
    registers = distinct.join(candidates, "doc_id")

    stars = stored(members.where("doc_id <> leader").select(
        F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct(), "stars")
    links = stored(_confirmed(stars, registers, sets, similarity_percent), "star-links")
    nodes = candidates.withColumnRenamed("doc_id", "node")
    component = stored(connected_components(nodes, links), "star-components")

    rest = stored(_links_across(stars, component, registers, sets, similarity_percent), "links")
    if not rest.isEmpty():
        component = connected_components(nodes, links.unionByName(rest))

    found = classes.join(component.withColumnRenamed("node", "rep"), "rep", "left").select(
        "n_shingles", "set_key", F.coalesce("component", "rep").alias("component_id"))
    return sketches.drop("registers").join(found, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
