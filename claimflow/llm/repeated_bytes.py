"""Exact removal of repeated byte strings, by suffix arrays over shards.

Every byte goes that lies in a string of ``length`` bytes (100) which also starts
earlier: in a document with a smaller doc_id, or further ahead in its own.

1. Each string of that length has an anchor: the place in it whose next bytes
   have the smallest hash. Equal strings have equal anchors, and neighbouring
   strings mostly share theirs. Only anchors that occur more than once matter.
2. The strings of one anchor form a snippet of text. A snippet that occurs as a
   whole earlier is removed as a whole.
3. What is left are different snippets with the same anchor, where a passage
   begins, ends or was edited. They are dealt into shards by anchor. Each shard is
   sorted by a suffix array, and suffixes that share ``length`` bytes with their
   neighbour are repeats of the earliest one.

An anchor with very many different surroundings would make one shard too long; its
strings are grouped by Spark one by one instead.

Texts are UTF-8 bytes, a null text is an empty one. Repeated rows of a document
count as one; rows without a doc_id are left whole and compared with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.fingerprints import mix, powers, runs, span_hashes
from claimflow.llm.suffix_array import common_prefixes, suffix_array
from claimflow.session import work_dir

#: Bytes whose hash chooses an anchor.
ANCHOR = 40
#: Different snippets of one anchor that still go to a shard, and bytes per shard.
MOST_SNIPPETS, SHARD_BYTES = 5_000, 1 << 21
_BLOCK = 1 << 20
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE_BITS = np.uint64(21)


def snippets(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first byte and end of the text's snippets in order.

    Together the snippets hold every string of ``length`` bytes once.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    found = [(np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
    for at in range(0, len(data) - length + 1, _BLOCK):
        codes = _CODES[data[at:at + _BLOCK + length - 1]]
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers(len(codes)), out=sums[1:])
        hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(len(codes), inverse=True)[:len(codes) - ANCHOR + 1])
        # The smallest hash of each string, the first one on a tie.
        least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        width, done = length - ANCHOR + 1, 1
        while done < width:
            step = min(done, width - done)
            least, done = np.minimum(least[:-step], least[step:]), done + step
        place = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        found.append((hashes[place[first]], first + at, last + at + length))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _anchors(length: int):
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([snippets(t or b"", length)[0].view(np.int64) for t in texts.to_pylist()], pa.list_(pa.int64()))

    return run


def _cut_out(length: int):
    """For ``mapInArrow``: (doc_id, text, numbers of snippets) to a row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, columns = [], ([], [], [], [])
                for k, (text, wanted) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist())):
                    anchor, begin, end = (x[np.array(sorted(wanted))] for x in snippets(text, length))
                    data = np.frombuffer(text, dtype=np.uint8)
                    low = int(begin[0])
                    content = span_hashes(_CODES[data[low:int(end[-1])]], begin - low, end - low)
                    rows += [k] * len(begin)
                    for column, values in zip(columns, (anchor.view(np.int64), content.view(np.int64), begin)):
                        column.append(values)
                    columns[3].extend(text[a:b] for a, b in zip(begin.tolist(), end.tolist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), *(pa.array(np.concatenate(c)) for c in columns[:3]),
                     pa.array(columns[3], pa.binary())], names=["doc_id", "anchor", "content", "start", "bytes"])

    return run


def repeats_in_shard(docs: np.ndarray, starts: np.ndarray, texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the places where a string begins that also begins earlier
    in the order of (doc, start)."""
    sizes = np.array([len(t) + 1 for t in texts])
    codes = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    codes[ends - 1] = 0
    owner, inside = np.repeat(np.arange(len(texts)), sizes), np.arange(len(codes)) - np.repeat(ends - sizes, sizes)
    order = suffix_array(codes)
    shared = common_prefixes(codes, order)
    order = order[inside[order] <= sizes[owner[order]] - 1 - length]
    # Groups of equal strings stand together in the suffix order. Suffixes that
    # are too short for a string share less with their neighbours, so none of
    # them stands inside a group.
    group = np.flatnonzero(shared[order] < length)
    group = group if len(group) and group[0] == 0 else np.append(0, group)
    place = np.unique(docs, return_inverse=True)[1][owner[order]] * (1 << 40) + starts[owner[order]] + inside[order]
    first = np.repeat(np.minimum.reduceat(place, group), np.diff(np.append(group, len(place))))
    repeated = np.sort(order[place > first])
    cuts = np.searchsorted(repeated, ends[:-1])
    return [inside[part] for part in np.split(repeated, cuts)]


def _sort_shard(length: int):
    def run(table: pa.Table) -> pa.Table:
        starts = table["start"].to_numpy()
        found = repeats_in_shard(table["doc_id"].to_numpy(), starts, table["bytes"].to_pylist(), length)
        rows, begins, ends = [], [], []
        for k, places in enumerate(found):
            if len(places):
                breaks = np.flatnonzero(np.diff(places) > length)
                rows += [k] * (len(breaks) + 1)
                begins.append(starts[k] + places[np.append(0, breaks + 1)])
                ends.append(starts[k] + places[np.append(breaks, len(places) - 1)] + length)
        flat = lambda x: pa.array(np.concatenate(x) if x else np.empty(0, dtype=np.int64))
        return pa.table({"doc_id": table["doc_id"].take(pa.array(rows, pa.int64())), "start": flat(begins), "end": flat(ends)})

    return run


def _remaining(text: Column, spans: Column) -> Column:
    def run(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.to_pylist(), lists.to_pylist()):
            text, kept, at, count = text or b"", [], 0, 0
            removed_to = -1
            for span in sorted(found or [], key=lambda s: s["start"]):
                if span["start"] > removed_to:
                    kept.append(text[at:span["start"]])
                    count += 1
                at = removed_to = max(removed_to, span["end"])
            kept = b"".join([*kept, text[at:]])
            rows.append((len(text), len(text) - len(kept), count, hashlib.sha256(kept).hexdigest()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    return F.arrow_udf(run, "n_bytes long, n_removed long, n_spans long, kept_sha256 string").asNondeterministic()(
        text.cast("binary"), spans)


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """The bytes to remove, as spans: doc_id, start, end. Spans may overlap."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "repeated-bytes")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text")).where(
        F.length("text") >= length)
    anchors = stored(texts.select("doc_id", F.arrow_udf(_anchors(length), "array<long>")("text").alias("anchors")), "anchors")
    anchors = anchors.select("doc_id", F.posexplode("anchors").alias("number", "anchor"))
    often = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    wanted = stored(anchors.join(often, "anchor").groupBy("doc_id").agg(F.collect_set("number").alias("numbers")), "wanted")
    id_type = dict(texts.dtypes)["doc_id"]
    found = stored(texts.join(wanted, "doc_id").mapInArrow(
        _cut_out(length), f"doc_id {id_type}, anchor long, content long, start long, bytes binary"), "snippets")

    key = ["anchor", "content"]
    first = stored(found.groupBy(*key).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n")), "first")
    whole = found.select(*key, "doc_id", "start", (F.col("start") + F.length("bytes")).alias("end")).join(
        first.where("n > 1"), key).where(F.struct("doc_id", "start") > F.col("first")).select("doc_id", "start", "end")

    variants = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    open_ones = stored(found.join(first.join(variants, "anchor").select(*key, "first.*", "variants"), [*key, "doc_id", "start"]).select(
        "anchor", "doc_id", "start", "bytes", "variants"), "open")
    size = open_ones.where(F.col("variants") <= MOST_SNIPPETS).agg(F.sum(F.length("bytes"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_BYTES + 1)).alias("shard")
    edges = open_ones.where(F.col("variants") <= MOST_SNIPPETS).select(shard, "doc_id", "start", "bytes").groupBy(
        "shard").applyInArrow(_sort_shard(length), f"doc_id {id_type}, start long, end long")

    single = open_ones.where(F.col("variants") > MOST_SNIPPETS).select("doc_id", "start", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.length("bytes") - length + 1), lambda i: F.substring("bytes", i, F.lit(length)))
    ).alias("at", "string")).select("doc_id", (F.col("start") + F.col("at")).alias("start"), "string")
    earliest = single.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    strings = single.join(earliest.where("n > 1"), "string").where(F.struct("doc_id", "start") > F.col("first")).select(
        "doc_id", "start", (F.col("start") + length).alias("end"))
    return stored(whole.unionByName(edges).unionByName(strings), "spans")


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept_sha256 (of the remaining bytes)."""
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    done = _remaining(F.col("text"), F.col("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", done.alias("done")).select(
        "doc_id", "done.*")
