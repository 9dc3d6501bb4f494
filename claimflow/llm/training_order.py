"""Token sequences in training order, as fixed-stride shards.

1. ``pack`` encodes every text, ends it with a separator token and fills
   sequences of a fixed number of tokens, one stream per task.
2. A keyed Feistel permutation gives every sequence a slot in 0 .. N-1. It works
   on the next larger square range; a value that lands outside is permuted again
   until it falls inside (cycle-walking), so no slot is missed or used twice.
3. Shard k holds slots k * shard_rows onward, in order, each sequence in the
   same number of bytes. ``write_shards`` makes one file of each, and
   ``read_shards`` goes through them in sequence from any slot.

The key alone decides where the n-th sequence goes. Which texts share a sequence
depends on how the input is split into tasks, so store the result to train on it
more than once. A null or empty text adds no tokens. Strings of special tokens in
a text are ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimflow.llm.fingerprints import mix
from claimflow.llm.pieces import PieceTable, blocks
from claimflow.session import work_dir

ROUNDS = 6


@lru_cache(maxsize=2)
def _tokens(tokenizer_json: str) -> PieceTable:
    """Token ids of pieces, as the tokenizer encodes each alone."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return PieceTable(lambda pieces: [
        e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)], most=1_000_000)


def encode(tokenizer_json: str, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the text, token ids) in order; a long text may come in parts."""
    table = _tokens(tokenizer_json)
    for block in blocks(table, texts):
        ids = table.take(block.rows)
        ends = np.cumsum(table.offsets[block.rows + 1] - table.offsets[block.rows])
        last = np.flatnonzero(np.diff(block.texts, append=-1))
        begin = 0
        for k, end in zip(block.texts[last].tolist(), ends[last].tolist()):
            yield k, ids[begin:end]
            begin = end


def pack(tokenizer_json: str, separator: int, length: int, stored: str = "<u2"):
    """A function for ``mapInArrow`` from (doc_id, text) to sequences: part and
    seq (the task and its running number), doc_ids and tokens (``length`` little
    endian integers). A task's last sequence is filled up with separators."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq = TaskContext.get().partitionId(), 0
        held, size, ids = [], 0, []

        def full(rows: int) -> pa.RecordBatch:
            nonlocal held, size, ids, seq
            flat = np.concatenate([h for _, h in held])
            ends = np.cumsum([len(h) for _, h in held])
            lists = []
            for k in range(rows):
                low = np.searchsorted(ends, k * length, side="right")
                high = np.searchsorted(ends, min((k + 1) * length, len(flat)), side="left")
                lists.append(list(dict.fromkeys(d for d, _ in held[low:high + 1])))
            if rows * length > len(flat):
                flat = np.concatenate((flat, np.full(rows * length - len(flat), separator)))
            cut = flat[:rows * length].astype(stored).reshape(rows, length)
            batch = pa.RecordBatch.from_arrays(
                [pa.array([part] * rows, pa.int32()), pa.array(np.arange(seq, seq + rows)),
                 pa.array(lists, pa.list_(ids_type)), pa.array([row.tobytes() for row in cut], pa.binary())],
                names=["part", "seq", "doc_ids", "tokens"])
            first = int(np.searchsorted(ends, rows * length, side="right"))
            held = held[first:]
            if held:
                held[0] = (held[0][0], held[0][1][rows * length - int(ends[first]):])
            size, seq = max(0, size - rows * length), seq + rows
            return batch

        for batch in batches:
            ids_type = batch.schema.field(0).type
            ids = batch.column(0).to_pylist()
            texts = [t or "" for t in batch.column(1).to_pylist()]
            before = None
            for k, tokens in encode(tokenizer_json, texts):
                if before is not None and before != k:
                    held.append((ids[before], np.array([separator])))
                    size += 1
                if size >= length * 256:
                    yield full(size // length)
                held.append((ids[k], tokens))
                size += len(tokens)
                before = k
            if before is not None:
                held.append((ids[before], np.array([separator])))
                size += 1
        if size:
            yield full(-(-size // length))

    return run


def permute(values: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. total-1, applied to each value."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key], dtype=np.uint64)))
    out = values.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def _slot(index: Column, total: int, key: int) -> Column:
    def run(values: pa.Array) -> pa.Array:
        return pa.array(permute(values.to_numpy(zero_copy_only=False), total, key))

    return F.arrow_udf(run, "long")(index)


def training_order(docs: DataFrame, tokenizer_json: str, separator: int, length: int = 1024, key: int = 1,
                   shard_rows: int = 16384) -> DataFrame:
    """All texts of ``docs`` (doc_id, text) as token sequences in training order.

    Returns shard, row (within the shard), slot, doc_ids (documents with tokens
    in the sequence) and tokens (2 bytes per token, 4 for larger vocabularies).
    Every partition is one shard, sorted by row, so writing the result makes one
    file per shard.
    """
    spark = docs.sparkSession
    id_type = dict(docs.dtypes)["doc_id"]
    stored = "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"
    packed = docs.select("doc_id", "text").mapInArrow(
        pack(tokenizer_json, separator, length, stored),
        f"part int, seq long, doc_ids array<{id_type}>, tokens binary")
    folder = f"{work_dir(spark, 'sequences')}/packed"
    packed.write.option("compression", "zstd").parquet(folder)
    rows = spark.read.schema(packed.schema).parquet(folder)

    counts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    total = rows.count()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_offset"))
    slot = _slot(F.col("seq") + F.col("_offset"), total, key)
    # One row per task of the first step: at most a few MB.
    placed = rows.join(F.broadcast(offsets), "part").select(slot.alias("slot"), "doc_ids", "tokens")
    shard = F.floor(F.col("slot") / shard_rows).cast("int")
    return placed.select(shard.alias("shard"), (F.col("slot") % shard_rows).cast("int").alias("row"), "slot", "doc_ids",
                         "tokens").repartitionById(max(1, -(-total // shard_rows)), F.col("shard")).sortWithinPartitions(
        "row")


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write the result of ``training_order`` to a new folder, one file per shard.

    Spark's text writer stores the bytes of each sequence as they are, with a line
    end behind, so every sequence takes its length plus one byte. A lost task is
    repeated without leaving half a file.
    """
    ordered.sortWithinPartitions("shard", "row").select("shard", F.col("tokens").cast("string")).write.partitionBy(
        "shard").option("compression", "none").text(path)


def read_shards(path: str, length: int, shard_rows: int, slot: int = 0, stored: str = "<u2") -> Iterator[np.ndarray]:
    """The sequences of ``write_shards`` in training order, from ``slot`` onward.

    Only one sequence is held at a time. ``stored`` is ``<u4`` for vocabularies of
    more than 65,536 tokens.
    """
    files, root = fs.FileSystem.from_uri(path)
    size = length * np.dtype(stored).itemsize
    shard, row = divmod(slot, shard_rows)
    while found := [f for f in files.get_file_info(fs.FileSelector(f"{root}/shard={shard}", allow_not_found=True))
                    if f.is_file and not f.base_name.startswith((".", "_"))]:
        with files.open_input_file(found[0].path) as data:
            data.seek(row * (size + 1))
            while tokens := data.read(size + 1):
                yield np.frombuffer(tokens, dtype=stored, count=length)
        shard, row = shard + 1, 0
