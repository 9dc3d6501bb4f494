"""Mixing sources to target weights, with DataFrame functions only.

Words are summed per source, each source gets a target, and target / size is its
repetition rate. A document is taken floor(rate) times plus one more copy with a
probability of the rate's fraction. The draw is seeded by a hash of doc_id: a
document gets the copy if it lies within the first part of its source's hash
order, and that part is measured in words. So every document has the same chance,
reruns agree, and a source's total comes out close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.session import work_dir

#: The first bits of the hash divide a source into 65,536 parts. Words are summed
#: per part, so no task ever sorts the documents of a source.
PART_BITS = 16
#: Most sources whose rates are broadcast; a longer table is joined by shuffle.
BROADCAST_SOURCES = 100_000


def count_words(text: Column) -> Column:
    """Runs of characters other than space and ASCII control characters 9 to 13
    (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order (null last) take the weights in turn and divide
    ``share`` times all words by weight. No target passes ``most`` times its
    source's size; what a source cannot take goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    capped = sizes.withColumn("_weight", turn).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their cap in order of cap / weight. A level (words per unit
    # of weight) is right for the first source that it leaves below its cap.
    by_level = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").isNull(), "source")
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everywhere) * F.lit(float(share))
             - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    levels = capped.withColumn("_level", level).withColumn(
        "_final", F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))).over(everywhere))
    return levels.select("source", "source_size", F.when(
        F.col("_final").isNull(), F.col("_cap")).otherwise(
        F.least(F.col("_cap"), F.col("_final") * F.col("_weight"))).alias("target"))


def source_rates(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                 most: float = 2.0) -> DataFrame:
    """One row per source: source, source_size, target, whole (copies that every
    document gets) and last_part (documents up to this part of the hash order get
    one more). Documents of a source without any words are taken once."""
    parts = docs.select("source", _part(F.col("doc_id")).alias("part"), count_words(F.col("text")).alias("size")).groupBy(
        "source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part")
    middle = F.sum("words").over(earlier) - F.col("words") / 2
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rates = targets.withColumn("rate", rate).withColumnRenamed("source", "_source")
    return parts.withColumn("middle", middle).join(rates, F.col("source").eqNullSafe(F.col("_source"))).groupBy(
        "source", "source_size", "target", F.floor("rate").cast("int").alias("whole")).agg(
        F.coalesce(F.max(F.when(F.col("middle") < (F.col("rate") - F.floor("rate")) * F.col("source_size"), F.col("part"))),
                   F.lit(-1)).alias("last_part"))


def _part(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - PART_BITS)


def free_name(rows: DataFrame, name: str) -> str:
    """``name`` behind as many underscores as make it differ from every column."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def mix_sources(docs: DataFrame, name: str = "mix", **policy) -> DataFrame:
    """Add to every row of ``docs`` (doc_id, text, source) a struct column with
    its size in words, source_size, target and the copies that the mix takes.
    ``policy`` is passed to ``source_rates``."""
    spark, folder = docs.sparkSession, f"{work_dir(docs.sparkSession, 'mixing')}/rates"
    rates = source_rates(docs, **policy)
    rates.write.parquet(folder)
    stored = spark.read.schema(rates.schema).parquet(folder)
    rate = free_name(docs, "rate")
    table = stored.select(F.struct(*stored.columns).alias(rate))
    if stored.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    extra = F.when(_part(F.col("doc_id")) <= F.col(f"{rate}.last_part"), 1).otherwise(0)
    mix = F.struct(count_words(F.col("text")).alias("size"), f"{rate}.source_size", f"{rate}.target",
                   (F.col(f"{rate}.whole") + extra).alias("copies"))
    return docs.join(table, F.col("source").eqNullSafe(F.col(f"{rate}.source"))).select(*docs.columns, mix.alias(name))
