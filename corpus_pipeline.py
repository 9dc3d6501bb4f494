"""From raw documents to token sequences in training order.

``run`` applies the stages to the documents of a folder. Each stage's result is
stored and reread as the next one's input, so a lost executor never costs more
than the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import decontamination, language, mixing, near_duplicates, training_order
from claimflow.llm.mixing import free_name
from claimflow.llm.queries import tokenizer_json
from claimflow.plans.tables import load
from claimflow.session import work_dir

#: Least posterior probability of a document's language.
LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language known from the labelled ones; texts without
    letters and texts that fit no language better than the others together go.
    Without any labelled document there is nothing to judge by, and all stay."""
    model = language.fit(docs)
    if not model.languages:
        return docs
    found = free_name(docs, "found")
    return docs.withColumn(found, language.identify(spark, model, F.col("text"))).where(
        F.col(f"{found}.score") >= LEAST_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of each pair of
    equal rows. Rows without a doc_id, and different texts under one doc_id, go only
    if they repeat exactly under the same doc_id."""
    content = F.xxhash64("text")
    shared = docs.groupBy("doc_id").agg(F.min(content).alias("least"), F.max(content).alias("most")).where("least < most")
    gone = near_duplicates.near_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    name = free_name(docs, "content")
    return docs.join(gone.join(shared, "doc_id", "left_anti"), "doc_id", "left_anti").withColumn(
        name, content).dropDuplicates(["doc_id", name]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    held = free_name(docs, "held")
    items = decontamination.contained_items(load(spark, sf_dir, "benchmark"), F.col("text"))
    return docs.withColumn(held, items).where(F.size(held) == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    mix, copy = free_name(docs, "mix"), free_name(docs, "copy")
    mixed = mixing.mix_sources(docs, mix)
    return mixed.withColumn(copy, F.explode(F.expr(f"array_repeat(0, {mix}.copies)"))).select(docs.columns)


def write_token_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All texts as fixed-length token sequences in training order."""
    return training_order.training_order(docs, tokenizer_json(), separator=50256)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token sequences", write_token_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the last result."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
