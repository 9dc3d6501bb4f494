"""Every operator applied to the tables of a folder, one row per document, page
or hit."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import (decontamination, jaccard_join, language, mixing, near_duplicates, posting_lists,
                           repeated_bytes, sentence_spans, token_counts, training_order, url_reputation, vectors, whitening)
from claimflow.plans.tables import load

#: URLs that are always allowed or blocked, by host and path; the longest wins.
URL_RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block",
}
#: Tokens that fit the context of the smallest model trained on the corpus.
CONTEXT = 1024


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's text; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of an earlier place?"""
    return repeated_bytes.remove_repeated_bytes(load(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used? A page's outcome is bad if the document that its
    URL numbers is labelled toxic or of low quality."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    labels = load(spark, data_dir, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    number = F.expr("try_cast(regexp_extract(url, '://[^/]*/[a-z]+/([0-9]+)', 1) AS BIGINT)")
    outcomes = pages.select("page_id", number.alias("doc_id")).join(labels, "doc_id")
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents say nearly the same, by their two-word shingles?"""
    return near_duplicates.near_duplicates(load(spark, data_dir, "documents"), shingle_words=2)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages seen earlier?"""
    return sentence_spans.remove_repeated_spans(load(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as token sequences in the order in which a model reads them."""
    return training_order.training_order(load(spark, data_dir, "documents"), tokenizer_json(), separator=50256)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return posting_lists.nearest(vectors, F.col("vec_id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items?"""
    return decontamination.contaminated(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words does the mix take from each document?"""
    mixed = mixing.mix_sources(load(spark, data_dir, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens has each document, and does it fit the context?"""
    return token_counts.count_tokens(load(spark, data_dir, "documents"), tokenizer_json(), CONTEXT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.fit(docs.where(~held_out))
    found = language.identify(spark, model, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least nine tenths of their three-word sequences?"""
    return jaccard_join.similar_groups(load(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    rows = load(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return whitening.whiten(vectors.integer_vectors(rows), 4)
