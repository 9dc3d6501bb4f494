"""Corpus operators against brute force, round trips and held-out accuracy, on
small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from claimflow.llm import (decontamination, language, mixing, near_duplicates, posting_lists, queries, repeated_bytes,
                           sentence_spans, token_counts, training_order, url_reputation)
from claimflow.llm.fingerprints import PLAIN_WORDS, word_hashes
from claimflow.llm.suffix_array import common_prefixes, suffix_array
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def _sentence(rng, words=12, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus():
    """Invented texts with copies, edits, a shared passage and odd rows."""
    rng = random.Random(5)
    texts = [" ".join(_sentence(rng) for _ in range(8)) for _ in range(30)]
    passage = " ".join(_sentence(rng) for _ in range(6))
    texts += [texts[3], texts[3], texts[4].replace(texts[4].split()[20], "edited"), texts[5] + " " + passage,
              passage + " " + texts[6], None, "", "  \n", "word", "Word", "é" * 150, "ab" * 200, texts[7] * 40]
    return [(i, t, "en", ["b", "a", None][i % 3], 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_arrays_equal_sorted_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(300):
        codes = rng.integers(0, rng.integers(1, 5) + 1, rng.integers(1, 60))
        text = bytes(codes.astype(np.uint8))
        order = suffix_array(codes)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(codes, order)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix((text[a:], text[b:])))


@pytest.mark.parametrize("most_variants", [5_000, 1])
def test_repeated_bytes_equal_brute_force(docs, corpus, empty, monkeypatch, most_variants):
    monkeypatch.setattr(repeated_bytes, "MOST_SNIPPETS", most_variants)
    seen, want = set(), {}
    for doc, text, *_ in corpus:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[doc] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeated_bytes.remove_repeated_bytes(docs).collect()} == want
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, corpus, empty):
    sets = {}
    for doc, text, *_ in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc] = {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 2).collect()}
    assert found == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("part_shingles", [1 << 18, 700])
def test_a_large_group_of_near_copies_loses_no_link(spark, monkeypatch, part_shingles):
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", part_shingles)
    rng = random.Random(11)
    base, rows = _sentence(rng, 60).split(), []
    for doc in range(150):  # made-up copies, each with a few words of its own
        words = list(base)
        for at in rng.sample(range(60), rng.randint(1, 9)):
            words[at] = f"w{doc % 50}x{at}"
        rows.append((doc, " ".join(words)))
    sets = [{tuple(t.lower().split()[k:k + 2]) for k in range(59)} for _, t in rows]
    group = list(range(150))
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 5
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 2).collect()} == dict(enumerate(group))


def test_repeated_sentences_go_and_first_ones_stay(docs, corpus, empty):
    found = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(docs).collect()}
    passage = corpus[33][1][len(corpus[5][1]) + 1:]
    assert found[5].text == corpus[5][1] and found[33].text.strip() == passage
    assert found[34].text == "" and found[30].text == "" and found[35].text is None
    assert all(found[d].text == corpus[d][1] for d in range(30))
    assert sentence_spans.remove_repeated_spans(empty).count() == 0


def test_passages_without_whole_sentences_go(spark):
    rng = random.Random(8)
    words = lambda n: _sentence(rng, n)[:-1].lower()
    long, inside, across = words(160), words(50), f"{words(18)}. {words(16)}. {words(16)}"
    texts = [long, long.upper(), f"{words(70)} {inside} {words(40)}", f"{words(33)} {inside} {words(90)}",
             f"{words(9)} {across} {words(9)}", f"{words(20)} {across} {words(12)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert found[1] == "" and all(found[d] == texts[d] for d in (0, 2, 4))
    assert len(found[3].split()) <= 123 + 33 and len(found[5].split()) <= 32 + 33
    assert found[3].startswith(texts[3][:100]) and found[3].endswith(texts[3][-300:])


def test_repeated_spans_equal_brute_force(spark, corpus):
    rng = random.Random(21)
    common = [_sentence(rng, rng.randint(1, 6)) for _ in range(12)]
    rows = [(doc, text) for doc, text, *_ in corpus]
    rows += [(100 + k, " ".join(rng.choices(common, k=rng.randint(1, 9)))) for k in range(60)]
    rows += [(7, rows[3][1]), (7, rows[9][1]), (8, rows[8][1]), (None, rows[3][1]), (None, "Twice here. " * 4)]
    holders = {}
    keys = lambda text: sentence_spans.span_keys((text or "").encode(), 2).tolist()
    for doc, text in rows:
        if doc is not None:
            for key in keys(text):
                holders[key] = min(doc, holders.get(key, doc))
    want = []
    for doc, text in rows:
        data = (text or "").encode()
        first, at = sentence_spans.sentence_words(data)
        words = word_hashes(data, PLAIN_WORDS)
        gone, seen = set(), set()
        if doc is not None:
            for key, a, b in zip(keys(text), *sentence_spans.spans(first, words, 2)):
                if holders[key] < doc or key in seen:
                    gone |= set(range(a, b))
                seen.add(key)
        edges = [*at.tolist(), len(data)]
        kept = data[:edges[0]] + b"".join(data[edges[k]:edges[k + 1]] for k in range(len(at)) if k not in gone)
        want.append((doc, None if text is None else kept.decode()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = [(r.doc_id, r.text) for r in sentence_spans.remove_repeated_spans(docs).collect()]
    order = lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    assert sorted(found, key=order) == sorted(want, key=order)


def test_short_repeated_sentences_go(spark):
    texts = ["One text. Read more here. All rights reserved.", "Another one. Read more here. All rights reserved.",
             "Read more here. A third text."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_sentences, r.n_removed) for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert found == {0: (texts[0], 3, 0), 1: ("Another one. ", 3, 2), 2: (texts[2], 2, 0)}


def test_items_are_found_in_long_documents(spark, docs, corpus, empty):
    item = " ".join(corpus[7][1].split()[5:40])
    items = spark.createDataFrame([(1, item.upper()), (2, None), (3, ""), (4, "word"), (5, "not in any text of these")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(7, 1), (42, 1), (38, 4), (39, 4)}
    assert decontamination.contaminated(docs, items.limit(0)).count() == decontamination.contaminated(empty, items).count() == 0


def test_the_mix_meets_its_targets(spark, empty):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 90), "en", rng.choice(["a", "a", "a", "b", "c", None]), 1, "x") for i in range(1500)]
    rows.append((2000, None, None, "only empty", 1, "x"))
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).select("source", "mix.*").collect()
    total = sum(r.size for r in mixed)
    sources = {r.source: (r.source_size, r.target) for r in mixed}
    assert abs(sum(t for _, t in sources.values()) - 1.5 * total) < 1e-6 * total
    for source, (size, target) in sources.items():
        taken = sum(r.size * r.copies for r in mixed if r.source == source)
        assert abs(taken - target) <= 90 and target <= 2 * size
    assert all(r.copies <= 2 for r in mixed) and mixing.mix_sources(empty).count() == 0


def test_every_prefix_counts_as_the_library_does():
    text = queries.tokenizer_json()
    library, counter = Tokenizer.from_str(text), token_counts.PrefixCounter(text)
    rng = random.Random(3)
    parts = ["'s", "'re", " ", "  ", "\n", "é", "中", "12", "½", "!?", "the", " and", "😀", "xxxx"]
    for _ in range(200):
        sample = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        want = [len(library.encode(sample[:i + 1], add_special_tokens=False)) for i in range(len(sample))]
        assert counter.prefixes(sample).tolist() == want
        assert counter.totals([sample, sample + "<|endoftext|>"]).tolist() == [(want or [0])[-1], (want or [0])[-1] + 1]


def test_sequences_hold_all_texts_in_a_full_order(docs, corpus, empty):
    text = queries.tokenizer_json()
    rows = training_order.training_order(docs, text, 50256, length=64, shard_rows=50).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert all(r.slot == r.shard * 50 + r.row and len(r.tokens) == 128 for r in rows)
    by_slot = {r.slot: np.frombuffer(r.tokens, dtype="<u2") for r in rows}
    slots = training_order.permute(np.arange(len(rows)), len(rows), 1)
    stream = np.concatenate([by_slot[s] for s in slots.tolist()])
    library, texts = Tokenizer.from_str(text), []
    for part in np.split(stream, np.flatnonzero(stream == 50256)):
        texts.append(library.decode(part[part != 50256].tolist()))
    assert sorted(t for t in texts if t) == sorted(t for _, t, *_ in corpus if t)
    assert training_order.training_order(empty, text, 50256).count() == 0


def test_shards_are_read_from_any_slot(spark, docs, empty, tmp_path):
    ordered = training_order.training_order(docs, queries.tokenizer_json(), 50256, length=64, shard_rows=50)
    want = [r.tokens for r in sorted(ordered.collect(), key=lambda r: r.slot)]
    folder = str(tmp_path / "shards")
    training_order.write_shards(ordered, folder)
    assert len(want) > 150
    for slot in (0, 1, 49, 50, 117, len(want) - 1, len(want)):
        read = [row.tobytes() for row in training_order.read_shards(folder, 64, 50, slot)]
        assert read == want[slot:]
    training_order.write_shards(training_order.training_order(empty, queries.tokenizer_json(), 50256), str(tmp_path / "none"))
    assert list(training_order.read_shards(str(tmp_path / "none"), 1024, 16384)) == []


def test_nearest_vectors_reach_the_recall_and_break_ties(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16))
    vectors[1000:1300] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] + [1.0] * 15), (9400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = {}
    for r in posting_lists.nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query in range(0, 3000, 100):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), apart)) if i != query][:10]
        hits += len(set(best) & set(found[query]))
    assert len(found) == 30 and hits / 300 >= 0.9
    assert found[1100] == [5, *range(1000, 1009)]
    assert posting_lists.nearest(table.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_reach_the_recall_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "LIST_LENGTH", 16)
    vectors = np.random.default_rng(6).normal(size=(9600, 24))  # 600 lists
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = {}
    for r in posting_lists.nearest(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = sum(len(found[q] & set(((vectors - vectors[q]) ** 2).sum(1).argsort()[1:11].tolist())) for q in range(0, 9600, 50))
    assert hits / 1920 >= 0.95


def test_a_query_goes_to_a_shelf_once_however_many_lists_it_searches():
    vectors = np.random.default_rng(8).normal(size=(2000, 12))
    graph = posting_lists.CentroidGraph.fit(vectors, 100)
    for shelves in graph.searched(vectors[:5], 1e9, 512):
        assert len(shelves) == -(-100 // posting_lists.SHELF_LISTS)
        assert np.concatenate(shelves).tolist() == list(range(100))


def test_a_vector_alone_in_its_list_searches_others():
    vectors = np.random.default_rng(9).normal(size=(400, 12))
    graph = posting_lists.CentroidGraph(vectors, np.empty((400, 0), np.int64), np.ones(400, np.int64))
    assert [sum(map(len, shelves)) for shelves in graph.searched(vectors[:5], 1, 88)] == [88] * 5


def test_rules_come_first_and_hosts_by_their_record(spark):
    urls = ["https://WWW.Example.com/en/a?x", "http://example.com/en/b#c", "http://a.example.com/de/", "no url", None,
            "https://shop.com", "http://bad.example.org/x/y", "http://new.example.org/"]
    rows = [(i, u) for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://bad.example.org/{i}") for i in range(60)] + [(300 + i, f"http://ok.org/{i}") for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    outcomes = pages.where("page_id >= 100").select("page_id", (F.col("page_id") < 300).alias("bad"))
    found = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes, queries.URL_RULES).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(6)] == [
        ("www.example.com", "/en/a", "www.example.com/en/"), ("example.com", "/en/b", "example.com/en/"),
        ("a.example.com", "/de/", "com/"), ("", "", None), ("", "", None), ("shop.com", "", None)]
    assert [found[i].verdict for i in (0, 1, 2, 6, 300)] == ["allow", "block", "allow", "block", "allow"]
    assert url_reputation.judge_urls(pages, outcomes.limit(0), {}).where("verdict <> 'allow'").count() == 0


def test_languages_are_right_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang IS NOT NULL")
    right, count = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert count > 100 and right >= 0.95


def test_texts_without_letters_have_no_language(spark, docs, empty):
    model = language.fit(docs)
    found = {r.doc_id: r.found.lang_pred for r in docs.select(
        "doc_id", language.identify(spark, model, F.col("text")).alias("found")).collect()}
    assert found[0] == "en" and found[35] == found[36] == found[37] == "und"
    assert language.fit(empty).languages == []


@pytest.mark.parametrize("text", ["²", "½ 12", "Ⅷ", "_", "!?", "٣"])
def test_numbers_and_marks_are_no_letters(spark, docs, text):
    row = spark.createDataFrame([(text,), (text + "ñ",)], "text string")
    found = row.select(language.identify(spark, language.fit(docs), F.col("text")).alias("found")).collect()
    assert found[0].found == ("und", 0.0) and found[1].found.lang_pred == "en"


def test_stages_keep_clean_documents_and_foreign_columns(spark, docs, corpus):
    taken = ["_found", "_text", "_held", "_mix", "_rate", "_copy"]
    named = docs.where("doc_id < 30").select("*", *[F.lit(n).alias(n) for n in taken])
    unlabelled = named.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unlabelled, "").count() == 30
    assert corpus_pipeline.identify_language(spark, named, "").columns == named.columns
    shared_id = named.where("doc_id IN (3, 9)").withColumn("doc_id", F.lit(5).cast("long"))
    left = corpus_pipeline.drop_near_duplicates(spark, named.where("doc_id <> 9").union(shared_id), "")
    assert left.columns == named.columns and {corpus[k][1] for k in range(30)} == {r.text for r in left.collect()}
    mixed = corpus_pipeline.mix_sources(spark, named, "")
    assert mixed.columns == named.columns and {r["_rate"] for r in mixed.collect()} == {"_rate"}
    assert mixing.mix_sources(named).columns == [*named.columns, "mix"]


def test_the_pipeline_survives_odd_and_empty_tables(spark, docs, empty, tmp_path):
    odd = docs.unionByName(docs.where("doc_id < 3")).unionByName(docs.where("doc_id = 9").withColumn("doc_id", F.lit(None).cast("long")))
    for name, table in (("odd", odd), ("empty", empty)):
        folder = str(tmp_path / name)
        table.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, "five words of no text")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        result = corpus_pipeline.run(spark, folder)
        assert (result.count() > 0) == (name == "odd")
