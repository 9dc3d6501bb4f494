"""The Jaccard join, whitening and hard negatives against brute force, on small
made-up tables with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflow.llm import jaccard_join
from claimflow.llm.eigen import leading_eigenpairs
from claimflow.llm.fingerprints import mix
from claimflow.llm.hard_negatives import hard_negatives, sorted_lists, threshold_search
from claimflow.llm.vectors import integer_vectors
from claimflow.llm.whitening import whiten

DOCS = "doc_id long, text string, component string, node string"
VECTORS = "vec_id long, label int, vector array<float>, shard string, rank int"


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies with more and more edits, a chain, a shared line, odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    out = []
    for length in (11, 12, 20, 60, 130, 400):
        base = [word() for _ in range(length)]
        out += [" ".join(base), " ".join(base).upper()]
        out += [_edited(rng, base, edits) for edits in range(1, max(2, length // 20)) for _ in range(3)]
    chain = [word() for _ in range(200)]
    for _ in range(12):
        chain[rng.randrange(200)] = word()
        out.append(" ".join(chain))
    line = " ".join(word() for _ in range(15))
    out += [f"{line} {' '.join(word() for _ in range(rng.randrange(1, 30)))}" for _ in range(60)]
    return out + [None, "", " \t\n", "one", "ONE", "one two", "one  two", "é ü", "É Ü", "a b c " * 500]


def _shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def _groups(sets):
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and shared * 100 >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("part", [None, 300])
def test_similar_groups_equal_brute_force(spark, texts, monkeypatch, part):
    if part:  # small parts: every neighbourhood is split
        monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part)
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], DOCS).repartition(3)
    found = sorted(jaccard_join.similar_groups(docs).collect())
    sets = [_shingle_set(t) for t in texts]
    assert [tuple(r) for r in found] == [(k, len(s), g) for k, (s, g) in enumerate(zip(sets, _groups(sets)))]
    assert len({r.component_id for r in found}) < len(texts) - 20


def test_similar_groups_of_shared_missing_and_no_ids(spark, texts):
    same, other = texts[0], texts[-1]
    docs = spark.createDataFrame([(7, same, "", ""), (7, other, "", ""), (5, same, "", ""), (9, other, "", ""),
                                  (None, same, "", ""), (None, "alone", "", "")], DOCS)
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    one, two = len(_shingle_set(same)), len(_shingle_set(other))
    assert found == {(7, one, 5), (5, one, 5), (None, one, 5), (7, two, 7), (9, two, 7), (None, 1, None)}
    assert jaccard_join.similar_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_sets_at_the_limit_share_a_piece():
    rng = np.random.default_rng(2)
    for size in [*range(9, 80), 127, 128, 500, 5000]:
        for _ in range(20):
            items = np.unique(mix(rng.integers(0, 2 ** 62, size).astype(np.uint64)))
            fewer = items[rng.permutation(len(items))[:-(-len(items) * 9 // 10)]]
            assert np.intersect1d(jaccard_join.pieces(items, 90), jaccard_join.pieces(fewer, 90)).size


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = [(k, int(rng.integers(0, 3)), [float(x) for x in rng.normal(size=6) * [3, 2, 1, 1, .5, 0]]) for k in range(300)]
    rows += [(300 + k, k % 3, rows[k % 2][2]) for k in range(40)]
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6]
    rows += [(400 + k, 1, v) for k, v in enumerate(odd)] + [(500, None, rows[0][2]), (600, 1, [0.0] * 6)]
    return [(*row, "s", 0) for row in rows]


def test_eigenpairs_of_equal_and_missing_values():
    for matrix in (np.eye(5) * 2, np.diag([3.0, 3, 1, 0]), np.zeros((3, 3)), np.ones((6, 6)), np.array([[4.0]])):
        values, rows = leading_eigenpairs(matrix, 4)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12)
        assert np.allclose(rows @ rows.T, np.eye(len(rows)), atol=1e-12)
        assert np.allclose(matrix @ rows.T, rows.T * values, atol=1e-12)


def test_whitening_equals_a_direct_computation(spark, vectors):
    whole = integer_vectors(spark.createDataFrame(vectors, VECTORS).repartition(3))
    found = whiten(whole, 4).toPandas().sort_values(["component", "vec_id"])
    kept = [r for r in vectors if r[2] and len(r[2]) == 6 and None not in r[2] and np.abs(r[2]).max() < 1e9]
    exact = np.floor(np.array([r[2] for r in kept], dtype=np.float32).astype(float) * 256).astype(int)
    fit = np.unique(exact, axis=0)
    values, rows = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(found.n) == {len(fit)} and found.identity_error.max() < 1e-9
    for k in range(4):
        part = found[found.component == k + 1]
        assert part.vec_id.tolist() == sorted(r[0] for r in kept)
        order = np.argsort([r[0] for r in kept])
        direct = ((exact - fit.mean(axis=0)) @ rows[:, -1 - k] / np.sqrt(values[-1 - k]))[order]
        assert np.allclose(part.whitened * np.sign(part.whitened @ direct), direct, atol=1e-9)
        assert part.deviation.tolist() == ((len(fit) * exact - fit.sum(axis=0)) ** 2).sum(axis=1)[order].tolist()
        assert np.allclose(part.explained, values[-1 - k] / values.sum())


def test_whitening_without_variance(spark):
    for rows in ([], [(1, 0, [1.0, 2.0], "", 0)] * 3, [(1, 0, None, "", 0)]):
        assert whiten(integer_vectors(spark.createDataFrame(rows, VECTORS)), 4).count() == 0


def test_hard_negatives_equal_brute_force(spark, vectors):
    table = spark.createDataFrame(vectors, VECTORS).repartition(3)
    found = sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 20 == 0).collect())
    kept = [r for r in vectors if r[1] is not None and r[2] and len(r[2]) == 6 and None not in r[2] and np.abs(r[2]).max() < 1e9]
    exact = np.floor(np.array([r[2] for r in kept], dtype=np.float32).astype(float) * 256).astype(int)
    want = []
    for k, (anchor, label, *_) in enumerate(kept):
        if anchor % 20:
            continue
        scores = exact @ exact[k]
        order = [j for j in sorted(range(len(kept)), key=lambda j: (-scores[j], kept[j][0])) if j != k]
        for p in [j for j in order if kept[j][1] == label][:5]:
            near = [j for j in order if kept[j][1] != label and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            want += [(anchor, kept[p][0], n + 1, kept[j][0], scores[p], scores[j]) for n, j in enumerate(near[:5])]
    assert found == sorted(want) and len(want) > 100
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_the_threshold_ends_a_search_early():
    import pyarrow as pa

    rng = np.random.default_rng(6)
    rows = rng.integers(-1000, 1000, (20_000, 3)).astype(np.int32)
    packed = sorted_lists(pa.table({"shard": [0] * len(rows), "vec_id": np.arange(len(rows)),
                                    "label": np.zeros(len(rows), dtype=np.int64), "vector": list(rows)}))
    lists = np.frombuffer(packed["lists"][0].as_py(), dtype=np.int32).reshape(3, -1)
    anchors = np.array([[5, -3, 1], [0, 0, 2]])
    wide = [np.array([-2 ** 54])] * 2
    windows, scored = threshold_search(np.arange(len(rows)), lambda anchor, found: np.ones(len(found), dtype=bool),
                                       rows, lists, anchors, wide, [-w for w in wide], 5)
    for anchor, found in zip(anchors, windows):
        scores = rows @ anchor
        assert found[0][0].tolist() == np.lexsort((np.arange(len(rows)), -scores))[:5].tolist()
    assert scored < len(rows) / 2
