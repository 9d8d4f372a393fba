"""Nearest vectors, whitening and periodic runs against brute force."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import nearest_vectors, periodic_runs, whitening
from tests.llm.cases import words

SCHEMA = "vec_id long, embedding array<float>, n string, row string"


def vectors():
    """Made-up vectors: copies, multiples, odd lengths, NULLs, zeros and entries that aren't finite."""
    rng = np.random.default_rng(3)
    v = [rng.normal(size=6).astype(np.float32).tolist() for _ in range(90)]
    v += [v[0]] * 30 + [[2 * x for x in v[1]], [-x for x in v[2]], [0.0] * 6, None, [], [1.0, None, 2.0, 3.0, 4.0, 5.0],
                       [math.nan] * 6, [math.inf] + [1.0] * 5, [1.0, 2.0], [2.0, 1.0], [3e38] * 6, [1e-45] * 6]
    return [(k, x, "kept", "r") for k, x in enumerate(v)] + [(7, v[7], "kept", "r")]


def usable(rows):
    return [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]


@pytest.mark.parametrize("block, tile", [(1024, (256, 4096)), (16, (3, 7))])
def test_nearest_match_brute_force(spark, monkeypatch, block, tile):
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", block)
    monkeypatch.setattr(nearest_vectors, "TILE", tile)
    rows = vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors.nearest_vectors(table.where("vec_id % 4 = 0"), table, 5).collect()
    known = [(i, np.array(np.float32(v), float)) for i, v, *_ in usable(rows) if any(v)]
    expected = []
    for q, a in known:
        if q % 4 == 0:
            near = sorted((-round(float((a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum()))), 12), i)
                          for i, b in known if i != q and len(a) == len(b))
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(near[:5], 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 12)) for r in found) == sorted(expected)


def test_whitening_matches_numpy(spark):
    rows = [r for r in vectors() if not (r[1] and r[1][0] and abs(r[1][0]) > 1e30)] + [(500, [3e38] * 6, "kept", "r")]
    found = whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA), 4)
    assert found.columns == ["vec_id", "embedding", "row", "n", "deviation", "whitened", "explained", "identity_error"]
    found = found.collect()
    kept = [r for r in usable(rows) if len(r[1]) == 6 and r[0] != 500]
    assert sorted(r.vec_id for r in found) == sorted(r[0] for r in kept)
    x = np.unique(np.floor(256 * np.array([np.float32(r[1]) for r in kept], float)).astype(int), axis=0)
    centred = x - x.mean(0)
    variance, component = np.linalg.eigh(centred.T @ centred / len(x))
    for r in found:
        own = np.floor(256 * np.array(r.embedding)).astype(int)
        assert r.n == len(x) and r.deviation == ((len(x) * own - x.sum(0)) ** 2).sum() and r.identity_error < 1e-9
        values = (own - x.mean(0)) @ component[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
        assert np.allclose(np.abs(values), np.abs(r.whitened))
        assert np.allclose(r.explained, variance[::-1][:4] / variance.sum())


def test_whitening_of_equal_and_missing_variances(spark):
    # A cross of points: two components of equal variance, none on the third dimension.
    cross = [[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0, 5.0], [0.0, -1.0, 5.0]]
    table = spark.createDataFrame([(k, v) for k, v in enumerate(cross)], "vec_id long, embedding array<double>")
    found = whitening.whiten_vectors(table).collect()
    w = np.array([r.whitened for r in found])
    assert w.shape == (4, 2) and np.allclose(w.T @ w / 4, np.eye(2)) and np.allclose(found[0].explained, 0.5)
    single = whitening.whiten_vectors(table.where("vec_id = 0")).collect()
    assert [(r.n, r.deviation, r.whitened) for r in single] == [(1, 0, [])]


def test_exact_polynomial_and_sums(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-2**61, 2**61, (50, 5))
    exact = x.astype(object).T @ x.astype(object)
    assert (whitening.exact_scatter(x) == exact).all()
    # Faddeev-LeVerrier in whole numbers; the second matrix needs pivots.
    for m in (exact, np.array([[2, 0, 1], [0, 3, 0], [1, 0, 2]], object)):
        c, power = [1], np.zeros_like(m)
        for k in range(1, len(m) + 1):
            power = m @ power + c[-1] * m if k > 1 else m.copy()
            c.append(-int(np.trace(power)) // k)
        assert whitening.characteristic_polynomial(spark, m) == c


def expected_runs(w):
    found = {}
    for q in range(1, len(w) // 2 + 1):
        start = None
        for i in range(len(w) - q + 1):
            if i + q < len(w) and w[i] == w[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(12, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive(rng):
    w = []
    while len(w) < rng.randrange(90):
        unit = [rng.choice("abcé") for _ in range(rng.randrange(1, 14))]
        w += (unit * rng.randrange(1, 9))[:rng.randrange(1, 70)]
    return rng.choice([" ", "\n", " \t"]).join(w)


def test_runs_match_brute_force(spark):
    rng = random.Random(7)
    texts = [repetitive(rng) for _ in range(600)] + [None, "", " \n ", "x " * 40, "one", "x " * 20000, "a b\n" * 6]
    texts += [" ".join("ab"[bin(k).count("1") % 2] for k in range(300))]
    docs = [(k, t, "kept", "r") for k, t in enumerate(texts)] + [(0, texts[0], "kept", "r")]
    table = spark.createDataFrame(docs, "doc_id long, text string, runs string, row string")
    found = periodic_runs.collapse_runs(table)
    assert found.columns == ["doc_id", "text", "row", "n_words", "runs", "collapsed"]
    rows = found.collect()
    assert len(rows) == len(docs)
    for r in rows:
        w = words(r.text)
        runs = [(0, 20000, 1)] if len(w) == 20000 else expected_runs(w)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r.n_words == len(w) and [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(x for i, x in enumerate(w) if i not in gone)


def test_a_long_text_of_one_word_stays_linear():
    text = pa.array(["x " * 300_000 + "y " + "| | | | |\n" * 20_000])
    _, runs, collapsed = periodic_runs._compute(text)
    assert [tuple(r.values()) for r in runs[0].as_py()] == [(0, 300_000, 1), (300_001, 100_000, 1)]
    assert collapsed[0].as_py() == "x y |"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors.nearest_vectors(none, none).count() == 0
    assert whitening.whiten_vectors(none).count() == 0
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
