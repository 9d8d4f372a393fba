"""Near-duplicate groups and repeated passages against brute force."""

import collections
import contextlib
import io
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from lapsewatch.llm import countmin, frames, mixing, ngram_join, substring_dedup
from lapsewatch.llm.components import connected_components
from tests.llm.cases import FOLD, SCHEMA, corpus, prose, words


def expected_groups(docs, percent=75):
    sets = []
    for doc in docs:
        w = words((doc[1] or "").translate(FOLD))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    label = [d[0] for d in docs]
    for _ in docs:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return sorted((d[0], len(s), x) for d, s, x in zip(docs, sets, label))


@pytest.mark.parametrize("pairs_up_to", [32, 1])
def test_groups_match_brute_force(spark, monkeypatch, pairs_up_to):
    monkeypatch.setattr(ngram_join, "LIST", pairs_up_to)
    docs = corpus()
    # Chains: each text shares most shingles with the next, the ends share few.
    base = prose("chain", 120).split()
    docs += [(100 + k, " ".join(base[6 * k:6 * k + 80]), None, None, None, None, None, None) for k in range(6)]
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(docs, SCHEMA))
    assert found.columns == [*SCHEMA.replace(",", "").split()[::2], "n_shingles", "component_id"]
    rows = [(r.doc_id, r.n_shingles, r.component_id) for r in found.collect()]
    assert sorted(rows) == expected_groups(docs)


@pytest.mark.parametrize("operator", [ngram_join.near_duplicate_groups, mixing.mix_sources])
def test_no_plan_holds_many_steps(spark, monkeypatch, operator):
    """Spark plans a query anew after each of its stages, so large plans take the driver's memory."""
    joins, written = {}, frames._written

    def count(df, job):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        joins[job] = max(joins.get(job, 0), out.getvalue().count("Join"))

    def counted(df, job):
        count(df, job)
        return written(df, job)

    monkeypatch.setattr(frames, "_written", counted)
    count(operator(spark.createDataFrame(corpus(), SCHEMA)), "result")
    assert max(joins.values()) <= 5, joins


def test_python_gets_few_megabytes_of_text_at_once(spark, monkeypatch):
    limits, written = {}, frames._written

    def noted(df, job):
        limits[job] = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        return written(df, job)

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(frames, "_written", noted)
    ngram_join.one_of_each_group(spark.createDataFrame(corpus(), SCHEMA))
    assert {limits[job] for job in ("shingle_sets", "sketch", "repeated_shingles")} == {"4m"}
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def most_memory(compute):
    """Bytes that ``compute`` takes at its highest, without what the first call imports."""
    compute()
    tracemalloc.start()
    try:
        compute()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_a_task_needs_little_memory_beside_its_hashes():
    hashes = np.random.default_rng(1).integers(0, 2**64, 1 << 19, dtype=np.uint64)
    taken = most_memory(lambda: collections.deque(countmin._partial(np.array_split(hashes, 1000)), 0))
    assert taken < 2.5 * hashes.nbytes
    rows = np.arange(len(hashes)) // 300
    windows = (hashes, hashes >> np.uint64(32), rows, rows, np.arange(len(hashes)) % 300)
    size = sum(x.nbytes for x in windows)
    taken = most_memory(lambda: substring_dedup._decide([windows]))
    assert taken < 3.5 * size


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (prose(f"keep {k}", 60) for k in range(4))
    # A load that was appended twice, with NULL ids, other texts under a used id, and texts without words.
    once = [(1, a, "x"), (2, a + " tail", "x"), (3, b, "x"), (None, c, "x"), (None, c, "y"), (None, d, "x"),
            (None, b, "x"), (3, d[:200], "x"), (4, "", "x"), (None, None, "x"), (5, "one", "x")]
    docs = spark.createDataFrame(once + once, "doc_id long, text string, source string")
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    rows = collections.Counter((r.doc_id, r.text) for r in found.collect())
    assert rows == {(1, a): 1, (3, b): 1, (None, c): 1, (None, d): 1, (3, d[:200]): 1, (4, ""): 2, (None, None): 2,
                    (5, "one"): 1}


def test_passages_match_brute_force(spark):
    docs = corpus()
    first = {}
    for doc in sorted(docs, key=lambda d: d[0]):
        w = words(doc[1])
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), doc[0])
    expected = []
    for doc in docs:
        w = words(doc[1])
        gone = {k for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < doc[0] for k in range(i, i + 13)}
        expected.append((doc[0], len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in found) == sorted(expected)
    assert all((r.text is None) == (dict((d[0], d[1]) for d in docs)[r.doc_id] is None) for r in found)
    untouched = {d[0]: d[1] for d in docs}
    assert all(r.text == untouched[r.doc_id] for r in found if not r.n_removed)


def test_settled_runs_of_copies_have_keys_of_their_own():
    hashes, places = np.full(100, 7, np.uint64), np.zeros(100, np.int64)
    rows = substring_dedup._decide([(hashes, hashes, np.arange(100), np.full(100, 5), places)]).to_pylist()
    keys = [(r["h1"], r["h2"]) for r in rows if r["run"] < 0]
    assert len(keys) == len(set(keys)) == 99


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert ngram_join.near_duplicate_groups(docs).count() == 0
    assert substring_dedup.remove_repeated_passages(docs).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(50, k) for k in range(40, 60)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(21)}, **{k: 40 for k in range(40, 60)}}


def test_a_third_of_all_rows_alike(spark):
    text = prose("hot", 50)
    docs = [(k, text if k % 3 == 0 else prose(k, 30, 5000)) for k in range(300)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    groups = collections.Counter(r.component_id for r in ngram_join.near_duplicate_groups(frame).collect())
    assert groups[0] == 100 and len(groups) == 201
    cut = substring_dedup.remove_repeated_passages(frame).collect()
    assert sum(r.n_removed for r in cut) == 99 * 50
