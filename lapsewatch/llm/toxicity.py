"""A convolutional text classifier for toxic documents, trained on every labelled text.

Words become sums of hashed embeddings, filters of several widths slide over
them, and each filter's largest value in the document feeds a logistic
output. Thresholds are calibrated for each language, which is guessed from
the text itself.

Training passes over the texts in parallel: each task refines a copy of the
weights on its share of them, and the changes are averaged after each pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import staged
from lapsewatch.llm.words import hashed, slices, text_bytes, words

BUCKETS = 1 << 18
SIZE = 8
FILTERS = 6
WIDTHS = (1, 2, 3)
EPOCHS = 4
# Labelled texts that one task learns from at least, if there are so many: few would teach it too little.
SHARE = 10_000
# What the tasks found is added up in so many parts.
PARTS = 32
# Raw scores count in steps of this size, up to 30 either way, when thresholds are chosen.
STEP = 1 / 128
# Bytes of a word's beginning that have an embedding of their own, for compounds and inflections.
STEMS = (4, 6)
# Calibrated scores put each language's threshold here.
THRESHOLD = 0.7


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """First word of each row, and per word the embedding rows of its hash and its stems."""
    w = words(column, fold=True, letters=True)
    _, data = text_bytes(column)
    found = [w.hash]
    for k, n in enumerate(STEMS):
        found.append(hashed(data, w.start, np.minimum(w.end, w.start + n), fold=True) + np.uint64(k + 1))
    return w.first, (np.stack(found, 1) % np.uint64(BUCKETS)).astype(np.int32)


def _log_odds(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How much more often documents of label 1 have each embedding row, smoothed.

    ``counts`` has the documents with each row, ``totals`` all documents, of labels 0 and 1.
    """
    shares = counts / np.maximum(1, totals)[:, None]
    rare = 4 / max(8, totals.sum())
    return np.log((shares[1] + rare) / (shares[0] + rare)).astype(np.float32)


@dataclass
class ToxicityModel:
    """Embeddings, filters by width and offset, output weights, and languages with thresholds."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    languages: list[str]
    language_words: np.ndarray
    thresholds: np.ndarray

    def pooled(self, first: np.ndarray, rows: np.ndarray, places: bool = False) \
            -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest value in every document (0 at least).

        With ``places`` also the word where it begins, which only training needs; else -1.
        """
        docs, total = len(first) - 1, len(WIDTHS) * FILTERS
        best, at = np.zeros((docs, total), np.float32), np.full((docs, total), -1)
        full = np.flatnonzero(np.diff(first))
        if not len(full):
            return best, at
        x = self.embeddings[rows].sum(1)
        doc = np.repeat(np.arange(docs), np.diff(first))
        for k, (width, f) in enumerate(zip(WIDTHS, self.filters)):
            y = x @ f[0]
            for o in range(1, width):
                # A window that runs over the document's end sees nothing there.
                same = doc[o:] == doc[:-o]
                y[:-o][same] += x[o:][same] @ f[o]
            top = np.maximum.reduceat(y, first[full], axis=0)
            cols = slice(k * FILTERS, (k + 1) * FILTERS)
            best[full, cols] = np.maximum(top, 0)
            for c in range(FILTERS if places else 0):
                hits = np.flatnonzero(y[:, c] == best[doc, k * FILTERS + c])
                at[doc[hits], k * FILTERS + c] = hits
        return best, at

    def raw(self, first: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Each document's score before calibration."""
        return self.pooled(first, rows)[0] @ self.output[:-1] + self.output[-1]

    def language(self, first: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The number of each document's likeliest language, from its words alone."""
        sums = np.zeros((len(rows) + 1, len(self.languages)))
        np.cumsum(self.language_words[rows[:, 0]], axis=0, out=sums[1:])
        return (sums[first[1:]] - sums[first[:-1]]).argmax(1)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Calibrated scores from 0 to 1; a language's threshold lies at ``THRESHOLD``."""
        out = []
        for start, stop in slices(column):
            first, rows = features(column.slice(start, stop - start))
            raw = self.raw(first, rows)
            shift = np.log(THRESHOLD / (1 - THRESHOLD)) - self.thresholds[self.language(first, rows)]
            out.append(1 / (1 + np.exp(-np.clip(raw + shift, -30, 30))))
        return np.concatenate(out).astype(np.float64) if out else np.zeros(0)


def _best_threshold(counts: np.ndarray, start: float) -> float:
    """The middle of the gap that separates the labels with fewest errors; ``start`` without both.

    ``counts`` has the documents of labels 0 and 1 at each step of the raw score.
    """
    if not counts.sum(1).all():
        return start
    found = np.flatnonzero(counts.sum(0))
    clean, toxic = counts[:, found]
    raw = found * STEP - 30
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate(([raw[0] - 1], raw, [raw[-1] + 1]))
    return float(edges[best[len(best) // 2]:][:2].mean())


def _labelled(batches: Iterator[pa.RecordBatch], languages: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Features, labels and language numbers (-1: none) of labelled texts, a few at a time."""
    for batch in batches:
        texts, label = batch.column("text"), batch.column("toxic").to_numpy().astype(np.int64)
        lang = pc.index_in(batch.column("lang"), pa.array(languages, pa.string())).fill_null(-1).to_numpy()
        for start, stop in slices(texts):
            yield *features(texts.slice(start, stop - start)), label[start:stop], lang[start:stop]


def _summed(rows: DataFrame, measure: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of the flat arrays that ``measure`` makes from the rows of each task."""
    schema = "part int, sums binary"

    def batch(part: int, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([sums.astype(np.float32).tobytes()], pa.binary())],
                               ["part", "sums"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sums in enumerate(np.array_split(measure(batches), PARTS)):
            yield batch(part, sums)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for found in batches:
            for part, sums in zip(found.column("part").to_pylist(), found.column("sums")):
                total[part] = total.get(part, 0) + np.frombuffer(sums.as_buffer(), np.float32).astype(np.float64)
        yield from (batch(part, sums) for part, sums in total.items())

    parts = rows.mapInArrow(measured, schema).repartition(PARTS, "part").mapInArrow(added, schema)
    found = {r["part"]: np.frombuffer(r["sums"], np.float32) for r in staged(parts, "toxicity_sums").collect()}
    return np.concatenate([found[part] for part in range(PARTS)])


def _refine(model: ToxicityModel, first: np.ndarray, rows: np.ndarray, label: np.ndarray, weight: np.ndarray,
            rate: float, rng: np.random.Generator) -> None:
    """Improve the weights of ``model`` in place with a few texts, in small random batches."""
    for batch in np.array_split(rng.permutation(len(label)), max(1, len(label) // 32)):
        take = np.concatenate([np.arange(first[d], first[d + 1]) for d in batch])
        begin = np.concatenate([[0], np.cumsum(np.diff(first)[batch])])
        best, at = model.pooled(begin, rows[take], places=True)
        wrong = (1 / (1 + np.exp(-(best @ model.output[:-1] + model.output[-1]))) - label[batch]) * weight[label[batch]]
        back = wrong[:, None] * model.output[:-1]
        model.output -= rate * np.append(best.T @ wrong, wrong.sum()).astype(np.float32) / len(batch)
        for k, (width, f) in enumerate(zip(WIDTHS, model.filters)):
            for c in range(FILTERS):
                d = np.flatnonzero(at[:, k * FILTERS + c] >= 0)
                p, g = at[d, k * FILTERS + c], (back[d, k * FILTERS + c] * rate).astype(np.float32)
                for o in range(width):
                    inside = p + o < begin[d + 1]
                    seen = rows[take[p[inside] + o]]
                    x = model.embeddings[seen].sum(1)
                    np.add.at(model.embeddings, seen, -(g[inside, None] * f[o, :, c])[:, None, :])
                    f[o, :, c] -= g[inside] @ x / len(batch)


def _initial(rows: DataFrame, languages: list[str], totals: np.ndarray) -> ToxicityModel:
    """Weights before training; embeddings start from what single words tell about the label."""
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen = np.zeros((2 + len(languages), BUCKETS), np.float32)
        for first, words_, label, lang in _labelled(batches, languages):
            doc = np.repeat(np.arange(len(label)), np.diff(first))
            once = np.unique(doc[:, None] * BUCKETS + words_)
            np.add.at(seen, (label[once // BUCKETS], once % BUCKETS), 1)
            known = lang[doc] >= 0
            np.add.at(seen, (2 + lang[doc[known]], words_[known, 0]), 1)
        return seen.ravel()

    counts = _summed(rows, count).reshape(-1, BUCKETS)
    known = counts[2:].T + np.float32(0.1)
    rng = np.random.default_rng(7)
    scale = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    embeddings = scale(BUCKETS, SIZE)
    embeddings[:, 0] = _log_odds(counts[:2], totals) / (1 + len(STEMS))
    filters = [scale(w, SIZE, FILTERS) for w in WIDTHS]
    for f in filters:
        f[0, 0] += 0.5
    output = np.append(np.full(len(WIDTHS) * FILTERS, 0.2), -2.0).astype(np.float32)
    return ToxicityModel(embeddings, filters, output, languages, np.log(known / known.sum(0)), np.zeros(len(languages)))


def _train_once(rows: DataFrame, model: ToxicityModel, weight: np.ndarray, epoch: int) -> None:
    """One pass over all texts: every task refines a copy of ``model``, which then takes their mean change.

    An embedding takes the mean of the tasks that met its words, so words of few texts count in full.
    """
    shared = rows.sparkSession.sparkContext.broadcast((model.embeddings, model.filters, model.output))

    def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        before = shared.value
        own = ToxicityModel(before[0].copy(), [f.copy() for f in before[1]], before[2].copy(), [], None, None)
        rng, n = np.random.default_rng(epoch), 0
        for first, words_, label, _ in _labelled(batches, []):
            _refine(own, first, words_, label, weight, 0.05 / (1 + epoch), rng)
            n += len(label)
        change = own.embeddings - before[0]
        return np.concatenate([(n * change).ravel(), n * change.any(1), *[n * (a - b).ravel() for a, b in zip(own.filters, before[1])],
                               n * (own.output - before[2]), [n]], dtype=np.float32, casting="same_kind")

    sums = _summed(rows, learn)
    shared.destroy()
    model.embeddings += sums[:BUCKETS * SIZE].reshape(-1, SIZE) / np.maximum(1, sums[BUCKETS * SIZE:BUCKETS * (SIZE + 1), None])
    rest, n = sums[BUCKETS * (SIZE + 1):-1], sums[-1]
    for part in (*model.filters, model.output):
        part += rest[:part.size].reshape(part.shape) / n
        rest = rest[part.size:]


def _calibrate(rows: DataFrame, model: ToxicityModel) -> None:
    """Set the threshold of every language from the raw scores of all its texts."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    shape = (len(model.languages) + 1, 2, int(60 / STEP) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros(shape, np.float32)
        for first, words_, label, lang in _labelled(batches, shared.value.languages):
            place = np.rint((np.clip(shared.value.raw(first, words_), -30, 30) + 30) / STEP).astype(np.int64)
            np.add.at(found, (lang, label, place), 1)
        return found.ravel()

    counts = _summed(rows, count).reshape(shape)
    shared.destroy()
    start = _best_threshold(counts.sum(0), 0.0)
    model.thresholds = np.array([_best_threshold(c, start) for c in counts[:-1]])


def untrained() -> ToxicityModel:
    """A classifier that has seen no labels and takes no text for toxic."""
    filters = [np.zeros((w, SIZE, FILTERS), np.float32) for w in WIDTHS]
    return ToxicityModel(np.zeros((BUCKETS, SIZE), np.float32), filters,
                         np.append(np.zeros(len(WIDTHS) * FILTERS), -2.0).astype(np.float32), ["und"],
                         np.zeros((BUCKETS, 1), np.float32), np.zeros(1))


def fit_toxicity(docs: DataFrame, labels: DataFrame, epochs: int = EPOCHS) -> ToxicityModel:
    """Train on all labelled texts; their languages only serve to calibrate the scores.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id and toxic (0 or 1).
    Copies of a text count once for each label they have. The driver only
    holds the weights. Without any labelled text nothing is learned and
    nothing counts as toxic.
    """
    texts = docs.where("text is not null").select("doc_id", "text", "lang",
                                                  F.xxhash64("text", F.lit("toxicity")).alias("h"))
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    first = texts.select("doc_id", "h").join(known, "doc_id").groupBy("toxic", "h").agg(F.min("doc_id").alias("doc_id"))
    # Merged, as tasks can't hold the ids of all labelled texts.
    rows = staged(texts.join(first.hint("merge"), ["doc_id", "h"]).select("toxic", "h", "text", "lang"), "toxicity_texts")
    found = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    totals = np.array([found.get(k, 0) for k in (0, 1)])
    if not totals.any():
        return untrained()
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect() if r["lang"]) or ["und"]
    # The order of hashes mixes the labels and is the same in every run.
    rows = rows.coalesce(max(1, int(totals.sum()) // SHARE)).sortWithinPartitions("h", "toxic")
    model = _initial(rows, languages, totals)
    for epoch in range(epochs):
        _train_once(rows, model, totals.sum() / np.maximum(1, 2 * totals), epoch)
    _calibrate(rows, model)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``: how likely each whole text is toxic, from 0 to 1.

    At ``THRESHOLD`` and above a document counts as toxic. NULL and empty
    texts get the score of a text in which no filter finds anything. Repeated
    rows get equal scores, an empty table gives an empty table. The new column
    replaces one of this name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = F.arrow_udf(lambda texts: pa.array(shared.value.scores(texts)), "double")
    return docs.withColumn("toxicity", score("text"))
