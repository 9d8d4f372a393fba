"""Removes passages of a document that already stand in a document with a smaller id.

A count-min sketch merged over all partitions first tells which windows of
consecutive words may repeat; it overestimates counts, so no repeated window
is lost. Only those windows are then grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm import countmin
from lapsewatch.llm.frames import packed, unpacked
from lapsewatch.llm.words import shingles, slices, text_bytes, words

WINDOW = 13
ANCHOR = 5
# Candidate windows that a task holds before it groups them and sends them on.
HELD = 1 << 21
_SECOND_BASE = 0x5851F42D4C957F2D
# ``run`` holds the places of the first and the last window, 32 bits each; below zero it is settled.
_FOUND = pa.schema([("h1", pa.int64()), ("h2", pa.int32()), ("id", pa.int64()),
                    ("version", pa.int64()), ("run", pa.int64())])


def _anchors(h: np.ndarray, window: int) -> np.ndarray:
    """For every window of words, the smallest hash among its runs of ``ANCHOR`` words.

    Equal windows have equal anchors, so an anchor occurs at least as often
    as its window. Neighbouring windows mostly share theirs, which makes
    anchors a fraction of the windows.
    """
    run = min(ANCHOR, window)
    short = shingles(h, run)
    n = len(h) - window + 1
    least = short[:n].copy()
    for k in range(1, window - run + 1):
        np.minimum(least, short[k:n + k], out=least)
    return least


def _windows(column: pa.Array, window: int) -> Iterator[tuple]:
    """Slices of the column with, per window inside one row: row, place of its first word, hashes."""
    for start, stop in slices(column):
        w = words(column.slice(start, stop - start))
        if len(w.hash) < window:
            continue
        row = np.repeat(np.arange(stop - start), np.diff(w.first))
        inside = np.flatnonzero(row[:len(row) - window + 1] == row[window - 1:])
        yield start + row[inside], inside - w.first[row[inside]], w.hash, inside


def _decide(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Group a task's candidate windows.

    A window that a smaller id of the same task has too is settled: it goes
    on as part of a run of words to remove, without hashes. Of every other
    window only the smallest id is sent to be compared with other tasks, so
    a passage of a third of all documents sends a few rows, not one for each.
    Empties ``held``: the windows are most of a task's memory.
    """
    h1, h2, ids, version, place = (np.concatenate(x) for x in zip(*held))
    held.clear()
    order = np.lexsort((ids, h2, h1))
    new = np.arange(len(order)) == 0
    for h in (h1[order], h2[order]):
        new[1:] |= h[1:] != h[:-1]
    least = ids[order[new]][np.cumsum(new) - 1]
    smallest = ids[order] == least
    # Rows of one document stay together, so that its repeated values compress well.
    first = np.sort(order[smallest])
    runs = order[~smallest]
    del order, new, least, smallest
    runs = runs[np.lexsort((place[runs], version[runs], ids[runs]))]
    i, v, p = ids[runs], version[runs], place[runs]
    begins = np.ones(len(p), bool)
    begins[1:] = (i[1:] != i[:-1]) | (v[1:] != v[:-1]) | (p[1:] > p[:-1] + 1)
    begin = np.flatnonzero(begins)
    end = np.append(begin[1:], len(p)) - 1 if len(p) else begin
    # Settled runs need no partner; their documents' ids spread them over the tasks, copies of a text too.
    columns = (lambda: (h1[first].view(np.int64), i[begin]),
               lambda: (h2[first].astype(np.uint32).view(np.int32), p[begin].astype(np.int32)),
               lambda: (ids[first], i[begin]),
               lambda: (version[first], v[begin]),
               lambda: (_run(place[first], place[first]), -1 - _run(p[begin], p[end])))
    return pa.record_batch([pa.array(np.concatenate(c()), f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)


def _run(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | last


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows that start in a document with a smaller ``doc_id`` too.

    Returns id, version (a hash of the text), first and last: the places of
    the first words of consecutive such windows.
    """
    def anchors(column: pa.Array) -> Iterator[np.ndarray]:
        for row, place, h, inside in _windows(column, window):
            least = _anchors(h, window)[inside]
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
            yield least[new]

    texts = docs.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull()).select(
        "text", F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"))
    repeated = countmin.repeated_hashes(texts.select("text"), anchors)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            ids, version = (batch.column(k).to_numpy() for k in (1, 2))
            for row, place, h, inside in _windows(batch.column(0), window):
                keep = countmin.maybe_repeated(repeated.value, _anchors(h, window)[inside])
                row, place, inside = row[keep], place[keep], inside[keep]
                held.append((shingles(h, window)[inside], shingles(h, window, _SECOND_BASE)[inside].astype(np.uint32),
                             ids[row], version[row], place.astype(np.int32)))
                n += len(row)
                if n >= HELD:
                    yield _decide(held)
                    held, n = [], 0
        if n:
            yield _decide(held)

    found = texts.mapInArrow(candidates, "h1 long, h2 int, id long, version long, run long")
    settled = F.col("run") < 0
    run = F.when(settled, -1 - F.col("run")).otherwise(F.col("run"))
    return (found.withColumn("least", F.min("id").over(Window.partitionBy("h1", "h2")))
            .where(settled | (F.col("least") < F.col("id")))
            .select("id", "version", F.shiftright(run, 32).cast("int").alias("first"),
                    run.bitwiseAND(0xFFFFFFFF).cast("int").alias("last")))


def _cut(window: int):
    """Text, words and removed words of each row, given the runs of windows to remove."""
    out = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def cut(text: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        parts = []
        for at, stop in slices(text):
            column = text.slice(at, stop - at)
            offsets, data = text_bytes(column)
            w = words(column)
            raw = data.tobytes()
            kept: list[bytes | None] = []
            removed = np.zeros(stop - at, np.int64)
            for r in range(stop - at):
                begins = first[at + r].values if first[at + r].is_valid else None
                if not column[r].is_valid:
                    kept.append(None)
                elif begins is None or not len(begins):
                    kept.append(raw[offsets[r]:offsets[r + 1]])
                else:
                    a, b = w.first[r], w.first[r + 1]
                    change = np.zeros(b - a + 1, np.int32)
                    np.add.at(change, begins.to_numpy(), 1)
                    np.add.at(change, last[at + r].values.to_numpy() + window, -1)
                    gone = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
                    edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
                    removed[r] = (edges[:, 1] - edges[:, 0]).sum()
                    # A removed run goes with the spaces behind it.
                    places, pieces = np.append(w.start[a:b], offsets[r + 1]), []
                    from_ = offsets[r]
                    for i, j in edges:
                        pieces.append(raw[from_:places[i]])
                        from_ = places[j]
                    kept.append(b"".join([*pieces, raw[from_:offsets[r + 1]]]))
            parts.append(pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(w.first), pa.int64()),
                 pa.array(removed)], fields=list(out)))
        return pa.concat_arrays(parts) if parts else pa.array([], out)

    return F.arrow_udf(cut, "text string, n_words long, n_removed long")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word that a repeated window covers; the smallest ``doc_id`` keeps its own.

    A window is ``window`` consecutive words of one document. It repeats
    when the same words also start in a document with a smaller ``doc_id``;
    all windows are judged on the texts as given. Returns the columns of
    ``docs`` with the cut ``text``, plus ``n_words`` (before the cut) and
    ``n_removed``, which replace columns of these names.

    NULL texts stay NULL and have no words; texts with fewer words than a
    window stay whole; rows without a ``doc_id`` neither lose words nor
    cause a loss. Rows that repeat one ``doc_id`` don't remove each other's
    words. An empty table gives an empty table.
    """
    found = (repeated_windows(docs, window).groupBy("id", "version")
             .agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last")))
    rows = packed(docs, id=F.col("doc_id").cast("long"), version=F.xxhash64("text"))
    both = rows.join(found, ["id", "version"], "left")
    cut = both.withColumn("cut", _cut(window)(F.col("row.text"), F.col("first"), F.col("last")))
    return unpacked(cut.select("row", "cut.*"), ["n_words", "n_removed"], ["text"])
