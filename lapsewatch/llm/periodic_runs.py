"""Finds stretches of text that repeat a sequence of words over and over.

A run is a longest stretch whose words equal those ``period`` places before,
at least two periods and ``LEAST`` words long. The words are read once, in
order. Each word's earlier occurrences, within the same last words, keep a
diagonal (one for each distance) alive or start one; a diagonal that ends
after enough matching words is a run, which is known at that word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewatch.llm.frames import with_columns_in_arrow
from lapsewatch.llm.words import mixed, shingles, text_bytes, words

LEAST = 12
# A run of LEAST words or more matches itself at its period over at least half of them.
CONTEXT = LEAST // 2

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def earlier_occurrences(h: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each word, where the last ``CONTEXT`` words up to it stood before in the same text, or -1."""
    before = np.full(len(h), -1, np.int64)
    context = shingles(h, CONTEXT)
    last = np.arange(CONTEXT - 1, len(h))
    whole = row[last] == row[last - CONTEXT + 1] if len(context) else last < 0
    last, key = last[whole], mixed(context[whole] + row[last[whole]].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    before[last[order[1:][same]]] = last[order[:-1][same]]
    return before


def find_runs(word: list[int], before: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start, then period.

    ``before`` holds :func:`earlier_occurrences` of one text. Inside a run that
    has already lasted two periods, an occurrence more than a period back can
    only belong to another run if it lies in the run's first period, so the
    others are passed over: a text of one word, however long, stays linear.
    """
    found: dict[tuple[int, int], int] = {}
    active: dict[int, int] = {}  # distance: first word of the diagonal
    inside = None                # start and period of the farthest-reaching run around the last word
    last = -1

    def end(diagonals: dict[int, int], at: int) -> None:
        for lag, first in diagonals.items():
            if at - first >= max(lag, LEAST - lag):
                key = (first - lag, at)
                found[key] = min(lag, found.get(key, lag))

    for i, j in enumerate(before):
        if j < 0:
            continue
        if i != last + 1:
            end(active, last + 1)
            active, inside = {}, None
        last = i
        at = []
        if inside:
            start, period = inside
            second = start + CONTEXT - 1 + period
            while j >= second and i - j <= period:
                at.append(j)
                j = before[j]
            if j >= second:
                low = {second - period + (k - second) % period for k in at}
                at += low
                j = before[min(low)]
        while j >= 0:
            at.append(j)
            j = before[j]
        now, inside = {}, None
        for j in at:
            lag = i - j
            first = active.pop(lag, -1)
            if first < 0:
                first = i - CONTEXT + 1
                while first > lag and word[first - 1] == word[first - 1 - lag]:
                    first -= 1
            now[lag] = first
            if i - first + 1 >= lag:
                inside = min(inside or (first - lag, lag), (first - lag, lag))
        # One that still matches was passed over inside a run; should it outlast the run, it is found again.
        end({lag: first for lag, first in active.items() if word[i] != word[i - lag]}, i)
        active = now
    end(active, last + 1)
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def _joined_words(column: pa.Array, first: np.ndarray, start: np.ndarray, end: np.ndarray,
                  kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by single spaces."""
    offsets, data = text_bytes(column)
    row = np.repeat(np.arange(len(column)), np.diff(first))[kept]
    start, end = start[kept], end[kept]
    # After a word that is not its row's last there is a separator, which becomes the space.
    follows = np.append(row[1:] == row[:-1], False) if len(row) else np.zeros(0, bool)
    step = np.zeros(len(data) + 2, np.int8)
    np.add.at(step, start, 1)
    np.add.at(step, end + follows, -1)
    inside = np.cumsum(step[:len(data)], dtype=np.int8).astype(bool)
    text = data.copy()
    text[end[follows]] = 32
    ends = np.append(0, np.cumsum(inside))[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(column),
                                 [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text[inside])]
                                 ).cast(pa.string())


def _compute(column: pa.Array) -> list[pa.Array]:
    w = words(column)
    row = np.repeat(np.arange(len(column)), np.diff(w.first))
    before = earlier_occurrences(w.hash, row)
    kept = np.ones(len(w.hash), bool)
    runs: list[list] = [[] for _ in range(len(column))]
    for r in np.unique(row[before >= 0]):
        i, j = w.first[r], w.first[r + 1]
        own = before[i:j]
        found = find_runs(w.hash[i:j].tolist(), np.where(own < 0, -1, own - i).tolist())
        for start, length, period in found:
            kept[i + start + period:i + start + length] = False
        runs[r] = [dict(zip(("start", "length", "period"), run)) for run in found]
    return [pa.array(np.diff(w.first), pa.int64()), pa.array(runs, pa.list_(RUN)),
            _joined_words(column, w.first, w.start, w.end, kept)]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every whole ``text`` and the text without their repetitions.

    Adds ``n_words``; ``runs``, an array of ``start`` (word number from 0),
    ``length`` and ``period`` in words, by start, then period; and
    ``collapsed``, the words that no run contains after its first period,
    joined by single spaces. They replace columns of these names. Words are
    what stands between spaces, tabs and line breaks; case counts.

    NULL and empty texts have no words, no runs and an empty ``collapsed``.
    Repeated rows get equal results, an empty table gives an empty table.
    Words are told apart by 64-bit hashes.
    """
    return with_columns_in_arrow(docs, "text", "n_words long, runs array<struct<start:long,length:long,period:long>>, "
                                 "collapsed string", _compute)
