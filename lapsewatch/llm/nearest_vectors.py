"""Finds the nearest vectors by cosine with a block matrix join.

Queries and candidates are dealt into blocks, and each block of queries meets
each block of candidates in one task. There, products of vectors rounded to
8-bit integers give every cosine with a proven bound of its error; only pairs
that may still be among the nearest are computed from the original vectors.
The results are exact. Heaps then merge what the blocks found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.vectors import all_finite, matrix

# A block holds at most so many bytes of vectors; small tables are cut into
# about ``BLOCKS`` blocks, to keep several tasks busy.
BLOCK_BYTES = 16 << 20
BLOCK_ROWS = 1024
BLOCKS = 16
# Products of 8-bit integers over so many dimensions are exact in 32-bit floats.
EXACT_DIMENSIONS = 1024
# Queries and candidates of one product, and pairs computed at once.
TILE = (256, 4096)
PAIRS = 1 << 15

FOUND = "query_id long, vec_id long, score double"


def _rounded(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors in steps of 1/127 of their largest entry: integers, step, and length of what was rounded off."""
    unit = v / np.sqrt((v * v).sum(1))[:, None]
    step = np.abs(unit).max(1) / 127
    codes = np.rint(unit / step[:, None])
    lost = unit - codes * step[:, None]
    return codes.astype(np.int8), step, np.sqrt((lost * lost).sum(1))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of 8-bit vectors; float arithmetic is exact here and far faster than integer."""
    out = np.zeros((len(a), len(b)), np.float64 if a.shape[1] > EXACT_DIMENSIONS else np.float32)
    for k in range(0, a.shape[1], EXACT_DIMENSIONS):
        out += a[:, k:k + EXACT_DIMENSIONS].astype(np.float32) @ b[:, k:k + EXACT_DIMENSIONS].astype(np.float32).T
    return out


def _best(k: int, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Places of the ``k`` best pairs of each query: greatest score, then smallest id."""
    order = np.lexsort((vec_id, -score, query))
    q = query[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return order[rank < k]


def _compare(k: int):
    """The ``k`` nearest of a block of candidates for each of a block of queries."""
    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                          "score": pa.array([], pa.float64())})
        if not len(queries) or not len(candidates):
            return empty
        qid, cid = queries["id"].to_numpy(), candidates["id"].to_numpy()
        q, c = matrix(queries["vector"]), matrix(candidates["vector"])
        qlen, clen = np.sqrt((q * q).sum(1)), np.sqrt((c * c).sum(1))
        (qcode, qstep, qlost), (ccode, cstep, clost) = _rounded(q), _rounded(c)
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for i in range(0, len(q), TILE[0]):
            rows = slice(i, i + TILE[0])
            best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            limit = np.full(len(qid[rows]), -np.inf)
            for j in range(0, len(c), TILE[1]):
                cols = slice(j, j + TILE[1])
                about = _products(qcode[rows], ccode[cols]) * qstep[rows, None] * cstep[cols]
                # |(a + da)(b + db) - ab| for unit vectors, and room for the last digits of floats.
                error = qlost[rows, None] + clost[cols] + qlost[rows, None] * clost[cols] + 1e-6
                about[qid[rows, None] == cid[cols]] = -np.inf
                if about.shape[1] >= k:
                    surely = np.partition(about - error, -k, axis=1)[:, -k]
                    limit = np.maximum(limit, surely)
                a, b = np.nonzero((about + error >= limit[:, None]) & (about > -np.inf))
                score = np.empty(len(a))
                for s in range(0, len(a), PAIRS):
                    x, y = a[s:s + PAIRS] + i, b[s:s + PAIRS] + j
                    score[s:s + PAIRS] = (q[x] * c[y]).sum(1) / (qlen[x] * clen[y])
                best = tuple(np.append(old, new) for old, new in zip(best, (a, cid[b + j], score)))
                kept = _best(k, *best)
                best = tuple(column[kept] for column in best)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(limit)) == k)
                worst = np.full(len(limit), np.inf)
                np.minimum.at(worst, best[0], best[2])
                limit[full] = np.maximum(limit[full], worst[full] - 1e-12)
            found = tuple(np.append(old, new) for old, new in zip(found, (qid[rows][best[0]], *best[1:])))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    return compare


def _merge(k: int):
    """The ``k`` best of each query, whose rows come one after another, with their ranks."""
    def ranked(query: int, heap: list) -> list[tuple]:
        best = sorted(heap, reverse=True)
        return [(query, rank, -minus_id, score) for rank, (score, minus_id) in enumerate(best, 1)]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                               ["query_id", "rank", "vec_id", "score"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, heap, rows = None, [], []
        for batch in batches:
            for q, vec_id, score in zip(*(c.to_pylist() for c in batch.columns)):
                if q != query:
                    rows += ranked(query, heap)
                    query, heap = q, []
                    if len(rows) >= 10_000:
                        yield batch_of(rows)
                        rows = []
                push = heapq.heappush if len(heap) < k else heapq.heappushpop
                push(heap, (score, -vec_id))
        rows += ranked(query, heap)
        if rows:
            yield batch_of(rows)

    return merge


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """For every query the ``k`` candidates with the greatest cosine, nearest first.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine of the original vectors in double precision; equal scores go to the
    smaller id. A query never finds its own id; with fewer candidates it finds
    them all.

    Rows without an id and vectors that are NULL, empty, all zero or hold a
    NULL, NaN or infinite entry take no part. Vectors are compared with those
    of their own length only. A repeated query id is searched once, with the
    smallest of its vectors; repeated candidates take a rank each. Empty
    tables give an empty table.
    """
    def usable(rows: DataFrame) -> DataFrame:
        kept = F.col("vec_id").isNotNull() & all_finite("embedding") & F.exists("embedding", lambda x: x != 0)
        return rows.where(kept).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    known = usable(candidates)

    def blocks(rows: DataFrame) -> int:
        n, size = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
        most = max(1, BLOCK_BYTES // (8 * (size or 1)))
        return max(1, -(-n // min(most, max(BLOCK_ROWS, -(-n // BLOCKS)))))

    across, down = blocks(asked), blocks(known)
    # Dealt by place, not by id: repeated ids can't fill a block. A file's rows keep their places on a retry.
    place = F.monotonically_increasing_id()
    def each(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = asked.select(F.pmod(F.xxhash64("id"), F.lit(across)).alias("i"), "id", "vector") \
        .withColumn("j", each(down))
    right = known.select(F.pmod(place, F.lit(down)).alias("j"), "id", "vector") \
        .withColumn("i", each(across))
    cells = [side.withColumn("size", F.size("vector")).groupBy("size", "i", "j") for side in (left, right)]
    found = cells[0].cogroup(cells[1]).applyInArrow(_compare(k), FOUND)
    return (found.repartition("query_id").sortWithinPartitions("query_id")
            .mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double"))
