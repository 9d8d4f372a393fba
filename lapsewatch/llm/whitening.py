"""Whitens embeddings with components found from an exact characteristic polynomial.

Vectors become integers, so their scatter matrix is exact. Tasks reduce it to
Hessenberg form modulo one prime each and read off its characteristic
polynomial there; Chinese remaindering gives the true coefficients. All roots
are real, so sign changes count those above any point, which isolates the
greatest ones to any precision. Inverse iteration in decimals then finds the
null space at each root. What reaches the driver depends on the number of
dimensions only, not on that of vectors.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.frames import packed, staged, unpacked
from lapsewatch.llm.vectors import all_finite, matrix, most_common_size

SCALE = 256
# Scaled entries beyond this size would not leave room for differences of 64-bit integers.
LARGEST = float(1 << 61)
# Exact sums travel as digits to the base 2^40, which Spark adds up as longs.
DIGIT, DIGITS = 40, 5
# Integers are multiplied in pieces of 20 bits: sums over so many rows are exact in doubles.
PIECE, ROWS = 20, 4096
# Binary places to which roots are isolated, relative to the greatest, and decimal places of the components.
ROOT_BITS, PLACES = 100, 60


def _pieces(x: np.ndarray) -> list[np.ndarray]:
    """Signed digits of integers to the base 2^20, the last first, as doubles."""
    found = []
    while x.any() or not found:
        low = x & ((1 << PIECE) - 1)
        carry = low >> (PIECE - 1)
        found.append((low - (carry << PIECE)).astype(np.float64))
        x = (x >> PIECE) + carry
    return found


def exact_scatter(x: np.ndarray) -> np.ndarray:
    """The sum of products of every two columns, as Python integers."""
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for i in range(0, len(x), ROWS):
        pieces = _pieces(x[i:i + ROWS])
        for (a, left), (b, right) in itertools.product(enumerate(pieces), repeat=2):
            total += (left.T @ right).astype(np.int64).astype(object) << (PIECE * (a + b))
    return total


def _summed(rows: DataFrame, compute, keys: int) -> dict[tuple[int, ...], int]:
    """Add up the exact arrays that ``compute`` makes of each batch's vectors, over all tasks."""
    names, digits = [f"k{i}" for i in range(keys)], [f"d{i}" for i in range(DIGITS)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + compute(matrix(batch.column(0), np.int64))
        if isinstance(total, np.ndarray):
            at, value = np.indices(total.shape).reshape(keys, -1), total.reshape(-1)
            columns = [pa.array(k.astype(np.int32)) for k in at]
            for _ in digits[:-1]:
                columns.append(pa.array((value & ((1 << DIGIT) - 1)).astype(np.int64)))
                value = value >> DIGIT
            yield pa.record_batch([*columns, pa.array(value.astype(np.int64))], [*names, *digits])

    parts = rows.mapInArrow(partial, ", ".join([f"{k} int" for k in names] + [f"{d} long" for d in digits]))
    sums = parts.groupBy(*names).agg(*[F.sum(d).alias(d) for d in digits]).collect()
    return {tuple(r[k] for k in names): sum(r[d] << (DIGIT * i) for i, d in enumerate(digits)) for r in sums}


def primes_below(top: int) -> Iterator[int]:
    """Primes below ``top`` (at most 2^32), falling."""
    for n in itertools.count(top - 1, -1):
        odd, twos = n - 1, 0
        while odd and odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These three bases decide every number below 4,759,123,141.
        if n > 61 and n % 2 and all(any(pow(a, odd << k, n) == n - 1 for k in range(twos)) or pow(a, odd, n) == 1
                                    for a in (2, 7, 61)):
            yield n


def polynomial_modulo(m: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - m) modulo a prime below 2^31, the greatest power first."""
    h, d = (m % p).astype(np.int64), len(m)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        u = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - u[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * u % p).sum(1)) % p
    # Leading blocks of a Hessenberg matrix: each polynomial follows from all smaller ones.
    found = np.zeros((d + 1, d + 1), np.int64)
    found[0, d] = 1
    for k in range(1, d + 1):
        row = np.roll(found[k - 1], -1)
        weight = np.zeros(k, np.int64)
        chain = 1
        for i in range(k - 1, -1, -1):
            weight[i] = int(h[i, k - 1]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        found[k] = (row - (found[:k] * weight[:, None] % p).sum(0)) % p
    return found[d]


def characteristic_polynomial(spark: SparkSession, m: np.ndarray) -> list[int]:
    """Integer coefficients of det(x - m), the greatest power first, for a scatter matrix ``m``."""
    d = len(m)
    # No root is negative, so all coefficients together are at most (1 + trace / d)^d.
    bound, product, primes = 2 * (2 + int(np.trace(m)) // d) ** d, 1, []
    for p in primes_below(1 << 31):
        primes.append(p)
        product *= p
        if product > bound:
            break

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(m, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["p", "residues"])

    table = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), 16), "p")
    value, product = np.zeros(d + 1, object), 1
    for row in table.mapInArrow(residues, "p long, residues array<long>").collect():
        p = row["p"]
        step = (np.array(row["residues"], object) - value) * pow(product, -1, p) % p
        value, product = value + step * product, product * p
    return [int(c - product if 2 * c > product else c) for c in value]


def greatest_roots(coefficients: list[int], k: int) -> list[Decimal]:
    """Up to ``k`` greatest positive roots, repeated ones too, of a polynomial with real roots only."""
    top = 1 + max(1, -coefficients[1]) if len(coefficients) > 1 else 1
    bits = max(0, ROOT_BITS - top.bit_length())
    scaled = [c << (bits * i) for i, c in enumerate(coefficients)]

    def above(a: int) -> int:
        # Descartes' rule is exact here: sign changes of the polynomial moved to ``a``.
        moved = scaled
        tail = []
        while moved:
            moved = list(itertools.accumulate(moved, lambda s, c: s * a + c))
            tail.append(moved.pop())
        signs = [c > 0 for c in tail if c]
        return sum(x != y for x, y in zip(signs, signs[1:]))

    counted = {0: above(0), top << bits: 0}
    found = []
    for rank in range(1, min(k, counted[0]) + 1):
        low = max(a for a, n in counted.items() if n >= rank)
        high = min(a for a, n in counted.items() if n < rank)
        while high - low > 1:
            middle = (low + high) // 2
            counted[middle] = above(middle)
            low, high = (middle, high) if counted[middle] >= rank else (low, middle)
        found.append((Decimal(2 * low + 1)) / (1 << (bits + 1)))
    return found


def _solver(a: np.ndarray):
    """Solve linear systems in decimals by elimination with pivots."""
    a, d = a.copy(), len(a)
    order = np.arange(d)
    tiny = max(abs(a).max(), Decimal(1)).scaleb(-PLACES)
    for k in range(d):
        pivot = k + int(np.argmax(abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1:, k] = a[k + 1:, k] / a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])

    def solve(b: np.ndarray) -> np.ndarray:
        x = b[order]
        for k in range(d):
            x[k + 1:] -= a[k + 1:, k] * x[k]
        for k in range(d - 1, -1, -1):
            x[k] = x[k] / a[k, k]
            x[:k] -= a[:k, k] * x[k]
        return x

    return solve


def unit_eigenvectors(m: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """A unit vector of the null space of ``m - root`` for each root, orthogonal to one another."""
    exact = np.array([[Decimal(int(v)) for v in row] for row in m], object)
    found: list[np.ndarray] = []
    for rank, root in enumerate(roots):
        solve = _solver(exact - np.diag([root] * len(m)))
        # Any start will do that no component is orthogonal to; each root takes another.
        v = np.array([Decimal(1 + (i * i + rank * i) % 7) for i in range(len(m))], object)
        v[rank] += len(m)
        for _ in range(8):
            v = solve(v)
            for _, other in itertools.product(range(2), found):
                v = v - other * (v * other).sum()
            v = v / (v * v).sum().sqrt()
        found.append(v)
    return np.array(found, np.float64).reshape(len(roots), len(m))


@dataclass
class Whitening:
    """What whitening needs to know of the vectors it was fitted on.

    ``n`` distinct vectors with the sums ``sums``; unit ``components`` by
    falling variance; ``explained`` is each one's share of the whole variance.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: list[float]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors minus the mean: the whole part exactly, then the rest."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Each vector's value on every component, with variance one over the fitted vectors."""
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Squared distance from the mean times n squared, exact; NULL where a long can't hold it."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        # Integers wrap around, so the sum is right whenever it fits.
        steps = (x - whole) * np.int64(self.n) - rest
        fits = (self.centred(x) ** 2).sum(1) * float(self.n) ** 2 < 2.0 ** 63 * (1 - 1e-12)
        return pa.array((steps * steps).sum(1), mask=~fits)


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows with usable vectors, and these times 256 and rounded down as ``x``.

    NULL, empty and non-finite vectors, entries of 2^53 and more, and vectors
    shorter or longer than most leave their row out.
    """
    kept = rows.where(all_finite(vector) & F.forall(vector, lambda c: F.abs(c.cast("double")) * SCALE < LARGEST))
    kept = kept.where(F.size(vector) > 0)
    return (kept.where(F.size(vector) == most_common_size(kept, vector))
            .withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))))


def fit_whitening(x: DataFrame, components: int = 4) -> tuple[Whitening | None, float | None]:
    """Fit on the distinct integer vectors of the one column of ``x``.

    Returns the whitening and its error: the greatest difference between the
    covariance of the whitened vectors and the identity. Components without
    variance are left out. Without any vector both are None.
    """
    spark = x.sparkSession
    distinct = staged(x.distinct(), "distinct_vectors")
    sums = _summed(distinct, lambda v: np.append(_exact_sums(v), len(v)), 1)
    if not sums:
        return None, None
    *totals, n = (sums[k] for k in sorted(sums))
    whole = np.array([s // n for s in totals], np.int64)
    rest = np.array([s % n for s in totals], object)
    centred = _summed(distinct, lambda v: exact_scatter(v - whole), 2)
    d = len(totals)
    scatter = np.array([[centred[i, j] for j in range(d)] for i in range(d)], object) * n - np.outer(rest, rest)
    with localcontext(prec=PLACES + 20):
        roots = greatest_roots(characteristic_polynomial(spark, scatter), components)
        vectors = unit_eigenvectors(scatter, roots)
        trace = Decimal(int(np.trace(scatter)))
        fitted = Whitening(n, totals, vectors, np.array([float(r / n / n) for r in roots]),
                           [float(r / trace) for r in roots])
    return fitted, _identity_error(distinct, fitted)


def _exact_sums(x: np.ndarray) -> np.ndarray:
    return sum((piece.sum(0).astype(np.int64).astype(object) << (PIECE * k) for k, piece in enumerate(_pieces(x))),
               np.zeros(x.shape[1], object))


def _identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    k = len(fitted.components)
    if not k:
        return 0.0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            w = fitted.whiten(matrix(batch.column(0), np.int64))
            total += w.T @ w
        i, j = np.indices((k, k), np.int32).reshape(2, -1)
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total.reshape(-1))], ["i", "j", "s"])

    sums = distinct.mapInArrow(products, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s"))
    return max(abs(r["s"] / fitted.n - (r["i"] == r["j"])) for r in sums.collect())


def whiten_vectors(rows: DataFrame, components: int = 4) -> DataFrame:
    """Whitened coordinates of every row's ``embedding`` on the components of greatest variance.

    Adds ``whitened`` and ``explained`` (arrays, one entry for each
    component), ``n`` (distinct vectors fitted on), ``deviation`` (exact
    squared distance from the mean, times n squared, of the vector times 256
    rounded down; NULL beyond a long) and ``identity_error``. They replace
    columns of these names.

    Rows without a usable vector are left out, see :func:`whole_vectors`.
    Repeated vectors count once in the fit and get equal results. There are
    fewer components where the vectors have fewer directions with variance,
    and none for a single vector. An empty table gives an empty table.
    """
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    kept = packed(rows, embedding=F.col("embedding"))
    kept = whole_vectors(kept).select("row", "x")
    fitted, error = fit_whitening(kept.select("x"), components)
    if fitted is None:
        nothing = [F.lit(None).cast(t).alias(c) for c, t in
                   zip(added, ("long", "long", "array<double>", "array<double>", "double"))]
        return unpacked(kept.where(F.lit(False)).select("row", *nothing), added)

    def compute(x: pa.Array) -> pa.Array:
        v = matrix(x, np.int64)
        w = fitted.whiten(v)
        offsets = np.arange(len(v) + 1, dtype=np.int32) * w.shape[1]
        return pa.StructArray.from_arrays([fitted.deviation(v), pa.ListArray.from_arrays(offsets, w.reshape(-1))],
                                          ["deviation", "whitened"])

    found = kept.withColumn("found", F.arrow_udf(compute, "deviation long, whitened array<double>")("x"))
    explained = F.array(*[F.lit(e) for e in fitted.explained]).cast("array<double>")
    return unpacked(found.select("row", F.lit(fitted.n).cast("long").alias("n"), "found.*",
                                 explained.alias("explained"), F.lit(error).alias("identity_error")), added)
