"""Document fingerprints: the smallest hashes of a text's word shingles (bottom-k sketch).

Sketches of parts can be merged into the sketch of the whole. Two sketches
estimate how alike two texts are, how much of one the other contains, and
how many different shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import packed, paired, unpacked, words_of

K = 128
# Hashes have 48 bits, which is 8 characters each in a printed fingerprint.
BITS = 48


def with_sketch(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the ``K`` smallest hashes of the text's distinct shingles of five words, ascending.

    A text with fewer words has its whole sequence as its one shingle; NULL
    and empty texts have an empty sketch.
    """
    kept = rows.columns
    out = rows.select(*kept, F.transform(words_of(text), lambda w: F.xxhash64(w)).alias("_1"))
    out = out.select(*kept, "_1", paired("_1", 1).alias("_2"))
    out = out.select(*kept, "_1", paired("_2", 2).alias("_4"))
    out = out.select(*kept, "_1", paired("_4", 4, "_1").alias("_5"))
    short = F.when(F.size("_1") > 0, F.array(F.xxhash64("_1", F.size("_1")))).otherwise(F.array().cast("array<long>"))
    all_ = F.when(F.size("_1") >= 5, F.col("_5")).otherwise(short)
    cut = F.transform(all_, lambda h: F.shiftrightunsigned(h, 64 - BITS))
    return out.select(*kept, F.slice(F.sort_array(F.array_distinct(cut)), 1, K).alias(name))


def merged(a: Column | str, b: Column | str) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, K)


def resemblance(a: Column | str, b: Column | str) -> Column:
    """Estimated share of shingles that two texts have in common (0 to 1); 1 for two empty ones."""
    both = merged(a, b)
    return F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(a: Column | str) -> Column:
    """Estimated number of different shingles; exact below ``K``."""
    a = F.col(a) if isinstance(a, str) else a
    return F.when(F.size(a) < K, F.size(a).cast("double")).otherwise(
        (K - 1) * F.lit(float(1 << BITS)) / F.element_at(a, -1))


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the first text's shingles that the second has too (0 to 1)."""
    shared = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a)))


def printed(sketch: Column | str) -> Column:
    """A sketch as text, equal for equal sketches."""
    digits = F.transform(sketch, lambda h: F.lpad(F.hex(h), BITS // 4, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``sketch``, the fingerprint of each whole text; it replaces a column of this name."""
    return unpacked(with_sketch(packed(docs), F.col("row.text"), "sketch"), ["sketch"])
