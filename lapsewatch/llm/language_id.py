"""Language identification by compression.

Every language has a raw-content zstandard dictionary made of sample texts.
A text is encoded with each dictionary in turn: the language whose
dictionary gives the smallest encoding is the one it resembles most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.frames import packed, unpacked
from lapsewatch.llm.words import text_bytes

# Bytes of sample text in a dictionary, and sampled texts per language at most.
DICTIONARY_BYTES = 64 << 10
SAMPLE = 500
# Texts that one stratum of a language gives; strata keep a large language from filling one task.
STRATUM = 10
# Long texts are encoded in pieces, so that the dictionary counts for all of them.
PIECE = 1024
LEVEL = 5
# Answers whose encoding is not smaller than the second best by this share are unsure.
MARGIN = 0.02


def learn_dictionaries(labelled: DataFrame, sample: int = SAMPLE) -> dict[str, bytes]:
    """Sample text for each language of ``labelled`` (text, lang).

    At most ``sample`` different texts of a language are read, always the
    same: those with the smallest hashes in each of the strata that hashes
    deal them to. Each gives an equal share of the dictionary, from its start,
    so few texts give more of theirs than many. Copies of a text count once.
    """
    rows = labelled.where("text is not null and lang is not null").select(
        "text", "lang", F.xxhash64("text", F.lit("dictionary")).alias("h"))
    strata = max(1, sample // STRATUM)
    order = Window.partitionBy("lang", F.pmod("h", F.lit(strata))).orderBy("h")
    first = (rows.select("lang", "h").distinct().withColumn("n", F.row_number().over(order))
             .where(F.col("n") <= sample // strata).select("lang", "h"))
    shares = first.groupBy("lang").agg(F.floor(DICTIONARY_BYTES / F.count(F.lit(1))).cast("int").alias("share"))
    found = (rows.join(F.broadcast(first.join(shares, "lang")), ["lang", "h"])
             .select("lang", "h", F.lower(F.substring("text", F.lit(1), F.col("share"))).alias("text")).distinct()
             .orderBy("lang", "h").collect())
    texts: dict[str, list[str]] = {}
    for row in found:
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(parts).encode()[:DICTIONARY_BYTES] for lang, parts in texts.items()}


def _sizes(texts: pa.Array, dictionaries: dict[str, bytes]) -> np.ndarray:
    """Bytes that each text takes with each language's dictionary."""
    offsets, data = text_bytes(pc.utf8_lower(texts))
    raw = memoryview(data.tobytes())
    out = np.zeros((len(texts), len(dictionaries)), np.int64)
    for k, content in enumerate(dictionaries.values()):
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        encode = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_checksum=False,
                                          write_dict_id=False).compress
        for r, (i, j) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            out[r, k] = sum(len(encode(raw[a:min(a + PIECE, j)])) for a in range(i, j, PIECE))
    return out


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """Add ``language``, ``language_score`` and ``language_sure`` of each whole text.

    ``language`` is the one with the smallest encoding; between equal sizes
    the first by name. ``language_score`` (0 to 1) is its share among all
    languages, where a size larger by one percent counts half. The answer is
    sure unless the second best comes within ``margin``. Texts that are NULL
    or have no letter are ``und`` with score 0 and not sure, and so are all
    texts when no language was learned. Repeated rows get equal results, an
    empty table gives an empty table. The new columns replace columns of these
    names; others stay.
    """
    added = ["language", "language_score", "language_sure"]
    rows = packed(docs, text=F.col("text"))
    if not dictionaries:
        return unpacked(rows.select("row", F.lit("und").alias(added[0]), F.lit(0.0).alias(added[1]),
                                    F.lit(False).alias(added[2])), added)
    dictionaries = dict(sorted(dictionaries.items()))
    names = np.array(list(dictionaries))
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def identify(texts: pa.Array) -> pa.Array:
        sizes = _sizes(texts, shared.value)
        best = sizes.argmin(1)
        least = np.maximum(1, sizes.min(1))[:, None]
        excess = sizes / least - 1
        share = 1 / np.exp2(-100 * np.minimum(excess, 10)).sum(1).clip(1)
        rivals = np.sort(excess, 1)[:, 1] if len(names) > 1 else np.full(len(best), np.inf)
        return pa.StructArray.from_arrays(
            [pa.array(names[best].tolist(), pa.string()), pa.array(share), pa.array(rivals > margin)],
            ["language", "score", "sure"])

    read = F.arrow_udf(identify, "language string, score double, sure boolean")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = rows.withColumn("found", read("text"))
    return unpacked(found.select(
        "row", F.when(letters, F.col("found.language")).otherwise("und").alias("language"),
        F.when(letters, F.col("found.score")).otherwise(0.0).alias("language_score"),
        (letters & F.col("found.sure")).alias("language_sure")), added)
