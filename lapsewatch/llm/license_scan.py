"""Finds the licence of every file in a source tree.

Lines of a file, blocks of lines as long as a template and the whole text are
compared with licence templates by the cosine of sparse TF-IDF vectors. The
templates are one-line notices, the standard file headers and the full texts
of common licences. A file without a notice of its own inherits from the
nearest directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import packed, unpacked

# Usual one-line notices of common licences, and the titles of texts that exist in several versions.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license"],
    "GPL-2.0": ["GNU General Public License, Version 2, June 1991"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "GNU General Public License, Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License, Version 3, 19 November 2007"],
    "LGPL-2.1": ["GNU Lesser General Public License, Version 2.1, February 1999"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3",
                 "GNU Lesser General Public License, Version 3, 29 June 2007"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
}
SIMILAR = 0.7
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)\b"
_WORD = re.compile(r"\w+")


def license_texts() -> dict[str, list[str]]:
    """Standard file header and full text of each licence, as far as the package has them."""
    found: dict[str, list[str]] = {}
    for kind in ("headers", "texts"):
        for file in resources.files("lapsewatch.llm").joinpath("licenses", kind).iterdir():
            found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return found


def known_licenses(similar: float = SIMILAR) -> list[TemplateIndex]:
    """Indexes of the notices and of the longer texts.

    Notices weigh their words among themselves: beside long texts the name of
    a licence would outweigh the rest, and the German word "mit" be a notice.
    """
    return [TemplateIndex(NOTICES, similar), TemplateIndex(license_texts(), similar)]


def best_match(text: str, indexes: list[TemplateIndex]) -> tuple[float, str | None]:
    """The best match of all indexes; of the first one between equals."""
    return max((index.scan(text) for index in indexes), key=lambda f: f[0])


class TemplateIndex:
    """Unit TF-IDF vectors of the templates; words that few templates have weigh more."""

    def __init__(self, templates: dict[str, list[str]], similar: float):
        counts = [(name, Counter(_WORD.findall(text.lower())))
                  for name, texts in sorted(templates.items()) for text in sorted(texts)]
        often = Counter(w for _, c in counts for w in c)
        self.similar = similar
        self.names = [name for name, _ in counts]
        self.sizes = [sum(c.values()) for _, c in counts]
        self.place = {w: k for k, w in enumerate(sorted(often))}
        # The last row stands for words of no template, which are as telling as those that a single one has.
        self.idf = np.array([math.log(1 + len(counts) / often[w]) for w in self.place] + [math.log(1 + len(counts))])
        self.vectors = np.zeros((len(self.idf), len(counts)))
        for k, (_, c) in enumerate(counts):
            for w, n in c.items():
                self.vectors[self.place[w], k] = n * self.idf[self.place[w]]
        self.vectors /= np.sqrt((self.vectors ** 2).sum(0))
        self.shares = self.vectors ** 2

    def scan(self, text: str) -> tuple[float, str | None]:
        """The template that a part of the text resembles most, and its cosine; the first by name between equals.

        Parts are the single lines, the blocks of lines about as long as the template, and the whole text.
        """
        text = text.lower()
        known = [self.place[w] for w in set(_WORD.findall(text)) & self.place.keys()]
        # No cosine exceeds the length that a template's vector keeps with only the text's words.
        possible = np.flatnonzero(self.shares[known].sum(0) >= self.similar ** 2 - 1e-9)
        if not len(possible):
            return 0.0, None
        lines = [words for line in text.split("\n") if (words := _WORD.findall(line))]
        parts = _Parts(lines, self)
        # Rounded, so that the order of additions doesn't decide between equals.
        cosines = [round(min(1.0, parts.best_cosine(k, self.sizes[k])), 9) for k in possible]
        best = int(np.argmax(cosines))
        return (cosines[best], self.names[possible[best]]) if cosines[best] >= self.similar else (0.0, None)


class _Parts:
    """The words of a text as numbers, to compare its lines and blocks of lines with templates."""

    def __init__(self, lines: list[list[str]], index: TemplateIndex):
        numbers: dict[str, int] = {}
        self.word = np.array([numbers.setdefault(w, len(numbers)) for line in lines for w in line])
        row = np.array([index.place.get(w, -1) for w in numbers])
        self.stop = np.cumsum([len(line) for line in lines])
        self.start = np.append(0, self.stop[:-1])
        self.line = np.repeat(np.arange(len(lines)), self.stop - self.start)
        self.square = (index.idf[row] ** 2)[self.word]
        self.total = np.append(0.0, np.cumsum(self.square))
        self.similar = index.similar
        self.weighted = index.idf[row][:, None] * index.vectors[row]
        # Places sorted by word, to count how often a word stands between two places.
        self.key = self.word * (len(self.word) + 1)
        order = np.argsort(self.word, kind="stable")
        self.sorted = self.key[order] + order
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.line_length = np.sqrt(self._squares(self.start, self.stop))
        self.length = math.sqrt((np.bincount(self.word) ** 2 * index.idf[row] ** 2).sum())

    def _squares(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Squared lengths of the vectors of one block for each line, which ends with it; starts never go back."""
        before = np.append(0, start[:-1])[self.line]
        same = self.rank - np.searchsorted(self.sorted, self.key + before)
        added = np.append(0.0, np.cumsum(self.square * (2 * same + 1)))
        # A word leaves with the first block that starts behind it.
        left = stop[np.minimum(np.searchsorted(start, np.arange(len(self.word)), "right"), len(stop) - 1)]
        same = np.searchsorted(self.sorted, self.key + left) - self.rank
        removed = np.append(0.0, np.cumsum(self.square * (2 * same - 1)))
        return added[stop] - removed[start]

    def best_cosine(self, template: int, size: int) -> float:
        """The largest cosine of the template with a line, a block of about ``size`` words or the whole text."""
        dot = np.append(0.0, np.cumsum(self.weighted[self.word, template]))
        best = max(dot[-1] / self.length, ((dot[self.stop] - dot[self.start]) / self.line_length).max())
        if size < len(self.word):
            # For each last line, the shortest block that has the size, and that block without its first line.
            first = np.maximum(np.searchsorted(self.start, self.stop - size, "right") - 1, 0)
            for above in (first, np.minimum(first + 1, np.arange(len(first)))):
                start = self.start[above]
                shared = dot[self.stop] - dot[start]
                # A vector is at least as long as if no word were repeated; that mostly rules all blocks out.
                if (shared / np.sqrt(self.total[self.stop] - self.total[start])).max() > max(best, self.similar) - 1e-9:
                    best = max(best, (shared / np.sqrt(self._squares(start, self.stop))).max())
        return float(best)


def own_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, similar: float = SIMILAR) -> DataFrame:
    """Add ``own`` (license and similarity): the template that a file's own text resembles most."""
    indexes = files.sparkSession.sparkContext.broadcast(
        [TemplateIndex(templates, similar)] if templates else known_licenses(similar))

    def scan(texts: pa.Array) -> pa.Array:
        found = [best_match(t or "", indexes.value) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[1] for f in found], pa.string()),
                                           pa.array([f[0] for f in found], pa.float64())],
                                          ["license", "similarity"])

    return files.withColumn("own", F.arrow_udf(scan, "license string, similarity double")("text"))


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, similar: float = SIMILAR) -> DataFrame:
    """Add ``license``, ``similarity`` and ``license_from`` to every file (path, text).

    ``license_from`` is the file's own path, or the directory that it
    inherits from: the nearest one above it with a licence file whose text is
    known. Of several licence files in a directory the most similar one
    counts, then always the same one. Without any licence all three are NULL.
    The new columns replace columns of these names.

    A NULL or empty text has no licence of its own; a NULL path inherits
    nothing; repeated rows get equal answers.
    """
    rows = own_licenses(packed(files, path=F.col("path"), text=F.col("text")), templates, similar).drop("text")
    name = F.element_at(F.split("path", "/"), -1)
    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).otherwise(F.lit(""))
    own = own_licenses(files.where(name.rlike(LICENSE_FILE))
                       .select("path", "text"), templates, similar)
    granted = (own.where("own.license is not null").withColumn("above", folder).groupBy("above")
               .agg(F.max_by("own", F.struct("own.similarity", F.xxhash64("path"))).alias("inherited")))
    folders = files.where(F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))).alias("above"))
    nearest = (above.join(granted, "above").groupBy("folder")
               .agg(F.max_by(F.struct("inherited", "above"), F.length("above")).alias("near")))
    both = rows.withColumn("folder", folder).join(nearest, "folder", "left")
    mine = F.col("own.license").isNotNull()
    return unpacked(both.select(
        "row", F.coalesce("own.license", "near.inherited.license").alias("license"),
        F.when(mine, F.col("own.similarity")).otherwise(F.col("near.inherited.similarity")).alias("similarity"),
        F.when(mine, F.col("path")).otherwise(F.col("near.above")).alias("license_from")),
        ["license", "similarity", "license_from"])
