"""Groups documents whose sets of word shingles are nearly equal (Jaccard join).

The method is vertical partitioning: shingles get one global order, rare
ones first; the order is cut into fragments, overlaps of two documents are
counted in each fragment separately and then summed per pair.

Before that, cheap tests that lose no link leave few documents and pairs:

* documents with equal sets are one node;
* a shingle that only one document has can't be shared, so a document with
  too few repeated shingles has no partner (a count-min sketch gives a first
  answer, exact counts the second);
* two similar sets share a shingle among the rarest of both;
* a large group is first compared with one of its members each, and then
  only documents of different groups are compared, in blocks where they are many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm import countmin
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.frames import Stages, packed, small_batches, staged, unpacked
from lapsewatch.llm.words import mixed, shingles, slices, words

SHINGLE = 5
PERCENT = 75
# Documents with one rare shingle that are still compared pair by pair; more are compared in
# blocks of so many, over so many shingles at a time.
LIST = 32
BLOCK = 1024
FRAGMENT = 4096


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its shingles (A-Z lower-cased).

    A text with fewer words than ``size`` has its whole sequence as its one
    shingle; without words the set is empty.
    """
    for start, stop in slices(column):
        w = words(column.slice(start, stop - start), fold=True)
        all_ = shingles(w.hash, size)
        for i, j in zip(w.first[:-1], w.first[1:]):
            if j - i >= size:
                s = np.sort(all_[i:j - size + 1])
                yield s[np.append(True, s[1:] != s[:-1])]
            else:
                # The length keeps short sequences apart from full shingles.
                yield shingles(w.hash[i:j], j - i, 2 * int(j - i) + 1) if j > i else all_[:0]


def _least_overlap(n, percent: int):
    """How many shingles a set of ``n`` must share with any partner."""
    return -(-n * percent // 100)


def _set_keys(size: int):
    """Size and hash of each text's set."""
    def keys(column: pa.Array) -> pa.Array:
        n, key = np.zeros(len(column), np.int64), np.zeros(len(column), np.uint64)
        for r, s in enumerate(shingle_sets(column, size)):
            n[r], key[r] = len(s), mixed(s * np.uint64(0x9FB21C651E98DF25)).sum(dtype=np.uint64)
        return pa.StructArray.from_arrays([pa.array(n), pa.array(mixed(key).view(np.int64))],
                                          ["n", "node"])

    return F.arrow_udf(keys, "n long, node long")


def _repeated_shingles(docs: DataFrame, size: int, percent: int, kept: Stages) -> DataFrame:
    """Node, set size and repeated shingles of each text that may have a partner, staged in ``kept``."""
    texts = docs.where(F.col("text").isNotNull()).select("text")
    repeated = countmin.repeated_hashes(texts, lambda column: shingle_sets(column, size))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in (b.column(0).slice(i, j - i) for b in batches for i, j in slices(b.column(0))):
            nodes, sizes, lists = [], [], []
            for s in shingle_sets(column, size):
                if len(s):
                    found = s[countmin.maybe_repeated(repeated.value, s)]
                    if len(found) >= _least_overlap(len(s), percent):
                        key = mixed(s * np.uint64(0x9FB21C651E98DF25)).sum(dtype=np.uint64)
                        nodes.append(mixed(np.array([key]))[0].astype(np.int64))
                        sizes.append(len(s))
                        lists.append(found.view(np.int64))
            if nodes:
                yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                                       pa.array(lists, pa.list_(pa.int64()))],
                                      ["node", "n", "shingles"])

    found = texts.mapInArrow(keep, "node long, n long, shingles array<long>")
    found = found.groupBy("node").agg(F.first("n").alias("n"), F.first("shingles").alias("shingles"))
    with small_batches(docs.sparkSession):
        found = kept.stage(found, "repeated_shingles")
    repeated.destroy()
    return found


def _segments(sets: DataFrame, percent: int) -> DataFrame:
    """Cut each set into segments along the global order.

    The order is by level (how often a shingle occurs, in powers of two),
    then by hash; a fragment is one level and an eighth of the hashes.
    """
    rows = sets.select("node", "n", F.explode("shingles").alias("h"))
    often = rows.groupBy("h").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    placed = rows.join(often, "h").withColumn(
        "fragment", (F.floor(F.log2("df")) * 8 + F.shiftright("h", 61) + 4).cast("int"))
    parts = placed.groupBy("node", "n", "fragment").agg(F.sort_array(F.collect_list("h")).alias("segment"))
    whole = parts.groupBy("node", "n").agg(
        F.sum(F.size("segment")).alias("r"),
        F.sort_array(F.collect_list(F.struct("fragment", "segment"))).alias("segments"))
    return whole.where(F.col("r") * 100 >= F.col("n") * percent)


def _similar(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar: overlaps by fragment, summed per pair."""
    parts = segments.select("node", F.explode("segments").alias("s")).select("node", "s.*")
    left = parts.select(F.col("node").alias("a"), "fragment", F.col("segment").alias("sa"))
    right = parts.select(F.col("node").alias("b"), "fragment", F.col("segment").alias("sb"))
    overlap = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .withColumn("shared", F.size(F.array_intersect("sa", "sb")))
               .groupBy("a", "b", "na", "nb").agg(F.sum("shared").alias("shared")))
    return overlap.where(F.col("shared") * (100 + percent) >= (F.col("na") + F.col("nb")) * percent)


def _may_link(percent: int):
    """Sizes and numbers of repeated shingles that allow enough overlap."""
    return (F.least("ra", "rb") * (100 + percent)) >= (F.col("na") + F.col("nb")) * percent


def _with_possible_partners(lists: DataFrame, percent: int) -> DataFrame:
    """Leave out of each list the documents that no size in the list allows a link.

    ``room`` is the largest partner (times ``percent``) that a document's
    repeated shingles could cover, so this is :func:`_may_link` for the best
    partner. Copies with many edits of their own leave the lists here.
    """
    room, size = F.col("r") * (100 + percent) - F.col("n") * percent, F.col("n") * percent
    best = lists.groupBy("h").agg(F.min(size).alias("least"), F.max(room).alias("most"))
    return lists.join(best, "h").where((room >= F.col("least")) & (size <= F.col("most"))).drop("least", "most")


def similar_groups(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Connected nodes of ``sets`` (node, n, shingles): node and root of its group."""
    kept = Stages()
    segments = kept.stage(_segments(sets, percent), "shingle_segments")
    # Of the rarest shingles of a set, those that no other set has are gone already.
    order = F.flatten(F.transform("segments", lambda s: s["segment"]))
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.col("r"))
    rare = kept.stage(segments.where(prefix > 0)
                      .select("node", "n", "r", F.explode(F.slice(order, 1, prefix.cast("int"))).alias("h")),
                      "rare_shingles")

    # The member with most repeated shingles is closest to the others.
    rank = F.struct((F.col("r") / F.col("n")).alias("share"), F.col("node"), F.col("n"), F.col("r"))
    centres = (rare.groupBy("h").agg(F.max(rank).alias("c"), F.count(F.lit(1)).alias("k")).where("k > 1")
               .select("h", F.col("c.node").alias("a"), F.col("c.n").alias("na"), F.col("c.r").alias("ra")))
    others = rare.select("h", F.col("node").alias("b"), F.col("n").alias("nb"), F.col("r").alias("rb"))
    near = (others.join(centres, "h").where((F.col("a") != F.col("b")) & _may_link(percent))
            .select("a", "b", "na", "nb").distinct())
    near = kept.stage(near, "pairs_with_centres")
    links = kept.stage(_similar(near, segments, percent).select("a", "b"), "similar_pairs")
    groups = kept.stage(connected_components(links), "groups")

    # What remains: documents of different groups that share a rare shingle. Every step reads its
    # lists twice, so each is written first: as one plan they would double with every step.
    last = Stages()
    grouped = last.stage(rare.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")),
                         "rare_shingles_of_groups")
    for _ in range(2):
        # The second time, documents that left no longer count as partners.
        following = Stages()
        grouped = following.stage(_with_possible_partners(grouped, percent), "rare_shingles_of_partners")
        last.clear()
        last = following
    between = (grouped.groupBy("h").agg(F.min("root").alias("lo"), F.max("root").alias("hi"),
                                        F.count(F.lit(1)).alias("k"))
               .where("lo < hi").select("h", "k"))
    grouped = kept.stage(grouped.join(between, "h"), "rare_shingles_between_groups")
    last.clear()
    few = grouped.where(F.col("k") <= LIST)
    left = few.select("h", F.col("node").alias("a"), F.col("n").alias("na"), F.col("r").alias("ra"),
                      F.col("root").alias("roota"))
    right = few.select("h", F.col("node").alias("b"), F.col("n").alias("nb"), F.col("r").alias("rb"),
                       F.col("root").alias("rootb"))
    rest = (left.join(right, "h")
            .where((F.col("a") < F.col("b")) & (F.col("roota") != F.col("rootb")) & _may_link(percent))
            .select("a", "b", "na", "nb").distinct())
    more = _similar(rest, segments, percent).select("a", "b")
    many = _links_in_blocks(grouped.where(F.col("k") > LIST), segments, percent)
    joined = groups.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))
    found = connected_components(joined.unionByName(more).unionByName(many))
    kept.clear()
    return found


def _links_in_blocks(lists: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Links among the many documents that share one rare shingle, compared in blocks.

    A list is cut into blocks, and two blocks at a time are compared inside a
    task. Only links that connect the blocks' documents leave it, never
    more than there are documents.
    """
    blocks = F.ceil(F.col("k") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    pairs = (lists.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("h", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "n"))
    sets = segments.select("node", F.flatten(F.transform("segments", lambda s: s["segment"])).alias("shingles"))

    def compare(table: pa.Table) -> pa.Table:
        node, n = table["node"].to_numpy(), table["n"].to_numpy()
        lists_ = table["shingles"].combine_chunks()
        row = np.repeat(np.arange(len(node)), np.diff(lists_.offsets.to_numpy()))
        found, place = np.unique(lists_.flatten().to_numpy(), return_inverse=True)
        shared = np.zeros((len(node), len(node)), np.int64)
        for start in range(0, len(found), FRAGMENT):
            # One fragment of the order at a time: partial overlaps add up.
            inside = (place >= start) & (place < start + FRAGMENT)
            has = np.zeros((len(node), min(FRAGMENT, len(found) - start)), np.float32)
            has[row[inside], place[inside] - start] = 1
            shared += (has @ has.T).astype(np.int64)
        linked = shared * (100 + percent) >= (n[:, None] + n[None, :]) * percent
        np.fill_diagonal(linked, True)
        least = np.arange(len(node))
        while True:
            new = np.where(linked, least[None, :], len(node)).min(1)
            if (new == least).all():
                break
            least = new
        tied = least != np.arange(len(node))
        return pa.table({"a": node[tied], "b": node[least[tied]]})

    return (pairs.join(sets, "node").groupBy("h", "i", "j").applyInArrow(compare, "a long, b long").distinct())


def _sets_and_groups(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each distinct row (id, version) with its set and number of copies, and the root of each similar set."""
    each = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"),
                       _set_keys(size)("text").alias("set"))
    each = each.select("id", "version", "set.*").groupBy("id", "version", "n", "node").agg(F.count(F.lit(1)).alias("copies"))
    with small_batches(docs.sparkSession):
        each = staged(each, "shingle_sets")
    kept = Stages()
    groups = staged(similar_groups(_repeated_shingles(docs, size, percent, kept), percent), "similar_groups")
    kept.clear()
    return each, groups


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Give every document the smallest ``doc_id`` that links of similar sets reach.

    A document's set holds its distinct shingles of ``size`` words, A-Z
    lower-cased; with fewer words the whole sequence is its one shingle. Two
    documents link when ``100 * shared >= percent * union``. Returns the
    columns of ``docs`` plus ``n_shingles`` (size of the set) and
    ``component_id``, which replace columns of these names.

    Texts that are NULL or have no words have an empty set and link with
    nothing, equal ones neither: their ``component_id`` is their own id.
    Rows that repeat a ``doc_id`` count as documents of their own. An empty
    table gives an empty table. Sets are told apart by 64-bit hashes.
    """
    each, groups = _sets_and_groups(docs, size, percent)
    nodes = (each.where("n > 0").groupBy("node").agg(F.min("id").alias("first"))
             .join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    # Written first, so that Spark may split a group with very many members over several tasks.
    least = staged(nodes.groupBy("root").agg(F.min("first").alias("component_id")), "least_of_groups")
    named = nodes.join(least, "root").select("node", "component_id")
    found = each.join(named, "node", "left").select(
        "id", "version", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")).alias("f")
    rows = packed(docs, id=F.col("doc_id"), version=F.xxhash64("text")).alias("r")
    same = F.col("r.id").eqNullSafe(F.col("f.id")) & (F.col("r.version") == F.col("f.version"))
    return unpacked(rows.join(found, same).select("row", "n_shingles", "component_id"),
                    ["n_shingles", "component_id"])


def one_of_each_group(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Keep exactly one row of each group of nearly equal documents (see :func:`near_duplicate_groups`).

    The row with the smallest ``doc_id`` stays, one without an id only where
    no row has any. Between rows of equal or no id the smallest hash of the
    text decides, then that of the whole row. Groups are told apart by their
    texts, so different texts under one ``doc_id``, or without one, all stay.
    Rows whose text is NULL or has no words all stay.
    """
    each, groups = _sets_and_groups(docs, size, percent)
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "version", "copies")
    first = (each.where("n > 0").groupBy("node").agg(F.min(rank).alias("first"))
             .join(groups, "node", "left").groupBy(F.coalesce("root", "node").alias("root"))
             .agg(F.min("first").alias("first")).select("root", "first.id", "first.version", "first.copies"))
    wordless = each.where("n = 0").select(F.lit(None).cast("long").alias("root"), "id", "version",
                                          F.lit(1).cast("long").alias("copies"))
    chosen = staged(first.unionByName(wordless), "chosen_documents")
    rows = packed(docs, id=F.col("doc_id"), version=F.xxhash64("text")).alias("r")

    def among(those: DataFrame) -> DataFrame:
        same = F.col("r.id").eqNullSafe(F.col("c.id")) & (F.col("r.version") == F.col("c.version"))
        return rows.join(those.alias("c"), same).select("root", "row")

    kept = among(chosen.where("copies = 1")).select("row")
    if not chosen.where("copies > 1").isEmpty():
        # Only copies that share id and text have to be reduced; each task does so before it sends rows on.
        copies = among(chosen.where("copies > 1")).groupBy("root").agg(F.min_by("row", F.xxhash64("row")).alias("row"))
        kept = kept.unionByName(copies.select("row"))
    return unpacked(kept, [])
