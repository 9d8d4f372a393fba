"""Mixes sources to target weights with a low-discrepancy schedule.

Slots of a fixed number of words are dealt to sources by mapping golden-ratio
points through the cumulative weights, so every stretch of the schedule has
nearly the target mix. The n-th slot of a source takes the n-th block of its
shuffled documents; after the last block the source starts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.frames import packed, staged, unpacked, words_of

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 64
MOST_PASSES = 2
# Slots, and groups of documents in one source, that are numbered together.
SLOTS = 1 << 16
GROUPS = 1 << 10


def mixing_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2),
                   most: int = MOST_PASSES) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``weight`` and ``target``.

    ``sizes`` has one row per source (source, source_size). Sources take the
    weights in turn, in code point order with NULL last. They share
    ``share`` times all words by weight; no target exceeds ``most`` times
    its source, and the excess is shared again by weight until none does.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    table = staged(sizes.withColumn("weight", turn), "source_weights")
    limit = F.col("source_size") * most
    total = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        # Targets are level * weight, or the limit where that is lower.
        full = F.col("weight") * F.lit(level) >= limit
        taken, open_ = table.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total - float(taken or 0)) / open_ if open_ else level
        if new <= level:
            break
        level = new
    return table.withColumn("target", F.least(F.col("weight") * F.lit(level), limit).cast("double"))


def schedule_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The schedule: ``slot``, ``source`` and ``turn``, the slot's number within its source from 0."""
    spark = targets.sparkSession
    # The last block of a source may be shorter, so a slot stands for the mean block.
    count = F.ceil(F.col("source_size") / block_words)
    rows = targets.where("target > 0").select(
        "source", (F.col("target") / (F.col("source_size") / count)).alias("slots"))
    upto = Window.orderBy(F.col("source").asc_nulls_last())
    ranges = staged(rows.withColumn("to", F.sum("slots").over(upto)).withColumn("from", F.col("to") - F.col("slots")),
                    "slot_ranges")
    total = ranges.agg(F.max("to")).first()[0] or 0.0
    n = int(round(total))
    # Ranges of the unit interval are cut at multiples of 1/1024, so a point meets only the few of its cell.
    cells = 1024
    scaled = ranges.select("source", (F.col("from") / total).alias("from"), (F.col("to") / total).alias("to")) \
        if total else ranges.select("source", "from", "to")
    by_cell = scaled.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("from") * cells).cast("int"), F.floor(F.col("to") * cells).cast("int"))))
    point = (F.col("slot") * F.lit(GOLDEN)) % 1
    slots = (spark.range(n).withColumnRenamed("id", "slot").withColumn("point", point)
             .withColumn("cell", F.floor(F.col("point") * cells).cast("int")))
    dealt = slots.join(by_cell, "cell").where("point >= from and point < to").select("slot", "source")
    # Slots are numbered within stretches of the schedule; counts of earlier stretches are added.
    # Written first, as both are made from them.
    dealt = staged(dealt.withColumn("stretch", F.floor(F.col("slot") / SLOTS)), "dealt_slots")
    counts = dealt.groupBy("source", "stretch").count()
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col("source").alias("s"), F.col("stretch").alias("t"),
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("source", "stretch").orderBy("slot")
    return (dealt.withColumn("n", F.row_number().over(within))
            .join(counts, F.col("source").eqNullSafe(F.col("s")) & (F.col("stretch") == F.col("t")))
            .select("slot", "source", (F.col("earlier") + F.col("n") - 1).alias("turn")))


def _places(docs: DataFrame, seed: int) -> DataFrame:
    """Where each document begins among the words of its shuffled source (``begin``)."""
    shuffled = docs.withColumn("h", F.xxhash64(F.lit(seed), "doc_id", "version")) \
        .withColumn("part", F.shiftright("h", 65 - GROUPS.bit_length()))
    sums = shuffled.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("s"), F.col("part").alias("p"),
                       F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"))
    within = (Window.partitionBy("source", "part").orderBy("h", "doc_id", "version")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (shuffled.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .select("doc_id", "source", "version", "size", (F.col("earlier") + F.col("inside")).alias("begin")))


def mix_sources(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2),
                block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """Say which words of each document the mix takes.

    Returns the columns of ``docs`` plus ``size`` (its words), ``source_size``
    and ``target`` of its source, ``taken`` (how many words the mix takes,
    repeats counted) and ``parts``: for each pass over the source that
    reaches the document, the words ``from`` to ``to`` that are taken. They
    replace columns of these names.

    A NULL text has no words; a NULL ``source`` is a source of its own. Rows
    with equal ``doc_id``, ``source`` and text are one document and get the
    same answer. A document is taken at most twice. Reruns give the same
    mix. An empty table gives an empty table.
    """
    text_words = F.size(words_of("text")).cast("long")
    each = staged(docs.select("doc_id", "source", F.xxhash64("text").alias("version"), text_words.alias("size"))
                  .distinct(), "document_sizes")
    targets = staged(mixing_targets(each.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    share, weights), "mixing_targets")
    placed = staged(_places(each, seed), "shuffled_documents")
    last = F.col("begin") + F.col("size") - 1
    blocks = (placed.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block_words),
                                                        F.floor(last / block_words))))
              .select("doc_id", "source", "version", "block",
                      (F.greatest("begin", F.col("block") * block_words) - F.col("begin")).alias("from"),
                      (F.least(last + 1, (F.col("block") + 1) * block_words) - F.col("begin")).alias("to")))
    count = F.ceil(F.col("source_size") / block_words)
    # The schedule and what it takes are written first, so that the plan of the rows holds neither.
    slots = (schedule_slots(targets, block_words)
             .join(targets.select(F.col("source").alias("s"), count.alias("count")),
                   F.col("source").eqNullSafe(F.col("s")))
             .select(F.col("source").alias("s"), F.floor(F.col("turn") / F.col("count")).cast("int").alias("pass"),
                     (F.col("turn") % F.col("count")).alias("b"))
             .where(F.col("pass") < MOST_PASSES))
    slots = staged(slots, "block_turns")
    # Within one pass the blocks taken are the first ones, so a document's words are one stretch.
    taken = (blocks.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
             .groupBy("doc_id", "source", "version", "pass")
             .agg(F.min("from").alias("from"), F.max("to").alias("to"))
             .groupBy("doc_id", "source", "version")
             .agg(F.sum(F.col("to") - F.col("from")).alias("taken"),
                  F.sort_array(F.collect_list(F.struct("pass", "from", "to"))).alias("parts")))
    taken = staged(taken, "taken_words")
    found = (placed.alias("p").join(taken.alias("t"), _same("p", "t"), "left")
             .join(targets.alias("g"), F.col("p.source").eqNullSafe(F.col("g.source")))
             .select(F.col("p.doc_id").alias("doc_id"), F.col("p.source").alias("source"),
                     F.col("p.version").alias("version"), "size", "source_size", "target",
                     F.coalesce("taken", F.lit(0)).alias("taken"), "parts"))
    rows = packed(docs, doc_id=F.col("doc_id"), source=F.col("source"), version=F.xxhash64("text"))
    return unpacked(rows.alias("r").join(found.alias("f"), _same("r", "f"))
                    .select("row", "size", "source_size", "target", "taken", "parts"),
                    ["size", "source_size", "target", "taken", "parts"])


def _same(a: str, b: str) -> Column:
    """The same document on both sides of a join, NULLs included."""
    return (F.col(f"{a}.version") == F.col(f"{b}.version")) \
        & F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) \
        & F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def words_between(text: str, start: Column, stop: Column, size: Column) -> Column:
    """The words ``start`` to ``stop`` of a text; a text taken as a whole keeps its own spaces."""
    return F.when((start == 0) & (stop == size), F.col(text)).otherwise(
        F.array_join(F.slice(words_of(text), (start + 1).cast("int"), (stop - start).cast("int")), " "))
