"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import Stages


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``. Each round points every node
    and its larger neighbours at the smallest node around it, then shortens
    the chains that remain, until a round changes nothing; the number of
    rounds grows with the logarithm of the longest chain. Returns ``node``
    and ``root`` for every node of a link; nodes without links don't appear.
    """
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u != v").distinct())
    last = Stages()
    edges = last.stage(edges, "links")
    state = None
    while True:
        # Links of the round before and what led to the new ones are removed once these are written.
        passing, following = Stages(), Stages()
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Written first, so that both sides of the join are plain tables and Spark may split a
        # node with very many links over several tasks.
        least = passing.stage(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")),
                              "least_neighbours")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = passing.stage(large.where("u != v").distinct(), "links")
        least = passing.stage(large.groupBy("u").agg(F.min("v").alias("m")), "least_neighbours")
        small = large.join(least, "u")
        edges = (small.select("u", F.col("m").alias("v"))
                 .unionAll(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                 .distinct())
        edges = following.stage(edges, "links")
        passing.clear()
        last.clear()
        last = following
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionAll(roots.select("node", F.col("node").alias("root"))))
