"""Session shard audit: the first rule each row breaks, counted per day, and a quarantine.

Rules, in order: ``duplicate`` (an exact copy of another row; one copy of
each group of copies is not a duplicate), ``no_client``, ``not_a_visit``
(visits not 1, NULL included), ``no_hits`` (NULL or empty hits) and
``pageviews_exceed_hits``; rows breaking none are ``ok``.

Copies are found in two phases that stay exact. First every row is
reduced to a 128-bit fingerprint (two 64-bit hashes of all columns) plus
its day and reason, and only those few bytes are shuffled: a fingerprint
seen once is a row without copies. Rows whose fingerprint repeats -- true
copies, or in theory a collision -- are then grouped on every column, so
the full-row shuffle covers only candidate copies, and Spark combines
them per map task first, so even a group of copies holding a large share
of the table reaches the reducers as one row per task. Quarantining
``n`` copies re-expands them in bounded chunks spread over the cluster
instead of in the task that owns the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quarantined copies are re-expanded in chunks of at most this many rows.
COPY_CHUNK = 100_000


def first_broken_rule() -> Column:
    """Reason of a distinct row, ignoring the duplicate rule."""
    visits = F.col("totals.visits")
    hits = F.col("hits")
    return (F.when(F.col("clientId").isNull(), F.lit("no_client"))
            .when(~F.coalesce(visits == 1, F.lit(False)), F.lit("not_a_visit"))
            .when(hits.isNull() | (F.size(hits) == 0), F.lit("no_hits"))
            .when(F.coalesce(F.col("totals.pageviews") > F.col("totals.hits"), F.lit(False)),
                  F.lit("pageviews_exceed_hits"))
            .otherwise(F.lit("ok")))


def fingerprinted(sessions: DataFrame) -> DataFrame:
    """Rows with two independent 64-bit hashes of all columns and their own reason."""
    cols = [F.col(c) for c in sessions.columns]
    return sessions.select(
        "*", F.xxhash64(*cols).alias("_h1"), F.xxhash64(F.lit("second"), *cols).alias("_h2"),
        first_broken_rule().alias("_reason"))


def fingerprint_counts(fp: DataFrame) -> DataFrame:
    """Rows per (fingerprint, day, reason); only these small columns are shuffled."""
    return fp.groupBy("_h1", "_h2", "date", "_reason").agg(F.count(F.lit(1)).alias("_n"))


def distinct_rows(sessions: DataFrame) -> DataFrame:
    """Each distinct row once, with how many copies of it exist and its own reason."""
    cols = sessions.columns
    return (sessions.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("_reason", first_broken_rule()))


def audit_counts(distinct: DataFrame, singles: DataFrame | None = None) -> DataFrame:
    """Rows per (date, reason) from distinct rows with copy counts, plus rows without copies.

    ``singles`` holds (date, _reason, _n) counts of rows known to have no copy.
    """
    own = distinct.select("date", F.col("_reason").alias("reason"), F.lit(1).cast("bigint").alias("n"))
    dups = distinct.where(F.col("_copies") > 1).select(
        "date", F.lit("duplicate").alias("reason"), (F.col("_copies") - 1).alias("n"))
    parts = own.unionByName(dups)
    if singles is not None:
        parts = parts.unionByName(singles.select("date", F.col("_reason").alias("reason"),
                                                 F.col("_n").cast("bigint").alias("n")))
    return parts.groupBy("date", "reason").agg(F.sum("n").alias("rows"))


def _chunks(n: Column, size: int) -> Column:
    """Sizes of ceil(n / size) chunks that add up to n."""
    idx = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / size).cast("bigint"))
    return F.transform(idx, lambda i: F.least(F.lit(size).cast("bigint"), n - i * size))


def quarantine_rows(distinct: DataFrame, columns: list[str], num_partitions: int,
                    chunk: int = COPY_CHUNK) -> DataFrame:
    """Every row that is not ok, with its reason (``duplicate`` for the extra copies)."""
    broken = distinct.where(F.col("_reason") != "ok").select(
        *columns, F.col("_reason").alias("reason"))
    pieces = (distinct.where(F.col("_copies") > 1)
              .select(*columns, F.explode(_chunks(F.col("_copies") - 1, chunk)).alias("_n"))
              .repartition(num_partitions))
    copies = pieces.select(*columns, F.explode(F.array_repeat(F.lit("duplicate"),
                                                              F.col("_n").cast("int")))
                           .alias("reason"))
    return broken.unionByName(copies)
