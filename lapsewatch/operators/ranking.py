"""Distributed ordinal positions and as-of lookups without single-task windows.

A window partitioned only by a low-cardinality key (a day) or by nothing
sends a whole group through one task. These operators instead range
partition the rows on (group, order), number rows inside each partition,
and add per-partition offsets computed from a table with one row per
(group, partition) -- its size is bounded by the partition count plus the
number of groups, so it is cheap to aggregate and join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.session import new_run_dir


def _range_sorted(df: DataFrame, keys: list[str], num_partitions: int | None) -> DataFrame:
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def _materialized(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared folder and continue from the files.

    Fixes the partition numbers and row ids computed from the range sort,
    and cuts the lineage for the passes that read them.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def positions(df: DataFrame, order: list[str], groups: list[str] | None = None,
              name: str = "position", count_name: str | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` within its ``groups``.

    ``order`` must be unique within a group. With ``count_name`` the
    group's row count is added too. The range-sorted rows are written to
    the shared folder so partition numbers and row ids stay fixed across
    the two passes that read them.
    """
    groups = list(groups or [])
    ranked = _materialized(_range_sorted(df, groups + order, num_partitions)
                           .withColumn("_b", F.spark_partition_id())
                           .withColumn("_m", F.monotonically_increasing_id()), "positions")
    stats = ranked.groupBy(*groups, "_b").agg(F.min("_m").alias("_m0"), F.count(F.lit(1)).alias("_c"))
    before = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy("_b")
    stats = stats.withColumn(
        "_off", F.coalesce(F.sum("_c").over(before.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    if count_name:
        stats = stats.withColumn(count_name, F.sum("_c").over(
            before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    s = stats.alias("s")
    joined = ranked.alias("r").join(s, _null_safe_on(ranked.alias("r"), s, groups + ["_b"])
                                    if groups else F.col("r._b") == F.col("s._b"))
    out_cols = [F.col(f"r.{c}") for c in df.columns]
    out_cols.append((F.col("s._off") + F.col("r._m") - F.col("s._m0") + 1).alias(name))
    if count_name:
        out_cols.append(F.col(f"s.{count_name}"))
    return joined.select(*out_cols)


def running_max_before(df: DataFrame, groups: list[str], order: list[str], value: str,
                       name: str, num_partitions: int | None = None,
                       inclusive: bool = True) -> DataFrame:
    """Add, per row, the maximum of ``value`` over rows of its group at or before it in ``order``.

    Rows whose ``value`` is NULL take part only as probes. Used as an
    as-of lookup: probe rows learn the largest position of the data rows
    sorted before them. With ``inclusive=False`` the row itself is left
    out, which for a value rising with ``order`` gives the previous row's
    value (a lag that never needs the whole group in one task).
    """
    chunks = _materialized(_range_sorted(df, groups + order, num_partitions)
                           .withColumn("_b", F.spark_partition_id()), "running_max")
    inside = (Window.partitionBy(*groups, "_b").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    local = chunks.withColumn("_local", F.max(value).over(inside))
    chunk_max = chunks.groupBy(*groups, "_b").agg(F.max(value).alias("_cm"))
    before = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy("_b") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.withColumn("_carry", F.max("_cm").over(before)).drop("_cm")
    c = carry.alias("c")
    l = local.alias("l")
    joined = l.join(c, _null_safe_on(l, c, groups + ["_b"]))
    return joined.select(*[F.col(f"l.{x}") for x in df.columns],
                         F.greatest(F.col("l._local"), F.col("c._carry")).alias(name))
