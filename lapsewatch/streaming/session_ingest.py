"""Stream exported sessions into a table partitioned by date, dropping exact re-exports.

Copies of a session are identical in every column, so they share its
``date``. Each batch is compared with the rows already stored for its dates
only; no state grows with the stream, and no row is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lapsewatch import schemas
from lapsewatch.functions.columns import MICROS_PER_DAY
from lapsewatch.sources.store import read_folder, unsorted_writes
from lapsewatch.sources.tables import read_sessions

# Size of the files that one batch takes.
BATCH_BYTES = 1 << 30
# A row is late when it lands more than this long after the end of its day.
LATE_AFTER_HOURS = 24
# Fingerprints of copies that every task may hold.
BROADCAST_PRINTS = 500_000
PRINTS = ["_h1", "_h2"]


def session_stream(spark: SparkSession, source: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Session exports read as a stream from a folder of Parquet files (subfolders included).

    Batches are limited by size, so that exports in many small files don't make many batches.
    Folder names are not read as columns, so copies that land in
    different arrival folders stay identical.
    """
    return (spark.readStream.schema(schemas.WEB_SESSIONS)
            .option("recursiveFileLookup", "true")
            .option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source))


def fingerprinted(sessions: DataFrame) -> DataFrame:
    """``sessions`` with two independent hashes of all their columns."""
    return sessions.withColumns({"_h1": F.xxhash64(*sessions.columns), "_h2": F.xxhash64(F.lit("second"), *sessions.columns)})


def repeated_prints(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Fingerprints of ``batch`` that occur more than once in it and ``stored`` together."""
    both = (fingerprinted(batch).select(*PRINTS, F.lit(True).alias("new"))
            .unionAll(fingerprinted(stored).select(*PRINTS, F.lit(False).alias("new"))))
    return (both.groupBy(*PRINTS).agg(F.count(F.lit(1)).alias("rows"), F.max("new").alias("new"))
            .where("rows > 1 and new").select(*PRINTS))


def new_sessions(batch: DataFrame, stored: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows of ``batch`` that ``stored`` lacks, each once; equal means equal in every column.

    Only rows with a fingerprint in ``repeated`` can have a copy and are compared in full.
    """
    new, old = fingerprinted(batch), fingerprinted(stored)
    doubtful = new.join(repeated, PRINTS, "left_semi").dropDuplicates().alias("n")
    same = F.lit(True)
    for c in new.columns:
        same &= F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    doubtful = doubtful.join(old.join(repeated, PRINTS, "left_semi").alias("o"), same, "left_anti")
    return new.join(repeated, PRINTS, "left_anti").unionByName(doubtful).select(*batch.columns)


def stored_sessions(spark: SparkSession, table: str, dates: list[str], before: int) -> DataFrame:
    """Sessions of ``dates`` that batches before number ``before`` stored; only these days' folders are read."""
    stored = read_folder(spark, table, T.StructType([*schemas.WEB_SESSIONS, T.StructField("batch_id", T.LongType())]))
    return stored.where(F.col("date").isin(dates) & (F.col("batch_id") < before)).drop("batch_id")


def _write_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        dates = [r["date"] for r in batch.select("date").distinct().collect()]
        stored = stored_sessions(batch.sparkSession, table, dates, batch_id).select(*batch.columns)
        repeated = repeated_prints(batch, stored).persist()
        try:
            # Whole sessions stay where they are unless very many have copies.
            known = F.broadcast(repeated) if repeated.count() <= BROADCAST_PRINTS else repeated
            new = new_sessions(batch, stored, known).withColumn("batch_id", F.lit(batch_id))
            # A batch that was stopped while it was written comes again and replaces its own folders.
            with unsorted_writes(batch.sparkSession):
                (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("date", "batch_id").parquet(table))
        finally:
            repeated.unpersist()
    return write


def start_session_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_bytes_per_trigger: int = BATCH_BYTES) -> StreamingQuery:
    """Append new sessions to ``table``, partitioned by date and batch, processing what is available."""
    return (session_stream(spark, source, max_bytes_per_trigger).writeStream
            .foreachBatch(_write_batch(table)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def late_flag() -> "F.Column":
    """Exported more than a day after the end of the session's UTC day (time-zone independent)."""
    day_end_us = (F.unix_date(F.to_date("date", "yyyyMMdd")).cast("long") + 1) * MICROS_PER_DAY
    late_us = F.lit(LATE_AFTER_HOURS * 3_600_000_000)
    return F.unix_micros("exported_at") > day_end_us + late_us


def ingest_summary(spark: SparkSession, table: str) -> DataFrame:
    """Per date shard: ingested rows and how many of them arrived late."""
    df = read_sessions(spark, table)
    return (df.groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late_flag(), F.lit(1))).alias("late_rows")))
