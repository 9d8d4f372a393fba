"""Keep per-client visit, hit, time and page-view totals current as sessions stream in.

The running totals live in the streaming state (one row per client); each
micro-batch emits the clients it changed. The sink is a keyed change log:
batch ``n`` writes folder ``batch_id=n`` (a replay replaces it), and readers
take each client's row from its newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.functions import columns as C
from lapsewatch.streaming.session_ingest import BATCH_BYTES, session_stream


def running_totals(stream: DataFrame) -> DataFrame:
    """Running per-client totals of valid sessions (streaming state)."""
    return (stream.where(C.valid_session())
            .groupBy(F.col("clientId").alias("client_id"))
            .agg(F.sum("totals.visits").alias("sessions"),
                 F.sum(F.coalesce("totals.hits", F.lit(0))).alias("no_hits"),
                 F.sum(F.coalesce("totals.timeOnSite", F.lit(0))).alias("session_duration"),
                 F.sum(F.coalesce("totals.pageviews", F.lit(0))).alias("page_views")))


def _write_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def start_client_rollup(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_bytes_per_trigger: int = BATCH_BYTES) -> StreamingQuery:
    """Start the rollup over what is available, writing changed clients to the change log."""
    totals = running_totals(session_stream(spark, source, max_bytes_per_trigger))
    return (totals.writeStream.outputMode("update").foreachBatch(_write_batch(table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_rollup(spark: SparkSession, table: str) -> DataFrame:
    """Each client's newest totals from the change log."""
    log = spark.read.parquet(table)
    cols = ["sessions", "no_hits", "session_duration", "page_views"]
    newest = log.groupBy("client_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("t"))
    return newest.select("client_id", *[F.col(f"t.{c}").alias(c) for c in cols])
