"""Answer and log single-client lookups as requests stream in.

Requests are validated per row and joined to a fixed table of latest
scores (a stream-static join). Each micro-batch writes its log rows to its own
``batch_id`` folder (a replay replaces it); the log is keyed by (client, time)
when read. No streaming state is kept, so requests that arrive out of time
order are answered like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch import schemas
from lapsewatch.operators import requests as Q


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Lookup requests read as a stream from a folder of Parquet files."""
    return (spark.readStream.schema(schemas.LOOKUP_REQUESTS)
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))


def _write_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def start_access_log(spark: SparkSession, source: str, latest: DataFrame, table: str,
                     checkpoint: str, max_files_per_trigger: int = 16) -> StreamingQuery:
    """Log valid single-client lookups against ``latest`` (client_id, prediction)."""
    found = Q.lookup_predictions(Q.validate_requests(request_stream(spark, source,
                                                                    max_files_per_trigger)),
                                 latest)
    rows = found.select("client_id", "tstamp",
                        F.when(F.col("found"), F.col("prediction")).otherwise(F.lit(-1.0))
                        .alias("prediction"))
    return (rows.writeStream.outputMode("append").foreachBatch(_write_batch(table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_access_log(spark: SparkSession, table: str) -> DataFrame:
    """The log keyed by (client, time)."""
    log = spark.read.parquet(table)
    return log.dropDuplicates(["client_id", "tstamp"]).select("client_id", "tstamp", "prediction")
