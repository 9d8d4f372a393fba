"""Keep every client's churn score current while its sessions stream in.

The streaming state holds one row of totals per client, so a session renews the
score of its own client only, however late it comes. Each micro-batch
writes the clients it changed to a change log (a replay replaces its folder)
and merges their scores into the store's latest-score table, where lookups
find them. Every merge rewrites the partitions of that table that it touches,
so on a large site few large batches are cheaper than many small ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch import schemas
from lapsewatch.functions import columns as C
from lapsewatch.operators import model as M, sessions as S
from lapsewatch.operators.scaling import ScalingModel
from lapsewatch.operators.schedule import windows
from lapsewatch.plans.prediction import newest_model_path
from lapsewatch.plans.runs import HOST, PREDICTION_DAYS, RUN_DAY, TRAINING_DAYS, Run, now
from lapsewatch.streaming.session_ingest import BATCH_BYTES, session_stream

TOTALS = ["sessions", "bounces", "events", "page_views", "session_duration", "updated_at"]


def running_features(counted: DataFrame) -> DataFrame:
    """Features of every client with more than one counted session so far (streaming state)."""
    totals = counted.groupBy(F.col("clientId").alias("client_id")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("totals.bounces").alias("bounces"),
        F.sum(F.coalesce("totals.hits", F.lit(0))).alias("no_hits"),
        F.sum(F.coalesce("totals.pageviews", F.lit(0))).alias("page_views"),
        F.sum(F.coalesce("totals.timeOnSite", F.lit(0))).alias("session_duration"),
        F.max(C.packed_device("device.deviceCategory", "date")).alias("device"),
        F.max("exported_at").alias("updated_at"))
    flags = [C.flag_from_packed("device", f.removeprefix("is_")).alias(f) for f in schemas.FLAG_FEATURES]
    return (totals.where("sessions > 1").withColumn("events", F.col("no_hits") - F.col("page_views"))
            .select("client_id", *TOTALS, *flags))


def score_totals(clients: DataFrame, scaling: ScalingModel, model: M.ChurnModel) -> DataFrame:
    """``clients`` with their totals and churn probability, scaled with saved parameters."""
    features = [F.col(c).cast("double").alias(c) for c in schemas.MODEL_FEATURES]
    scaled = scaling.transform(clients.select("client_id", F.struct(*TOTALS).alias("_totals"), *features))
    return M.score(scaled, model, keep=["client_id", "_totals"]).select("client_id", "_totals.*", "prediction")


def start_live_scores(run: Run, source: str, checkpoint: str, run_day: dt.date = RUN_DAY, host: str = HOST,
                      training_days: int = TRAINING_DAYS, prediction_days: int = PREDICTION_DAYS,
                      max_bytes_per_trigger: int = BATCH_BYTES) -> StreamingQuery:
    """Score the clients of what is available with the store's newest valid model.

    Raises :class:`~lapsewatch.plans.prediction.NoValidModel` without one. A restart needs the same store and checkpoint.
    """
    path = newest_model_path(run)
    model, scaling = M.load_model(run.spark, path), ScalingModel.load(run.spark, f"{path}/scaling")
    _, _, first, last = windows(run_day, training_days, prediction_days)

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{change_log(run)}/batch_id={batch_id}"
        score_totals(batch, scaling, model).write.mode("overwrite").parquet(folder)
        renewed = run.spark.read.parquet(folder).select("client_id", "prediction")
        run.table("latest_predictions").merge(
            renewed.withColumns({"prediction_date": F.lit(run_day), "scored_at": F.lit(now())}))

    counted = S.counted_sessions(session_stream(run.spark, source, max_bytes_per_trigger), host, first, last)
    return (running_features(counted).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def change_log(run: Run) -> str:
    """Where the store keeps the clients that each batch changed."""
    return run.store_path("live_scores")


def read_live_scores(run: Run) -> DataFrame:
    """Each client's newest totals and score."""
    values = F.struct(*TOTALS, "prediction")
    newest = run.spark.read.parquet(change_log(run)).groupBy("client_id").agg(F.max_by(values, "batch_id").alias("v"))
    return newest.select("client_id", "v.*")
