"""Reports over published churn scores and the publishing job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import scores as SC
from lapsewatch.plans.runs import PAGE_SIZE, RUN_DAY, Run
from lapsewatch.sources.tables import read_table


def score_writes(spark: SparkSession, tables: str) -> DataFrame:
    """The score writes as they arrived."""
    return read_table(spark, tables, "score_history")


def history(spark: SparkSession, tables: str) -> DataFrame:
    """One score per (day, client): the newest write."""
    return SC.publish_history(score_writes(spark, tables))


def publish(run: Run, writes: DataFrame) -> DataFrame:
    """Publish score writes to the by-date history, the latest scores and the daily segment counts.

    The newest write of a client and day stays in the history, and its newest
    write of any day in the latest-score table, so repeating a batch, or an
    older one that comes late, gives the same tables. Segment counts cover the
    whole merged days, not only the clients of this batch. Returns the history.
    """
    batch = run.stage(SC.publish_history(writes), "publish_batch")
    merged = run.table("score_history").merge(batch)
    run.table("latest_predictions").merge(SC.newest_scores(batch))
    days = [r[0] for r in batch.select("prediction_date").distinct().collect()]
    written = merged.where(F.col("prediction_date").isin(days))
    run.table("risk_statistics").replace_parts(SC.prediction_statistics(SC.risk_buckets(written)))
    return merged


def publish_daily_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the score writes and return the by-date history."""
    return publish(Run.start(spark, "publish_daily_predictions"), score_writes(spark, tables))


def latest_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Each client's most recently written score and the day it belongs to."""
    return SC.latest_predictions(score_writes(spark, tables))


def risk_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Each published score with its risk segment."""
    return SC.risk_buckets(history(spark, tables))


def prediction_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day segment counts, kept in a statistics table partitioned by day."""
    run = Run.start(spark, "prediction_statistics")
    return run.table("risk_statistics").replace(SC.prediction_statistics(risk_buckets(spark, tables)))


def statistics_for_date(spark: SparkSession, tables: str, day=RUN_DAY) -> DataFrame:
    """The four segment counts of one scoring day, or no row."""
    return SC.statistics_for_date(SC.prediction_statistics(risk_buckets(spark, tables)), day)


def predictions_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's scores in client-id order, in pages of 100 with a continuation cursor."""
    return SC.predictions_pages(history(spark, tables), PAGE_SIZE)


def client_score_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Per-client score sequences.

    Reruns collapse first, combined map-side, so the per-client window
    only ever sees one row per client and scored day.
    """
    return SC.client_score_timeline(history(spark, tables))


def risk_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Clients moving between segments since their previous scored day."""
    return SC.risk_transitions(risk_buckets(spark, tables))


def stale_latest_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Clients whose latest score is older than the newest scoring day."""
    writes = score_writes(spark, tables)
    newest = writes.agg(F.max("prediction_date").alias("d")).first()["d"]
    latest = SC.latest_predictions(writes)
    if newest is None:
        return SC.stale_latest_scores(latest.where(F.lit(False)), None)
    return SC.stale_latest_scores(latest, newest)


def segment_share_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Daily share of each risk segment and its change since the previous scored day."""
    return SC.segment_share_trend(SC.prediction_statistics(risk_buckets(spark, tables)))
