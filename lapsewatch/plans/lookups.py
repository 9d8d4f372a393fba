"""Lookup requests answered from the published tables, and their access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators import registry as R, requests as Q, scores as SC
from lapsewatch.plans.runs import MODEL_STATISTICS_LIMIT, PAGE_SIZE, Run, now
from lapsewatch.sources.tables import read_table


def requests(spark: SparkSession, tables: str) -> DataFrame:
    """The lookup request table."""
    return read_table(spark, tables, "lookup_requests")


def validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Each request's status by its route's rules."""
    return Q.validate_requests(requests(spark, tables)).select("request_id", "route", "status")


def _answered(run: Run, tables: str) -> DataFrame:
    """Single-client requests with their scores.

    The latest scores are staged first: adaptive execution can split a client
    that is asked for very often only when both sides of the join are plain scans.
    """
    latest = run.stage(SC.latest_predictions(read_table(run.spark, tables, "score_history")), "latest_scores")
    return Q.lookup_predictions(Q.validate_requests(requests(run.spark, tables)), latest)


def lookup_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Valid single-client requests answered with the client's latest score, or not found."""
    found = _answered(Run.start(spark, "lookup_predictions"), tables)
    return found.select("request_id", "client_id", "found", "prediction")


def write_access_log(run: Run, lookups: DataFrame) -> DataFrame:
    """Append the lookups to the access log; of lookups of one client at one time the last written counts."""
    log = run.table("access_log").append(Q.access_log_rows(lookups).withColumn("logged_at", F.lit(now())))
    newest = log.groupBy("client_id", "tstamp").agg(F.max_by("prediction", "logged_at").alias("prediction"))
    return newest.select(*schemas.ACCESS_LOG.fieldNames())


def access_log(spark: SparkSession, tables: str) -> DataFrame:
    """The access log after logging every valid single-client lookup."""
    run = Run.start(spark, "access_log")
    return write_access_log(run, _answered(run, tables))


def request_rejection_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per UTC day, route and validation status."""
    return Q.rejection_summary(Q.validate_requests(requests(spark, tables)))


def answer_requests(run: Run, asked: DataFrame, latest: DataFrame, history: DataFrame,
                    registry: DataFrame) -> DataFrame:
    """Answer requests of all routes from score tables and log the single-client lookups."""
    validated = run.stage(Q.validate_requests(asked), "validated")
    stats = SC.prediction_statistics(SC.risk_buckets(history))
    model_rows = R.model_statistics(registry, MODEL_STATISTICS_LIMIT).count()
    write_access_log(run, Q.lookup_predictions(validated, latest))
    return Q.serve_lookup_batch(validated, latest, history, stats, model_rows, PAGE_SIZE)


def serve_lookup_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Answers to a batch of requests of all routes; prediction lookups are logged."""
    run = Run.start(spark, "serve_lookup_batch")
    writes = read_table(spark, tables, "score_history")
    return answer_requests(run, requests(spark, tables), run.stage(SC.latest_predictions(writes), "latest_scores"),
                           run.stage(SC.publish_history(writes), "history"),
                           read_table(spark, tables, "model_registry"))


def serve_published(run: Run, asked: DataFrame) -> DataFrame:
    """Answer requests from the scores and models that earlier runs published to the run's store."""
    return answer_requests(run, asked, run.table("latest_predictions").read(),
                           run.table("score_history").read(), run.table("model_registry").read())
