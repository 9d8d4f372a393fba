"""Reports on what moves labels and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.functions import columns as C
from lapsewatch.operators import insights as I, model as M
from lapsewatch.plans import scores
from lapsewatch.plans.modeling import saved_model_and_clients
from lapsewatch.plans.runs import HOST
from lapsewatch.plans.sessions import sessions_table
from lapsewatch.plans.snapshots import current_store
from lapsewatch.plans.training import scheduled_sessions
from lapsewatch.sources.tables import read_table


def late_session_impact(spark: SparkSession, tables: str) -> DataFrame:
    """How sessions exported after a scoring run started would change its clients, to see which days to score again."""
    runs = read_table(spark, tables, "run_schedule").where(F.col("mode") == "prediction")
    found = I.late_impact(scheduled_sessions(sessions_table(spark, tables), runs, "prediction"))
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c)
              for c in ("clients_then", "clients_now", "clients_changed", "late_sessions")]
    return runs.select("run_id", "run_day", "website_url").join(found, "run_id", "left") \
        .select("run_id", "run_day", "website_url", *counts)


def churn_label_stability(spark: SparkSession, tables: str) -> DataFrame:
    """How often a client's churn label flips between consecutive capture days, and how often the threshold is why."""
    return I.label_stability(current_store(spark, tables, "training_snapshots",
                                           schemas.SNAPSHOT_KEY + ["days_since_last_session"]))


def explain_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Which features push each client's churn score above or below the average client's."""
    path, scaled = saved_model_and_clients(spark, tables, "explain_scores")
    return I.contributions(scaled, M.load_model(spark, path))


def risk_by_content_section(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Which parts of the site the clients of each risk segment read."""
    latest = scores.latest_predictions(spark, tables).select("client_id", C.risk_bucket("prediction").alias("bucket"))
    return I.segments_by_section(sessions_table(spark, tables), latest.where(F.col("bucket").isNotNull()), host)
