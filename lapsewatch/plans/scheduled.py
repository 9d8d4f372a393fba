"""Jobs over several runs: every configured site trained, every scheduled day scored and served."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators import many_runs, model as M, requests as Q, schedule as SCH
from lapsewatch.operators.schedule import windows
from lapsewatch.plans.lookups import requests, write_access_log
from lapsewatch.plans.prediction import newest_model_path
from lapsewatch.plans.runs import PREDICTION_DAYS, RUN_DAY, TRAINING_DAYS, Run, now
from lapsewatch.plans.scores import publish
from lapsewatch.plans.sessions import sessions_table
from lapsewatch.plans.training import scheduled_clients, train_and_register
from lapsewatch.sources.tables import read_table


def configured_sites(spark: SparkSession, tables: str) -> list[dict]:
    """Component, host and interval lengths (60 days where unset) of every site in the settings table."""
    config = read_table(spark, tables, "config_parameters")
    hosts = (config.where("parameter_name = 'website_url'").groupBy("component")
             .agg(F.max(F.regexp_replace("parameter_value", r"^\s+|\s+$", "")).alias("host")))
    rows = hosts.join(SCH.interval_config(config), "component", "left").orderBy("component").collect()
    return [{"component": r["component"], "host": r["host"],
             "training_days": r["days_training_interval"] or TRAINING_DAYS,
             "prediction_days": r["days_prediction_interval"] or PREDICTION_DAYS} for r in rows]


SITE_RUN = ("component string, website_url string, training_from date, training_to date, clients long, churned long, "
            "threshold double, accuracy double, loss double, is_model_valid boolean, unique_hash string")


def train_sites(spark: SparkSession, tables: str, sites: list[dict], run_day: dt.date = RUN_DAY,
                store: str | None = None) -> DataFrame:
    """Train every site with its own settings, tables and registry, and say how each run ended.

    Each site has a store of its own below ``store``. A site whose clients
    allow no model keeps its invalid registry row, and the others still run.
    """
    parent = Run.start(spark, "train_sites", store)
    found = []
    for site in sites:
        settings = {k: site[k] for k in ("host", "training_days", "prediction_days")}
        run = Run.start(spark, "train_site", parent.store_path("sites", site["component"]))
        try:
            info = train_and_register(run, tables, run_day, **settings)
        except M.NotTrainable:
            info = {"accuracy": None, "loss": None}
        # The run's first row carries its hash, whatever became of it.
        opened = run.table("model_registry").read().where(F.col("day_as_str") == run_day.isoformat())
        unique_hash = opened.agg(F.max_by("unique_hash", "tstamp")).first()[0]
        threshold = run.table("training_snapshots").read().agg(F.avg("days_since_last_session")).first()[0]
        clients, churned = run.table("training_features").read().agg(F.count(F.lit(1)), F.count_if(F.col("churned") == 1)).first()
        t_from, t_to, _, _ = windows(run_day, site["training_days"], site["prediction_days"])
        found.append((site["component"], site["host"], t_from, t_to, clients, churned, threshold, info["accuracy"],
                      info["loss"], info["accuracy"] is not None, unique_hash))
    return spark.createDataFrame(found, SITE_RUN)


def train_configured_sites(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly training for every site of the settings table, each ending in its own registered model."""
    return train_sites(spark, tables, configured_sites(spark, tables))


def score_schedule(run: Run, sessions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Score the clients of every scheduled prediction run with the newest model, and publish all of them.

    Windows, scaling and scores of all runs are worked out in the same jobs.
    Runs count in the order of their day, then number: a later one replaces a
    client's latest score, and its score of the same day. Publishing only
    merges, so a job that stopped and starts again leaves the same tables.
    """
    model = M.load_model(run.spark, newest_model_path(run))
    runs = schedule.where(F.col("mode") == "prediction")
    clients = run.stage(scheduled_clients(sessions, runs, "prediction").select(
        "run_id", "run_day", "client_id", *[F.col(c).cast("double").alias(c) for c in schemas.MODEL_FEATURES]), "clients")
    scaled = many_runs.scale_runs(clients, "run_id")
    scores = run.stage(M.score(scaled, model, keep=["run_id", "run_day", "client_id"]), "scores")
    started = now()
    order = [r["run_id"] for r in runs.select("run_id", "run_day").orderBy("run_day", "run_id").collect()]
    times = run.spark.createDataFrame([(r, started + dt.timedelta(microseconds=i)) for i, r in enumerate(order)],
                                      "run_id long, scored_at timestamp")
    publish(run, scores.join(times, "run_id").withColumnRenamed("run_day", "prediction_date"))
    return scores


def backfill_and_serve_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train, score every scheduled prediction run, publish, then answer client lookups from what was published."""
    run = Run.start(spark, "backfill_and_serve_scores")
    train_and_register(run, tables)
    score_schedule(run, sessions_table(spark, tables), read_table(spark, tables, "run_schedule"))
    return answer_from_history(run, requests(spark, tables))


def answer_from_history(run: Run, asked: DataFrame) -> DataFrame:
    """Each valid single-client request with the client's latest score, its day, and on how many days it was scored.

    Every answer goes to the access log, -1 when the client has no score.
    """
    days = run.table("score_history").read().groupBy("client_id").agg(F.count(F.lit(1)).alias("days_scored"))
    known = run.stage(run.table("latest_predictions").read().join(days, "client_id"), "known_clients")
    found = run.stage(Q.lookup_predictions(Q.validate_requests(asked), known), "answers")
    write_access_log(run, found)
    more = known.select("client_id", "prediction_date", "days_scored")
    return (found.join(more, "client_id", "left")
            .select("request_id", "client_id", "found", "prediction_date", "prediction",
                    F.coalesce("days_scored", F.lit(0).cast("long")).alias("days_scored")))
