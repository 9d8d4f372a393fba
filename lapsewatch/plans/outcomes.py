"""Reports that hold labels, models and scores against what the clients did afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.functions import columns as C
from lapsewatch.operators import many_runs, model as M, outcomes as O, registry as R
from lapsewatch.plans.runs import SEED, Run
from lapsewatch.plans.scores import risk_buckets
from lapsewatch.plans.sessions import sessions_table
from lapsewatch.plans.training import scheduled_clients, scheduled_sessions
from lapsewatch.sources.tables import read_table


def backtest_models(run: Run, clients: DataFrame, seed: int = SEED) -> tuple[DataFrame, dict]:
    """Churn probabilities of every run's test clients from a model fitted on that run's other clients.

    ``clients`` holds the labelled clients of all runs. Returns the scored
    test clients and the weights of each run that a model could be fitted for.
    """
    wanted = clients.select("run_id", "client_id", "churned", "returned",
                            *[F.col(c).cast("double").alias(c) for c in schemas.MODEL_FEATURES])
    scaled = run.stage(many_runs.scale_runs(wanted, "run_id").withColumn("split", M.split_column(seed)), "scaled")
    weights = many_runs.fit_models(scaled.where("split = 'train'"), "run_id")
    return many_runs.score_runs(scaled.where("split = 'test'"), "run_id", weights), weights


def backtest_training_runs(spark: SparkSession, tables: str) -> DataFrame:
    """How well the labels and models of all scheduled training runs foretold the interval that followed.

    One row per run. A client was foretold well when it was labelled (or
    scored above 0.5) and stayed away, or wasn't and came back to the site.
    """
    run = Run.start(spark, "backtest_training_runs")
    schedule = read_table(spark, tables, "run_schedule").where(F.col("mode") == "training")
    sessions = sessions_table(spark, tables)
    keys = ["run_id", "client_id"]
    clients = run.stage(scheduled_clients(sessions, schedule, "training").drop("session_dates"), "clients")
    back = (scheduled_sessions(sessions, schedule, "prediction")
            .select("run_id", F.col("clientId").alias("client_id")).distinct().withColumn("returned", F.lit(True)))
    back = run.stage(back, "returned")
    labeled = run.stage(
        many_runs.label_runs(clients, "run_id").join(back, keys, "left")
        .withColumn("returned", F.coalesce("returned", F.lit(False))), "labeled")
    scored, _ = backtest_models(run, labeled)
    labels = labeled.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("clients"), F.first("threshold").alias("threshold"),
        F.sum(F.col("churned").cast("long")).alias("churned"), F.count_if("returned").alias("returned"),
        O.share((F.col("churned") == 1) != F.col("returned")).alias("label_accuracy"))
    models = (scored.where(F.col("prediction").isNotNull()).groupBy("run_id")
              .agg(O.share((F.col("prediction") > 0.5) != F.col("returned")).alias("model_accuracy")))
    none = F.lit(0).cast("long")
    return (schedule.select("run_id", "run_day", "website_url").join(labels, "run_id", "left")
            .join(models, "run_id", "left")
            .select("run_id", "run_day", "website_url", F.coalesce("clients", none).alias("clients"), "threshold",
                    F.coalesce("churned", none).alias("churned"), F.coalesce("returned", none).alias("returned"),
                    "label_accuracy", "model_accuracy"))


def score_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Did clients come back after they were scored? Return rates per model and risk segment.

    Each model has its own horizon, the days after which it counts an absent
    client as churned; scores too recent for their outcome to be known are left out.
    """
    run = Run.start(spark, "score_outcomes")
    sessions = sessions_table(spark, tables)
    last = sessions.agg(F.max("date")).first()[0]
    scores = risk_buckets(spark, tables).where(F.col("bucket").isNotNull())
    registry = read_table(spark, tables, "model_registry")
    days = scores.select(F.col("prediction_date").alias("run_day")).distinct()
    chosen = R.model_for_each_run(days.select("run_day", F.lit("prediction").alias("mode"), F.lit(0).alias("run_id")),
                                  registry)
    models = R.valid_models(R.distinct_runs(registry)).groupBy("day_as_str", "unique_hash") \
        .agg(F.max_by("threshold", "tstamp").alias("horizon"))
    horizons = (chosen.join(models, ["day_as_str", "unique_hash"])
                .select(F.col("run_day").alias("prediction_date"), "unique_hash", "horizon")
                .where(F.datediff(C.parse_shard(F.lit(last)), "prediction_date") >= F.col("horizon")))
    judged = run.stage(scores.join(horizons, "prediction_date"), "judged_scores")
    visits = (sessions.where(C.valid_session()).select(F.col("clientId").alias("client_id"), C.parse_shard("date").alias("day"))
              .where("day is not null").distinct())
    return O.return_rates(O.next_visits(judged, visits))
