"""Prediction-side jobs: extract ingest and the daily scoring run.

The daily run picks the newest valid model from the registry (and fails
before writing anything when there is none), empties and reloads the
prediction snapshot store from the prediction window, consolidates and
scales the clients, scores them with the saved model inside the JVM,
and publishes the scores: a keyed upsert into the latest-score table, a
replacement of the day's partition of the score history, and an upsert
of the day's risk counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators import model as M, registry as R, snapshots as SN
from lapsewatch.operators.scaling import ScalingModel, fit_scaling
from lapsewatch.plans.modeling import model_path
from lapsewatch.plans.runs import HOST, PREDICTION_DAYS, RUN_DAY, TRAINING_DAYS, Run, now
from lapsewatch.plans.scores import publish
from lapsewatch.plans.sessions import sessions_table
from lapsewatch.plans.training import ingest_extract, refresh_training_features, seed_snapshots, train_and_register


def ingest_prediction_extract(spark: SparkSession, tables: str) -> DataFrame:
    """The prediction snapshot store after ingesting this run's extract."""
    run = Run.start(spark, "ingest_prediction_extract")
    seed_snapshots(run, tables, "prediction")
    return ingest_extract(run, sessions_table(spark, tables), "prediction", RUN_DAY, TRAINING_DAYS, PREDICTION_DAYS,
                          HOST)


class NoValidModel(RuntimeError):
    """The registry holds no valid model to score with."""


def usable_models(run: Run) -> DataFrame:
    """Registry rows of valid models whose files this store holds."""
    saved = run.table("saved_models").read().distinct()
    return R.valid_models(run.table("model_registry").read()).join(saved, ["day_as_str", "unique_hash"], "left_semi")


def newest_model_path(run: Run) -> str:
    """Where the newest valid model lies; raises :class:`NoValidModel` without one."""
    chosen = R.latest_valid_model(usable_models(run)).collect()
    if not chosen:
        raise NoValidModel("no valid model in the registry has saved files")
    return model_path(run, chosen[0]["day_as_str"], chosen[0]["unique_hash"])


def refresh_prediction_features(run: Run, sessions: DataFrame, run_day: dt.date, training_days: int = TRAINING_DAYS,
                                prediction_days: int = PREDICTION_DAYS, host: str = HOST,
                                scaling: ScalingModel | None = None) -> DataFrame:
    """Empty and refill the prediction snapshots, features and scaled features with one run's clients.

    Returns the scaled features. ``scaling`` is fitted on these clients unless
    given. The training tables are left alone.
    """
    features, scaled = run.table("prediction_features"), run.table("prediction_scaled")
    features.clear()
    scaled.clear()
    current = ingest_extract(run, sessions, "prediction", run_day, training_days, prediction_days, host, reload=True)
    unlabeled = features.replace(SN.feature_table(SN.consolidate(current, training=False)))
    return scaled.replace((scaling or fit_scaling(unlabeled)).transform(unlabeled))


def predict(run: Run, sessions: DataFrame, run_day: dt.date, training_days: int = TRAINING_DAYS,
            prediction_days: int = PREDICTION_DAYS, host: str = HOST, reuse_scaling: bool = False) -> DataFrame:
    """Score the prediction window of ``run_day`` with the newest valid model and publish.

    By default the scaling is refitted on the prediction clients; with
    ``reuse_scaling`` the parameters saved by the model's training run are
    applied instead, so training and scoring share one transform.
    """
    path = newest_model_path(run)
    model = M.load_model(run.spark, path)
    saved = ScalingModel.load(run.spark, f"{path}/scaling") if reuse_scaling else None
    scaled = refresh_prediction_features(run, sessions, run_day, training_days, prediction_days, host, saved)
    scores = run.stage(M.score(scaled, model).withColumn("prediction_date", F.lit(run_day)), "scores")
    publish(run, scores.withColumn("scored_at", F.lit(now())))
    return scores


def predict_churn_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the same data, then run the daily scoring job; returns the day's scores."""
    run = Run.start(spark, "predict_churn_daily")
    train_and_register(run, tables, RUN_DAY)
    return predict(run, sessions_table(spark, tables), RUN_DAY)


def refresh_feature_tables(spark: SparkSession, tables: str, run_days: tuple[dt.date, ...] = (
        RUN_DAY - dt.timedelta(days=7), RUN_DAY)) -> DataFrame:
    """The lasting feature tables after two weekly training runs and a prediction run on the last day.

    One row per mode and client, with the features as they are and scaled.
    Clients of the first run that the second one lacks are gone.
    """
    run = Run.start(spark, "refresh_feature_tables")
    sessions = sessions_table(spark, tables)
    for day in run_days:
        refresh_training_features(run, sessions, day)
    refresh_prediction_features(run, sessions, run_days[-1])
    found = [feature_tables(run, mode) for mode in ("training", "prediction")]
    return found[0].unionByName(found[1])


def feature_tables(run: Run, mode: str) -> DataFrame:
    """Features of ``mode`` (training or prediction) next to their scaled values, as the store has them."""
    features, scaled = run.table(f"{mode}_features").read(), run.table(f"{mode}_scaled").read()
    if mode == "prediction":
        features = features.withColumn("churned", F.lit(None).cast("double"))
    names = ["bounces", "events", "page_views", "sessions", "session_duration"]
    scaled = scaled.select("client_id", *[F.col(c).alias(f"scaled_{c}") for c in names])
    return features.join(scaled, "client_id").select(
        F.lit(mode).alias("mode"), "client_id", *names, *schemas.FLAG_FEATURES, "churned",
        *[f"scaled_{c}" for c in names])
