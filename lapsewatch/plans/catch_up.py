"""After an outage: find the scheduled runs that left no result, and run just those."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import model as M, registry as R, schedule as SCH
from lapsewatch.plans.prediction import NoValidModel, usable_models
from lapsewatch.plans.runs import Run, new_hash, now
from lapsewatch.plans.scheduled import score_schedule
from lapsewatch.plans.scores import publish, score_writes
from lapsewatch.plans.sessions import sessions_table
from lapsewatch.plans.training import open_registry, scheduled_clients, train
from lapsewatch.sources.tables import read_table


def finish_publishing(run: Run) -> None:
    """Publish again the days that a stopped job wrote to the score history only."""
    counted = run.table("risk_statistics").read().select("prediction_date").distinct()
    left = run.stage(run.table("score_history").read().join(counted, "prediction_date", "left_anti"), "unfinished_days")
    if not left.isEmpty():
        publish(run, left)


def run_missing(run: Run, sessions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Execute the runs of ``schedule`` that left nothing in the store, and say what became of every run.

    Runs go by day, training before prediction. All scoring runs between two
    training runs use the same model, so they are scored in the same jobs. A
    training run whose clients allow no model stays invalid, scoring runs
    without any model publish nothing, and later runs go on. Whatever has a
    result is left alone, so a job that stopped can simply start again.
    """
    finish_publishing(run)
    missing = run.stage(SCH.missing_runs(schedule, run.table("model_registry").read(), run.table("score_history").read()),
                        "missing_runs")
    todo = missing.where("missing").orderBy("run_day", F.desc("mode"), "run_id").collect()
    trained = schedule.where("mode = 'training'").groupBy("run_day").agg(F.max("run_id")).collect()
    # Models of an earlier attempt are known by their day, those of this one by their hash.
    by_day, made, used = {str(day): run_id for day, run_id in trained}, {}, {}
    for mode, group in groupby(todo, key=lambda r: r["mode"]):
        group = list(group)
        if mode == "training":
            for r in group:
                day, unique_hash = r["run_day"], new_hash()
                run.table("model_registry").append(R.registry_rows(run.spark, str(day), unique_hash, now(), False))
                try:
                    train(run, sessions, day, unique_hash, r["days_training_interval"], r["days_prediction_interval"],
                          r["website_url"])
                except M.NotTrainable:
                    continue
                made[unique_hash] = used[r["run_id"]] = r["run_id"]
            continue
        ids = [r["run_id"] for r in group]
        try:
            score_schedule(run, sessions, schedule.where(F.col("run_id").isin(ids)))
        except NoValidModel:
            continue
        model = R.latest_valid_model(usable_models(run)).first()
        used |= dict.fromkeys(ids, made.get(model["unique_hash"], by_day.get(model["day_as_str"])))
    wanted = schedule.join(missing.where("missing").select("run_id"), "run_id", "left_semi")
    clients = [scheduled_clients(sessions, wanted.where(F.col("mode") == mode), mode).select("run_id")
               for mode in ("training", "prediction")]
    counts = clients[0].unionAll(clients[1]).groupBy("run_id").agg(F.count(F.lit(1)).alias("clients"))
    models = run.spark.createDataFrame(list(used.items()), "run_id long, model_run_id long")
    return (missing.join(counts, "run_id", "left").join(models, "run_id", "left")
            .select("run_id", "run_day", "mode", "website_url", "missing",
                    F.when(F.col("missing"), F.coalesce("clients", F.lit(0).cast("long"))).alias("clients"), "model_run_id"))


def catch_up_missed_runs(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Run the scheduled training and prediction runs that the registry and the score history lack.

    A new store starts from the registry and the scores of the input tables.
    """
    run = Run.start(spark, "catch_up_missed_runs", store)
    open_registry(run, tables)
    if run.table("score_history").read().isEmpty():
        publish(run, score_writes(spark, tables))
    return run_missing(run, sessions_table(spark, tables), read_table(spark, tables, "run_schedule"))
