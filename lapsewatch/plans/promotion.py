"""A new model goes into service only if it predicts held-out clients better than the one there."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators import many_runs, model as M, registry as R
from lapsewatch.operators.scaling import ScalingModel
from lapsewatch.plans.modeling import model_path
from lapsewatch.plans.runs import SEED, Run, new_hash, now
from lapsewatch.plans.sessions import sessions_table
from lapsewatch.plans.training import scheduled_clients
from lapsewatch.sources.tables import read_table

PROMOTIONS = ("run_id long, run_day date, website_url string, clients long, test_clients long, candidate_loss double, "
              "served_run_id long, served_loss double, promoted boolean")


def fit_candidates(run: Run, clients: DataFrame, paths: dict, seed: int = SEED) -> DataFrame:
    """Fit and save threshold, scaling and model of every run; returns the test clients with their ``candidate`` score.

    All runs are fitted in the same jobs. ``paths`` says where each run's model
    goes. Runs that allow no model save none and have no test clients.
    """
    split = clients.withColumn("split", M.split_column(seed))
    scalings = many_runs.fit_scaling_runs(split, "run_id")
    scaled = run.stage(many_runs.transform_runs(split, "run_id", scalings), "scaled")
    weights = many_runs.fit_models(scaled.where("split = 'train'"), "run_id")
    thresholds = dict(clients.groupBy("run_id").agg(F.first("threshold")).collect())

    def save(run_id: int) -> None:
        path, w = paths[run_id], weights[run_id]
        run.spark.createDataFrame([(thresholds[run_id],)], "threshold double").coalesce(1) \
            .write.mode("errorifexists").json(f"{path}/threshold")
        scalings[run_id].save(run.spark, f"{path}/scaling")
        M.save_weights(run.spark, M.ChurnModel(list(w[:-1]), float(w[-1])), path)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(save, weights))
    scores = many_runs.score_runs(scaled.where("split = 'test'"), "run_id", weights)
    scores = scores.where("prediction is not null").select("run_id", "client_id", F.col("prediction").alias("candidate"))
    return run.stage(split.join(scores, ["run_id", "client_id"]), "test_clients")


def compare(run: Run, tests: DataFrame, served_path: str | None) -> dict:
    """Per run of ``tests``: clients that both models can score, the losses of both, and the candidate's accuracy.

    The model in service is loaded from ``served_path`` and scales the clients with its own saved parameters.
    """
    served = F.lit(None).cast("double")
    if served_path:
        tests = ScalingModel.load(run.spark, f"{served_path}/scaling").transform(tests)
        served = M.load_model(run.spark, served_path).probability()
    scored = tests.select("run_id", "churned", "candidate", served.alias("served"))
    # Conditions inside the sums: as a filter, Spark would work out the whole scaling again for it.
    both = F.col("served").isNotNull() if served_path else F.lit(True)
    right = ((F.col("candidate") > 0.5) == (F.col("churned") == 1)).cast("double")
    found = scored.groupBy("run_id").agg(
        F.count_if(both).alias("clients"), F.avg(F.when(both, M.log_loss("candidate", "churned"))).alias("candidate_loss"),
        F.avg(M.log_loss("served", "churned")).alias("served_loss") if served_path else F.lit(None).cast("double").alias("served_loss"),
        F.avg(F.when(both, right)).alias("accuracy"))
    return {r["run_id"]: r for r in found.collect() if r["clients"]}


def promote_models(run: Run, sessions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Train every scheduled training run, and promote those whose model beats the one that its site has in service.

    Runs count in the order of their day, then number. Each opens with an
    invalid registry row; only promoted models get a valid one. A model in
    service meets all later runs of its site in one job, so the number of jobs
    follows promotions, not runs. Scoring uses the store's newest valid model,
    so a store that serves scores should see the schedule of one site only.
    """
    schedule = schedule.where("mode = 'training'")
    plan = schedule.select("run_id", "run_day", "website_url").orderBy("run_day", "run_id").collect()
    if not plan:
        return run.spark.createDataFrame([], PROMOTIONS)
    registry = run.table("model_registry")
    hashes = {r["run_id"]: new_hash() for r in plan}
    registry.append(reduce(DataFrame.unionAll, [
        R.registry_rows(run.spark, str(r["run_day"]), hashes[r["run_id"]], now(), False) for r in plan]))
    paths = {r["run_id"]: model_path(run, str(r["run_day"]), hashes[r["run_id"]]) for r in plan}
    features = [F.col(c).cast("double").alias(c) for c in schemas.MODEL_FEATURES]
    clients = run.stage(many_runs.label_runs(scheduled_clients(sessions, schedule, "training"), "run_id")
                        .select("run_id", "client_id", "threshold", "churned", *features), "clients")
    known = {r["run_id"]: r for r in clients.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("clients"), F.first("threshold").alias("threshold")).collect()}
    tests = fit_candidates(run, clients, paths)

    rows, promoted = [], []
    for site in dict.fromkeys(r["website_url"] for r in plan):
        left = [r for r in plan if r["website_url"] == site]
        served = None
        while left:
            found = compare(run, tests.where(F.col("run_id").isin([r["run_id"] for r in left])), paths.get(served))
            # Rows up to the next promotion hold; later runs meet the new model.
            while left:
                r = left.pop(0)
                run_id, result = r["run_id"], found.get(r["run_id"])
                better = result is not None and (served is None or result["candidate_loss"] < result["served_loss"])
                rows.append((*r, known[run_id]["clients"] if run_id in known else 0, result["clients"] if result else 0,
                             result["candidate_loss"] if result else None, served,
                             result["served_loss"] if result else None, better))
                if better:
                    promoted.append((r, result))
                    served = run_id
                    break
    for r, result in sorted(promoted, key=lambda p: (p[0]["run_day"], p[0]["run_id"])):
        day, unique_hash = str(r["run_day"]), hashes[r["run_id"]]
        run.table("saved_models").append(run.spark.createDataFrame([(day, unique_hash)], schemas.SAVED_MODELS))
        registry.append(R.registry_rows(run.spark, day, unique_hash, now(), True, known[r["run_id"]]["threshold"],
                                        result["accuracy"], result["candidate_loss"]))
    return run.spark.createDataFrame(rows, PROMOTIONS)


def promote_better_models(spark: SparkSession, tables: str) -> DataFrame:
    """Every scheduled training run, and whether its model replaced the one in service."""
    run = Run.start(spark, "promote_better_models")
    return promote_models(run, sessions_table(spark, tables), read_table(spark, tables, "run_schedule"))
