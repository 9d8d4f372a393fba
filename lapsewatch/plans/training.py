"""Training-side jobs: extract ingest, historical backfill and the weekly training run.

The weekly run follows the order that keeps the registry honest: an
invalid registry row is appended before any work, the snapshot store and
the labelled and scaled feature tables are emptied and refilled from this
run's extract, threshold, scaling and model are saved under the
run's day and hash, and the valid registry row is appended last. A run
that stops part-way leaves only its invalid row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.functions import columns as C
from lapsewatch.operators import model as M, registry as R, sessions as S, snapshots as SN
from lapsewatch.operators.schedule import interval_config, run_windows, windows
from lapsewatch.operators.scaling import ScalingModel, fit_scaling
from lapsewatch.plans.modeling import fit_on_split, label_consolidated, model_path
from lapsewatch.plans.runs import HOST, PREDICTION_DAYS, RUN_DAY, SEED, TRAINING_DAYS, Run, new_hash, now
from lapsewatch.plans.sessions import sessions_table
from lapsewatch.sources.store import read_avro, write_avro
from lapsewatch.sources.tables import read_table


def ingest_extract(run: Run, sessions: DataFrame, mode: str, run_day: dt.date, training_days: int,
                   prediction_days: int, host: str, reload: bool = False) -> DataFrame:
    """Roll up one window, stamp day and site, export it as Avro and merge it into its snapshot store.

    Only the run day's partition of the store is read and written. With
    ``reload`` the store then holds this extract only.
    """
    t_from, t_to, p_from, p_to = windows(run_day, training_days, prediction_days)
    if mode == "training":
        feats = S.client_features(sessions, host, t_from, t_to, with_recency=True)
    else:
        feats = S.client_features(sessions, host, p_from, p_to, with_recency=False)
    stamped = S.stamp_snapshot(feats, run_day, host)
    path = run.unique_path("extracts", mode, run_day.isoformat(), host)
    write_avro(stamped, path)
    extract = read_avro(run.spark, path).withColumn("ingested_at", F.lit(now()))
    store = run.table(f"{mode}_snapshots")
    return store.replace(extract) if reload else store.merge(extract)


def seed_snapshots(run: Run, tables: str, mode: str) -> None:
    """Fill a snapshot store with what past extracts delivered."""
    name = f"{mode}_snapshots"
    run.table(name).replace(SN.latest_writes(read_table(run.spark, tables, name)))


def ingest_training_extract(spark: SparkSession, tables: str) -> DataFrame:
    """The training snapshot store after ingesting this run's extract."""
    run = Run.start(spark, "ingest_training_extract")
    seed_snapshots(run, tables, "training")
    return ingest_extract(run, sessions_table(spark, tables), "training", RUN_DAY, TRAINING_DAYS, PREDICTION_DAYS, HOST)


def run_shards(schedule: DataFrame, mode: str) -> DataFrame:
    """One row per run and shard day of its ``mode`` window (training or prediction)."""
    spans = run_windows(schedule).select(
        "run_id", "run_day", "website_url", F.col(f"{mode}_to").alias("window_end"),
        F.explode(F.sequence(f"{mode}_from", f"{mode}_to")).alias("_day"))
    return spans.select("run_id", "run_day", "website_url", "window_end",
                        F.date_format("_day", "yyyyMMdd").alias("date"))


def site_sessions(sessions: DataFrame, shards: DataFrame) -> DataFrame:
    """Valid sessions of the days that ``shards`` span, once for each site they touch."""
    first, last = shards.agg(F.min("date"), F.max("date")).first()
    counted = S.valid_sessions(sessions).where(F.col("date").between(first, last))
    return counted.withColumn("website_url", F.explode(F.array_compact(F.array_distinct(C.hostnames("hits")))))


def scheduled_sessions(sessions: DataFrame, schedule: DataFrame, mode: str) -> DataFrame:
    """The sessions that each scheduled run counts in its ``mode`` window (training or prediction), tagged with the run.

    Sessions and runs are joined on day and site, so each session is read
    once and meets only the runs that count it.
    """
    shards = run_shards(schedule, mode)
    return site_sessions(sessions, shards).join(shards, ["date", "website_url"])


def scheduled_clients(sessions: DataFrame, schedule: DataFrame, mode: str) -> DataFrame:
    """The retained clients of every scheduled run, each rolled up over the run's own window and site, in one job.

    Runs are joined to the sums of each client's days. These are brought
    together by client first, so they are shuffled once and not for every run.
    """
    shards = run_shards(schedule, mode)
    days = S.daily_sums(site_sessions(sessions, shards), [F.col("clientId").alias("client_id"), "website_url"])
    tagged = days.repartition("client_id").join(F.broadcast(shards), ["date", "website_url"])
    return S.rollup_days(tagged, ["run_id", "run_day", "website_url", "window_end", "client_id"],
                         F.col("window_end") if mode == "training" else None)


def historical_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Training extracts for every scheduled training run, each with its own window and site."""
    run = Run.start(spark, "historical_backfill")
    run.table("model_registry").clear()
    schedule = read_table(spark, tables, "run_schedule").where(F.col("mode") == "training")
    rolled = scheduled_clients(sessions_table(spark, tables), schedule, "training")
    out = rolled.select("run_id", "client_id", F.col("run_day").alias("day_of_data_capture"),
                        "website_url", "sessions", "bounces", "events", "session_duration",
                        "page_views", "is_mobile", "is_desktop", "is_tablet",
                        "days_since_last_session", "session_dates")
    path = run.path("extracts", "backfill")
    out.write.partitionBy("run_id").parquet(path)
    # Folder names carry no type.
    return spark.read.parquet(path).withColumn("run_id", F.col("run_id").cast("bigint")).select(*out.columns)


def refresh_training_features(run: Run, sessions: DataFrame, run_day: dt.date, training_days: int = TRAINING_DAYS,
                              prediction_days: int = PREDICTION_DAYS, host: str = HOST
                              ) -> tuple[DataFrame, ScalingModel, float | None]:
    """Empty and refill the training snapshots, labelled features and scaled features with one run's clients.

    Returns the scaled features, the fitted scaling and the churn threshold.
    The prediction tables are left alone.
    """
    features, scaled = run.table("training_features"), run.table("training_scaled")
    features.clear()
    scaled.clear()
    current = ingest_extract(run, sessions, "training", run_day, training_days, prediction_days, host, reload=True)
    consolidated = run.stage(SN.consolidate(current, training=True), "consolidated")
    labeled, threshold = label_consolidated(consolidated)
    labeled = features.replace(labeled)
    scaling = fit_scaling(labeled)
    return scaled.replace(scaling.transform(labeled)), scaling, threshold


def train(run: Run, sessions: DataFrame, run_day: dt.date, unique_hash: str, training_days: int = TRAINING_DAYS,
          prediction_days: int = PREDICTION_DAYS, host: str = HOST, seed: int = SEED) -> dict:
    """One training run after its invalid registry row; appends the valid row last.

    Raises :class:`~lapsewatch.operators.model.NotTrainable` when the clients
    don't allow to fit or measure a model; the run then stays invalid.
    """
    spark = run.spark
    day = run_day.isoformat()
    scaled, scaling, threshold = refresh_training_features(run, sessions, run_day, training_days, prediction_days, host)
    path = model_path(run, day, unique_hash)
    spark.createDataFrame([(threshold,)], "threshold double").coalesce(1) \
        .write.mode("errorifexists").json(f"{path}/threshold")
    scaling.save(spark, f"{path}/scaling")
    model, fitted, with_split = fit_on_split(run, scaled, seed)
    M.save_model(spark, fitted, list(model.features), path)
    test = M.complete_rows(with_split.where(F.col("split") == "test"), list(schemas.MODEL_FEATURES))
    metrics = M.evaluate(M.score(test, model, keep=["split", "churned"])).first()
    if metrics is None or metrics["accuracy"] is None:
        raise M.NotTrainable("no test clients to measure the model on")
    accuracy, loss = float(metrics["accuracy"]), float(metrics["loss"])
    run.table("saved_models").append(spark.createDataFrame([(day, unique_hash)], schemas.SAVED_MODELS))
    run.table("model_registry").append(R.registry_rows(spark, day, unique_hash, now(), True, threshold or 0.0,
                                                       accuracy, loss))
    return {"day": day, "hash": unique_hash, "threshold": threshold, "accuracy": accuracy,
            "loss": loss, "model_path": path}


def open_registry(run: Run, tables: str) -> DataFrame:
    """The store's registry; the first run of a store loads it from the input tables."""
    registry = run.table("model_registry")
    if registry.read().isEmpty():
        registry.replace(R.distinct_runs(read_table(run.spark, tables, "model_registry")))
    return registry.read()


def site_settings(spark: SparkSession, tables: str, component: str) -> dict:
    """``host``, ``training_days`` and ``prediction_days`` that the settings table gives a component."""
    config = read_table(spark, tables, "config_parameters").where(F.col("component") == component)
    days = interval_config(config).first()
    host = config.where("parameter_name = 'website_url'").agg(F.max(F.trim("parameter_value"))).first()[0]
    if host is None or days is None or None in days:
        raise ValueError(f"the settings of {component!r} lack a site or an interval")
    return {"host": host, "training_days": days["days_training_interval"],
            "prediction_days": days["days_prediction_interval"]}


def train_and_register(run: Run, tables: str, run_day: dt.date = RUN_DAY, **site) -> dict:
    """Open a run in the registry (invalid row), train, and return the run's facts.

    ``site`` may give ``host``, ``training_days`` and ``prediction_days``, see :func:`site_settings`.
    """
    open_registry(run, tables)
    unique_hash = new_hash()
    run.table("model_registry").append(R.registry_rows(run.spark, run_day.isoformat(), unique_hash, now(), False))
    return train(run, sessions_table(run.spark, tables), run_day, unique_hash, **site)


def train_churn_model(spark: SparkSession, tables: str) -> DataFrame:
    """The two registry rows a weekly training run appends (invalid, then valid)."""
    run = Run.start(spark, "train_churn_model")
    info = train_and_register(run, tables)
    return (run.table("model_registry").read().where(F.col("unique_hash") == info["hash"])
            .select("day_as_str", "tstamp", "unique_hash", "threshold", "accuracy", "loss",
                    "is_model_valid"))
