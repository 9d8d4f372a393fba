"""Model registry: runs, their validity and which model a scoring day uses.

A training run appends an invalid row with zero metrics when it starts
and a second, valid row with its threshold, accuracy and loss when it
finishes. A run that stopped leaves only the invalid row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch import schemas


def model_order():
    """Newest first: day as text, then time, then hash ascending."""
    return [F.desc("day_as_str"), F.desc("tstamp"), F.asc("unique_hash")]


def distinct_runs(registry: DataFrame) -> DataFrame:
    """One row per registry key (exact duplicate rows collapse)."""
    return registry.dropDuplicates(schemas.REGISTRY_KEY)


def valid_models(registry: DataFrame) -> DataFrame:
    """Registry rows of finished runs."""
    return registry.where(F.col("is_model_valid"))


def latest_valid_model(registry: DataFrame) -> DataFrame:
    """The newest valid model; no row when none is valid."""
    return (valid_models(registry).orderBy(*model_order()).limit(1)
            .select("day_as_str", "tstamp", "unique_hash", "threshold", "accuracy", "loss"))


def model_statistics(registry: DataFrame, n: int = 20) -> DataFrame:
    """Position, day, hash, accuracy and loss of the ``n`` newest valid models."""
    top = distinct_runs(valid_models(registry)).orderBy(*model_order()).limit(n)
    # ``top`` holds at most n rows, so numbering it in one task is bounded.
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*model_order())))
    return ranked.select(F.col("position").cast("int"), "day_as_str", "unique_hash",
                         "accuracy", "loss")


def registry_rows(spark: SparkSession, day: str, unique_hash: str, tstamp: dt.datetime,
                  valid: bool, threshold: float = 0.0, accuracy: float = 0.0,
                  loss: float = 0.0) -> DataFrame:
    """One registry row."""
    return spark.createDataFrame(
        [(0, day, tstamp, unique_hash, float(threshold), float(accuracy), float(loss), valid)],
        schemas.MODEL_REGISTRY)


def unfinished_model_runs(registry: DataFrame) -> DataFrame:
    """Runs with an invalid row and no valid one, with their day and start time."""
    return (registry.groupBy("unique_hash")
            .agg(F.max(F.col("is_model_valid").cast("int")).alias("_valid"),
                 F.min("day_as_str").alias("day_as_str"), F.min("tstamp").alias("started"))
            .where(F.col("_valid") == 0)
            .select("unique_hash", "day_as_str", "started"))


def model_for_each_run(schedule: DataFrame, registry: DataFrame) -> DataFrame:
    """For every scheduled prediction run, the newest valid model registered by its day.

    Valid models are first reduced to one per registry day (bounded by the
    calendar), each day's model is spread over the run days it serves, and
    runs join it on their day -- an equi-join instead of pairing every run
    with every model.
    """
    runs = schedule.where(F.col("mode") == "prediction").select("run_id", "run_day")
    valid = valid_models(distinct_runs(registry))
    # Per day: newest tstamp, then the smallest hash among rows at that time.
    per_day = (valid.groupBy("day_as_str", "tstamp")
               .agg(F.min("unique_hash").alias("unique_hash"))
               .groupBy("day_as_str")
               .agg(F.max_by("unique_hash", "tstamp").alias("unique_hash")))
    last_run = runs.agg(F.max("run_day").alias("last")).first()["last"]
    if last_run is None:
        return runs.select("run_id", "run_day", F.lit(None).cast("string").alias("unique_hash"),
                           F.lit(None).cast("string").alias("day_as_str"))
    start = F.try_to_date(F.col("day_as_str"), "yyyy-MM-dd")
    # per_day has one row per calendar day, so this ordered window is bounded.
    spans = (per_day.withColumn("_from", start).where(F.col("_from").isNotNull())
             .withColumn("_next", F.lead("_from").over(Window.orderBy("_from"))))
    until = F.coalesce(F.date_sub("_next", 1), F.greatest(F.lit(last_run), F.col("_from")))
    served = spans.select("unique_hash", "day_as_str",
                          F.explode(F.sequence("_from", until)).alias("run_day"))
    return (runs.join(served, "run_day", "left")
            .select("run_id", "run_day", "unique_hash", "day_as_str"))


def model_metric_trend(registry: DataFrame) -> DataFrame:
    """Valid runs oldest first with accuracy and loss and their change since the previous valid run.

    The registry gains one valid row per training run, so the ordered
    window spans a table that grows with the calendar, not with data.
    """
    runs = distinct_runs(valid_models(registry)).select(
        "day_as_str", "tstamp", "unique_hash", "accuracy", "loss")
    order = Window.orderBy("day_as_str", "tstamp", F.desc("unique_hash"))
    return runs.select(
        "day_as_str", "tstamp", "unique_hash", "accuracy", "loss",
        (F.col("accuracy") - F.lag("accuracy").over(order)).alias("accuracy_change"),
        (F.col("loss") - F.lag("loss").over(order)).alias("loss_change"))
