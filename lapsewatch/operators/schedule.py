"""Run days, their date windows and the interval settings.

For run day ``d`` with training length ``T`` and prediction length ``P``
the prediction window is ``[d-P, d-1]`` and the training window
``[d-P-T, d-P-1]``: adjacent and disjoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERVAL_NAMES = ("days_training_interval", "days_prediction_interval")


def windows(run_day: dt.date, training_days: int, prediction_days: int):
    """(training_from, training_to, prediction_from, prediction_to) of one run day."""
    p_from = run_day - dt.timedelta(days=prediction_days)
    p_to = run_day - dt.timedelta(days=1)
    t_from = p_from - dt.timedelta(days=training_days)
    t_to = p_from - dt.timedelta(days=1)
    return t_from, t_to, p_from, p_to


def run_windows(schedule: DataFrame) -> DataFrame:
    """Training and prediction windows of every scheduled run."""
    d, t, p = F.col("run_day"), F.col("days_training_interval"), F.col("days_prediction_interval")
    return schedule.select(
        "run_id", "run_day", "mode", "website_url",
        F.date_sub(d, p + t).alias("training_from"),
        F.date_sub(d, p + 1).alias("training_to"),
        F.date_sub(d, p).alias("prediction_from"),
        F.date_sub(d, 1).alias("prediction_to"))


def _as_int(value):
    text = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def interval_config(config: DataFrame) -> DataFrame:
    """Training and prediction interval lengths per component, as integers."""
    wanted = config.where(F.col("parameter_name").isin(*INTERVAL_NAMES))
    return (wanted.groupBy("component")
            .agg(*[F.max(F.when(F.col("parameter_name") == n, _as_int(F.col("parameter_value"))))
                   .alias(n) for n in INTERVAL_NAMES]))


def windows_from_config(runs: DataFrame, config: DataFrame) -> DataFrame:
    """Run windows for runs that name only their component, with lengths from the settings.

    ``runs`` needs ``run_id, run_day, mode, component, website_url``; the
    interval lengths come from the component's key-value settings (one row
    per component after :func:`interval_config`).
    """
    base = runs.select("run_id", "run_day", "mode", "component", "website_url")
    return run_windows(base.join(interval_config(config), "component", "left"))


def missing_runs(schedule: DataFrame, registry: DataFrame, history: DataFrame) -> DataFrame:
    """The schedule with ``missing``: whether a run left no result.

    A training run leaves a valid registry row of its day, a prediction run scores of its day.
    """
    models = registry.where("is_model_valid").select(F.lit("training").alias("mode"), F.col("day_as_str").alias("_day"))
    scores = history.select(F.lit("prediction").alias("mode"), F.date_format("prediction_date", "yyyy-MM-dd").alias("_day"))
    done = models.unionAll(scores).distinct().withColumn("_done", F.lit(True))
    return (schedule.withColumn("_day", F.date_format("run_day", "yyyy-MM-dd")).join(done, ["mode", "_day"], "left")
            .select(*schedule.columns, F.col("_done").isNull().alias("missing")))
