"""Reports over the model registry and the run schedule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import registry as R, schedule as SCH
from lapsewatch.plans.runs import MODEL_STATISTICS_LIMIT, Run
from lapsewatch.sources.tables import read_table


def model_registry(spark: SparkSession, tables: str) -> DataFrame:
    """The model registry table."""
    return read_table(spark, tables, "model_registry")


def latest_valid_model(spark: SparkSession, tables: str) -> DataFrame:
    """The newest valid model run; no row when none is valid."""
    return R.latest_valid_model(model_registry(spark, tables))


def model_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy, loss and day of the newest valid models (twenty by default)."""
    return R.model_statistics(model_registry(spark, tables), MODEL_STATISTICS_LIMIT)


def unfinished_model_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Training runs that opened a registry entry but never finished."""
    return R.unfinished_model_runs(model_registry(spark, tables))


def register_model_run(spark: SparkSession, tables: str, day: str = "2024-07-07",
                       unique_hash: str = "abcdef0123456789abcd", threshold: float = 20.0,
                       accuracy: float = 0.75, loss: float = 0.5) -> DataFrame:
    """Append a run's invalid row, then its valid row, to a keyed copy of the registry."""
    run = Run.start(spark, "register_model_run")
    table = run.table("model_registry")
    table.replace(R.distinct_runs(model_registry(spark, tables)))
    opened = dt.datetime.now(dt.timezone.utc)
    table.append(R.registry_rows(spark, day, unique_hash, opened, False))
    finished = max(dt.datetime.now(dt.timezone.utc), opened + dt.timedelta(microseconds=1))
    return table.append(R.registry_rows(spark, day, unique_hash, finished, True,
                                        threshold, accuracy, loss))


def run_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Training and prediction date windows of every scheduled run."""
    return SCH.run_windows(read_table(spark, tables, "run_schedule"))


def interval_config(spark: SparkSession, tables: str) -> DataFrame:
    """Training and prediction interval lengths per component, as integers."""
    return SCH.interval_config(read_table(spark, tables, "config_parameters"))


def model_for_each_run(spark: SparkSession, tables: str) -> DataFrame:
    """The model every scheduled prediction run would use: newest valid model by its day."""
    return R.model_for_each_run(read_table(spark, tables, "run_schedule"),
                                model_registry(spark, tables))


def model_metric_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and loss of successive valid models and how they moved."""
    return R.model_metric_trend(model_registry(spark, tables))
