"""Reports over the snapshot stores: keyed reduction and per-client consolidation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import schemas
from lapsewatch.operators import labeling, snapshots as SN
from lapsewatch.plans.runs import Run
from lapsewatch.sources.tables import read_table


def current_store(spark: SparkSession, tables: str, name: str,
                  columns: list[str] | None = None) -> DataFrame:
    """The snapshot table reduced to its newest write per key (optionally only ``columns``)."""
    return SN.latest_writes(read_table(spark, tables, name), columns=columns)


def consolidation_input(spark: SparkSession, tables: str, training: bool) -> DataFrame:
    """The snapshot store reduced to its newest writes, with only the columns consolidation reads."""
    name = "training_snapshots" if training else "prediction_snapshots"
    return current_store(spark, tables, name, SN.CONSOLIDATION_COLUMNS[training])


def _upsert_store(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return Run.start(spark, f"upsert_{name}").table(name).replace(current_store(spark, tables, name))


def upsert_training_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Training snapshot store with one row per key, last write wins, partitioned by capture day."""
    return _upsert_store(spark, tables, "training_snapshots")


def upsert_prediction_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Prediction snapshot store with one row per key, last write wins, partitioned by capture day."""
    return _upsert_store(spark, tables, "prediction_snapshots")


def consolidate_training_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """One row per training client: summed counts, newest device and recency, mean recency."""
    return SN.consolidate(consolidation_input(spark, tables, True), training=True)


def consolidate_prediction_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """One row per prediction client: summed counts and newest device flags."""
    return SN.consolidate(consolidation_input(spark, tables, False), training=False)


def snapshot_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per-client sums of the five counts over all current training snapshots."""
    return SN.snapshot_totals(current_store(
        spark, tables, "training_snapshots", schemas.SNAPSHOT_KEY + schemas.SNAPSHOT_COUNTS))


def snapshot_latest_values(spark: SparkSession, tables: str) -> DataFrame:
    """Device flags and recency of each client's newest training snapshot."""
    return SN.snapshot_latest_values(current_store(
        spark, tables, "training_snapshots", SN.CONSOLIDATION_COLUMNS[True]))


def latest_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Each client's newest training snapshot row."""
    return SN.latest_snapshot(current_store(spark, tables, "training_snapshots"))


def snapshot_avg_recency(spark: SparkSession, tables: str) -> DataFrame:
    """Mean recency over each client's training snapshots."""
    return SN.snapshot_avg_recency(current_store(
        spark, tables, "training_snapshots", schemas.SNAPSHOT_KEY + ["days_since_last_session"]))


def churn_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Mean over clients of their mean recency, and how many clients have one."""
    return labeling.churn_threshold(snapshot_avg_recency(spark, tables))


def prediction_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """Unlabelled feature rows for scoring, one per consolidated prediction client."""
    return SN.feature_table(consolidate_prediction_snapshots(spark, tables))


def approx_recency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of consolidated client recency."""
    return labeling.recency_quantiles(consolidate_training_snapshots(spark, tables))


def feature_drift_by_capture_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per capture day and feature: mean in the training store, in the prediction store, and the gap.

    Both stores are first reduced to their newest write per key; the
    aggregates are one row per day and feature, so the final join is small.
    """
    columns = schemas.SNAPSHOT_KEY + schemas.FEATURE_TABLE_COLUMNS
    return SN.feature_drift_by_day(current_store(spark, tables, "training_snapshots", columns),
                                   current_store(spark, tables, "prediction_snapshots", columns))
