"""Reports over the web-session export: filters, per-client rollups, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions import columns as C
from lapsewatch.operators import labeling, sessions as S
from lapsewatch.operators.ranking import positions
from lapsewatch.operators.schedule import windows
from lapsewatch.plans.runs import HOST, PREDICTION_DAYS, RUN_DAY, TRAINING_DAYS, Run
from lapsewatch.sources.tables import read_sessions, table_path

# Window of the single-window reports: March and April shards.
REPORT_FROM = dt.date(2024, 3, 1)
REPORT_TO = dt.date(2024, 4, 30)


def sessions_table(spark: SparkSession, tables: str, date_from=None, date_to=None) -> DataFrame:
    """The session export, optionally limited to a shard range."""
    return read_sessions(spark, table_path(tables, "web_sessions"), date_from, date_to)


def session_window_scan(spark: SparkSession, tables: str, date_from: str = "20240301",
                        date_to: str = "20240430") -> DataFrame:
    """Session rows of a shard range with the totals and device category flattened."""
    df = sessions_table(spark, tables, date_from, date_to)
    return df.select("clientId", "visitId", "date",
                     *[F.col(f"totals.{c}").alias(c)
                       for c in ("visits", "hits", "pageviews", "timeOnSite", "bounces")],
                     F.col("device.deviceCategory").alias("deviceCategory"))


def valid_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that count as a visit by a known client."""
    return S.valid_sessions(sessions_table(spark, tables)).select("clientId", "visitId", "date")


def sessions_on_host(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Rows with a hit on ``host`` and how many of their hits are on it."""
    return (S.sessions_on_host(sessions_table(spark, tables), host)
            .select("clientId", "visitId", "date", C.hits_on_host(host).alias("hits_on_host")))


def client_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per-client visits and summed hits, time on site and page views over valid sessions."""
    return S.client_totals(sessions_table(spark, tables))


def client_bounces(spark: SparkSession, tables: str) -> DataFrame:
    """Per-client number of bounced valid sessions (a stored 0 counts)."""
    return S.client_bounces(sessions_table(spark, tables))


def client_device(spark: SparkSession, tables: str) -> DataFrame:
    """One device category per client among its valid sessions."""
    return S.client_device(sessions_table(spark, tables))


def client_session_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct session days per client, newest first."""
    return S.client_session_dates(sessions_table(spark, tables))


def event_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-client hits that are not page views (unclamped)."""
    return S.event_counts(sessions_table(spark, tables))


def device_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Mobile, desktop and tablet flags of every session row."""
    return S.device_flags(sessions_table(spark, tables))


def days_since_last_session(spark: SparkSession, tables: str) -> DataFrame:
    """Days from each client's newest session day to the end of the report window."""
    return S.days_since_last_session(sessions_table(spark, tables), REPORT_FROM, REPORT_TO)


def retained_clients(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Clients with more than one counted session in the report window on the site."""
    return S.retained_clients(sessions_table(spark, tables), host, REPORT_FROM, REPORT_TO)


def training_client_features(spark: SparkSession, tables: str, run_day: dt.date = RUN_DAY,
                             training_days: int = TRAINING_DAYS,
                             prediction_days: int = PREDICTION_DAYS,
                             host: str = HOST) -> DataFrame:
    """Rollup of retained clients over the training window of ``run_day``, with recency."""
    t_from, t_to, _, _ = windows(run_day, training_days, prediction_days)
    return S.client_features(sessions_table(spark, tables), host, t_from, t_to, True)


def prediction_client_features(spark: SparkSession, tables: str, run_day: dt.date = RUN_DAY,
                               training_days: int = TRAINING_DAYS,
                               prediction_days: int = PREDICTION_DAYS,
                               host: str = HOST) -> DataFrame:
    """Rollup of retained clients over the prediction window of ``run_day``."""
    _, _, p_from, p_to = windows(run_day, training_days, prediction_days)
    return S.client_features(sessions_table(spark, tables), host, p_from, p_to, False)


def clients_by_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Training-window clients numbered by ascending sessions, then id."""
    feats = training_client_features(spark, tables).select("client_id", "sessions")
    return positions(feats, ["sessions", "client_id"]).select(
        "client_id", "sessions", F.col("position").cast("bigint"))


def gap_churn_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Mean over training-window clients of their average days between sessions."""
    return labeling.gap_churn_threshold(training_client_features(spark, tables))


def labeled_clients_gap_rule(spark: SparkSession, tables: str) -> DataFrame:
    """Training-window clients labelled churned when recency exceeds the gap threshold."""
    feats = training_client_features(spark, tables)
    run = Run.start(spark, "labeled_clients_gap_rule")
    feats = run.stage(feats, "features")
    threshold = labeling.scalar(labeling.gap_churn_threshold(feats), "threshold")
    return labeling.label_clients(feats, threshold)


def churn_rate_by_device(spark: SparkSession, tables: str) -> DataFrame:
    """Churn share per device type among gap-rule labelled clients."""
    return labeling.churn_rate_by_device(labeled_clients_gap_rule(spark, tables))


def daily_host_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and hostname: sessions touching it and hits recorded on it."""
    return S.daily_host_traffic(sessions_table(spark, tables))


def approx_daily_active_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct clients per day and hostname (HLL sketches)."""
    return S.approx_daily_active_clients(sessions_table(spark, tables))


def session_quality_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per day by the first rule they break; rows that are not ok go to a quarantine table."""
    return audit_sessions(spark, tables)[0]


def audit_sessions(spark: SparkSession, tables: str) -> tuple[DataFrame, str]:
    """The audit counts and the folder of the quarantine table written by the run."""
    from lapsewatch.operators import audit

    run = Run.start(spark, "session_quality_audit")
    raw = sessions_table(spark, tables)
    columns = raw.columns
    fp = audit.fingerprinted(raw)
    counts = run.stage(audit.fingerprint_counts(fp), "fingerprints")
    # Unequal rows can share a fingerprint (NULLs leave no trace in it), so all its rows count.
    candidates = run.stage(counts.groupBy("_h1", "_h2").agg(F.sum("_n").alias("_all"))
                           .where(F.col("_all") > 1).select("_h1", "_h2"), "candidates")
    singles = counts.join(candidates, ["_h1", "_h2"], "left_anti")
    repeated = fp.join(candidates, ["_h1", "_h2"], "left_semi").select(*columns)
    distinct = run.stage(audit.distinct_rows(repeated), "repeated_rows")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lone_broken = (fp.where(F.col("_reason") != "ok")
                   .join(candidates, ["_h1", "_h2"], "left_anti")
                   .select(*columns, F.col("_reason").alias("reason")))
    quarantine = lone_broken.unionByName(audit.quarantine_rows(distinct, columns, parts))
    # Rebalance groups each day's rows into few files while splitting very large days.
    quarantine_path = run.path("tables", "quarantine")
    (quarantine.hint("rebalance", "date")
     .write.partitionBy("date").parquet(quarantine_path))
    singles_per_day = singles.groupBy("date", "_reason").agg(F.sum("_n").alias("_n"))
    return audit.audit_counts(distinct, singles_per_day), quarantine_path
