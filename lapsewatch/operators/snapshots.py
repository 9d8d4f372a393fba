"""Keyed snapshot stores: last-write-wins reduction and per-client consolidation.

A snapshot row is one client's rollup for one capture day and site. The
store is written append-style, so a key may hold several writes; readers
first reduce it to the newest write per key, then consolidate the clients'
capture days into one row each.

Both steps are single ``groupBy`` aggregations: Spark merges partial
results map-side, so a cookie that recurs in a large share of the rows
never lands in one task whole (a window over ``client_id`` would).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch import schemas

_LATEST_VALUES = ["is_mobile", "is_desktop", "is_tablet"]


def latest_writes(store: DataFrame, key: list[str] | None = None,
                  order: str = "ingested_at", columns: list[str] | None = None) -> DataFrame:
    """One row per key: the write with the greatest ``order`` value, as stored.

    Exact duplicate writes collapse; applying the same writes again gives
    the same rows. ``columns`` limits the carried values (and so the
    columns read from the scan); by default all are kept, in their order.
    """
    key = key or schemas.SNAPSHOT_KEY
    wanted = columns or store.columns
    values = [c for c in wanted if c not in key]
    newest = (store.groupBy(*key)
              .agg(F.max_by(F.struct(*values), F.col(order)).alias("_w")))
    out = newest.select(*key, *[F.col("_w")[c].alias(c) for c in values])
    return out.select(*[c for c in store.columns if c in wanted])


# Columns consolidation reads from a snapshot store.
CONSOLIDATION_COLUMNS = {
    True: schemas.SNAPSHOT_KEY + schemas.SNAPSHOT_COUNTS + _LATEST_VALUES + ["days_since_last_session"],
    False: schemas.SNAPSHOT_KEY + schemas.SNAPSHOT_COUNTS + _LATEST_VALUES,
}


def _newest_row(cols: list[str]):
    """Struct of ``cols`` taken from the newest capture day (greatest site on ties)."""
    return F.max(F.struct(F.col("day_of_data_capture").alias("_day"),
                          F.col("website_url").alias("_site"), *cols))


def consolidate(store: DataFrame, training: bool = True) -> DataFrame:
    """One row per client over all its capture days and sites.

    Counts are summed (NULL ignored, NULL when all are NULL); device flags
    and, for training, recency come from the newest capture day with NULLs
    kept; ``avgdays`` is the client's mean recency.
    """
    latest_cols = _LATEST_VALUES + (["days_since_last_session"] if training else [])
    aggs = [F.sum(c).alias(c) for c in schemas.SNAPSHOT_COUNTS]
    aggs.append(_newest_row(latest_cols).alias("_n"))
    if training:
        aggs.append(F.avg("days_since_last_session").alias("avgdays"))
    out = store.groupBy("client_id").agg(*aggs)
    cols = ["client_id", *schemas.SNAPSHOT_COUNTS, *[F.col("_n")[c].alias(c) for c in latest_cols]]
    if training:
        cols.append("avgdays")
    return out.select(*cols)


def snapshot_totals(store: DataFrame) -> DataFrame:
    """Per-client sums of the five counts and the number of snapshot rows."""
    return (store.groupBy("client_id")
            .agg(F.sum("bounces").alias("bounces"), F.sum("events").alias("events"),
                 F.sum("page_views").alias("page_views"),
                 F.sum("session_duration").alias("session_duration"),
                 F.sum("sessions").alias("sessions"),
                 F.count(F.lit(1)).alias("n_snapshots")))


def snapshot_latest_values(store: DataFrame) -> DataFrame:
    """Device flags and recency of each client's newest capture day, NULLs kept."""
    cols = _LATEST_VALUES + ["days_since_last_session"]
    out = store.groupBy("client_id").agg(_newest_row(cols).alias("_n"))
    return out.select("client_id", F.col("_n._day").alias("latest_capture_day"),
                      *[F.col("_n")[c].alias(c) for c in cols])


def latest_snapshot(store: DataFrame) -> DataFrame:
    """Each client's row of its newest capture day (greatest site on ties)."""
    cols = [c for c in store.columns
            if c not in ("client_id", "day_of_data_capture", "website_url", "ingested_at")]
    out = store.groupBy("client_id").agg(_newest_row(cols).alias("_n"))
    return out.select("client_id", F.col("_n._day").alias("day_of_data_capture"),
                      F.col("_n._site").alias("website_url"),
                      *[F.col("_n")[c].alias(c) for c in cols])


def snapshot_avg_recency(store: DataFrame) -> DataFrame:
    """Mean recency over each client's snapshot rows (NULL ignored)."""
    return store.groupBy("client_id").agg(F.avg("days_since_last_session").alias("avgdays"))


def feature_table(consolidated: DataFrame) -> DataFrame:
    """Id and the eight model features of consolidated clients, without a label."""
    return consolidated.select("client_id", *schemas.FEATURE_TABLE_COLUMNS)


def client_session_days(store: DataFrame) -> DataFrame:
    """Per client, the distinct session days over all its snapshots, newest first.

    Days are exploded and de-duplicated per (client, day) before they are
    gathered, so a client's list is bounded by the calendar.
    """
    days = (store.select("client_id", F.explode("session_dates").alias("d"))
            .groupBy("client_id", "d").agg(F.lit(1).alias("_one")))
    return days.groupBy("client_id").agg(F.sort_array(F.collect_list("d"), asc=False)
                                         .alias("session_dates"))


def feature_means_by_day(store: DataFrame, name: str) -> DataFrame:
    """Mean of each model feature per capture day (NULL and NaN left out), as ``name``."""
    long = store.select("day_of_data_capture", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in schemas.FEATURE_TABLE_COLUMNS]))
        .alias("f")).select("day_of_data_capture", "f.feature", "f.v")
    return (long.where(F.col("v").isNotNull() & ~F.isnan("v"))
            .groupBy("day_of_data_capture", "feature").agg(F.avg("v").alias(name)))


def feature_drift_by_day(training_store: DataFrame, prediction_store: DataFrame) -> DataFrame:
    """Per capture day and feature, the training and prediction means and their difference."""
    both = feature_means_by_day(training_store, "training_mean").join(
        feature_means_by_day(prediction_store, "prediction_mean"),
        ["day_of_data_capture", "feature"], "full")
    return both.withColumn("difference", F.col("prediction_mean") - F.col("training_mean"))
