"""Published churn scores: by-date history, latest score per client, segments.

Score writes arrive as batches per prediction day; a rerun of a day
replaces that client's earlier score. Every reduction here is a keyed
aggregation (newest write per key), and per-client sequences are windows
over at most one row per client and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions import columns as C
from lapsewatch.operators.ranking import positions


def publish_history(writes: DataFrame) -> DataFrame:
    """One row per (prediction_date, client_id): the write with the greatest ``scored_at``."""
    return (writes.groupBy("prediction_date", "client_id")
            .agg(F.max_by("prediction", "scored_at").alias("prediction"),
                 F.max("scored_at").alias("scored_at")))


def newest_scores(writes: DataFrame) -> DataFrame:
    """Each client's most recent write over all days, with the day it belongs to and when it was written."""
    return (writes.groupBy("client_id")
            .agg(F.max_by("prediction", "scored_at").alias("prediction"),
                 F.max_by("prediction_date", "scored_at").alias("prediction_date"),
                 F.max("scored_at").alias("scored_at")))


def latest_predictions(writes: DataFrame) -> DataFrame:
    """Each client's most recent write over all days, with the day it belongs to."""
    return newest_scores(writes).drop("scored_at")


def risk_buckets(history: DataFrame) -> DataFrame:
    """History rows with their risk segment."""
    return history.select("prediction_date", "client_id", "prediction",
                          C.risk_bucket("prediction").alias("bucket"))


def prediction_statistics(bucketed: DataFrame) -> DataFrame:
    """Per prediction day, the number of rows in each segment (as double), in one pass."""
    return (bucketed.groupBy("prediction_date")
            .agg(*[F.count(F.when(F.col("bucket") == s, F.lit(1))).cast("double").alias(s)
                   for s in C.RISK_SEGMENTS]))


def statistics_for_date(stats: DataFrame, day) -> DataFrame:
    """The four counts of one day, or no row."""
    return stats.where(F.col("prediction_date") == F.lit(day)).select(*C.RISK_SEGMENTS).limit(1)


def predictions_pages(history: DataFrame, page_size: int = 100) -> DataFrame:
    """Each day's scores in client-id text order, split into pages with a cursor.

    ``cursor`` is the id of the last row of the row's page when a later
    page exists that day. Positions come from :func:`positions`, so no
    day is ranked inside a single task; the last id of a page is the
    largest id of its (at most ``page_size``) rows.
    """
    ranked = positions(history.select("prediction_date", "client_id", "prediction"),
                       ["client_id"], ["prediction_date"], name="_pos", count_name="_n")
    page = (F.floor((F.col("_pos") - 1) / page_size) + 1).cast("int")
    ranked = ranked.withColumn("page", page)
    page_rows = Window.partitionBy("prediction_date", "page")
    more = F.col("page") * F.lit(page_size) < F.col("_n")
    return ranked.select("prediction_date", "client_id", "prediction", "page",
                         F.when(more, F.max("client_id").over(page_rows)).alias("cursor"))


def predictions_page(history: DataFrame, day, after: str | None = None,
                     page_size: int = 100) -> tuple[DataFrame, str | None]:
    """One page of a day's scores after cursor ``after`` and the next cursor, if any.

    A keyset page: ids greater than ``after`` in text order, at most
    ``page_size`` of them; reading one row more tells whether another page
    follows. The day filter reaches the scan and the limit keeps only
    ``page_size + 1`` rows per task.
    """
    rows = history.where(F.col("prediction_date") == F.lit(day))
    if after is not None:
        rows = rows.where(F.col("client_id") > F.lit(after))
    head = rows.select("client_id", "prediction").orderBy("client_id").limit(page_size + 1).collect()
    page = head[:page_size]
    cursor = page[-1]["client_id"] if len(head) > page_size else None
    return history.sparkSession.createDataFrame(page, "client_id string, prediction double"), cursor


def _client_days():
    return Window.partitionBy("client_id").orderBy("prediction_date")


def client_score_timeline(history: DataFrame) -> DataFrame:
    """Each client's scores with the previous scored day and the change since it."""
    w = _client_days()
    prev_p = F.lag("prediction").over(w)
    return history.select(
        "client_id", "prediction_date", "prediction",
        F.lag("prediction_date").over(w).alias("previous_date"),
        (F.col("prediction") - prev_p).alias("change"))


def risk_transitions(bucketed: DataFrame) -> DataFrame:
    """Per day and segment pair, how many clients moved from their previous scored day."""
    w = _client_days()
    paired = bucketed.select(
        "prediction_date",
        F.lag("prediction_date").over(w).alias("_prev_day"),
        F.coalesce(F.lag("bucket").over(w), F.lit("none")).alias("from_bucket"),
        F.coalesce(F.col("bucket"), F.lit("none")).alias("to_bucket"))
    return (paired.where(F.col("_prev_day").isNotNull())
            .groupBy("prediction_date", "from_bucket", "to_bucket")
            .agg(F.count(F.lit(1)).alias("clients")))


def stale_latest_scores(latest: DataFrame, newest_day) -> DataFrame:
    """Clients whose latest score belongs to a day before ``newest_day``."""
    return (latest.where(F.col("prediction_date") < F.lit(newest_day))
            .select("client_id", "prediction_date", "prediction",
                    F.datediff(F.lit(newest_day), "prediction_date").alias("days_stale")))


def segment_share_trend(stats: DataFrame) -> DataFrame:
    """Per day and segment: clients, share of the day's segmented clients, change since the previous day.

    Works on the per-day statistics (one row per scored day), so both
    windows see at most four rows per day and one row per day per segment.
    """
    long = stats.select("prediction_date", F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(s).alias("clients")) for s in C.RISK_SEGMENTS]))
        .alias("s")).select("prediction_date", "s.segment", F.col("s.clients").cast("bigint").alias("clients"))
    day_total = F.sum("clients").over(Window.partitionBy("prediction_date"))
    shared = long.withColumn("share", F.when(day_total > 0, F.col("clients") / day_total))
    previous = F.lag("share").over(Window.partitionBy("segment").orderBy("prediction_date"))
    return shared.withColumn("share_change", F.col("share") - previous)
