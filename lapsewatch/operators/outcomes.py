"""What clients did after they were labelled or scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share(condition: Column) -> Column:
    """The share of rows for which ``condition`` holds."""
    return F.avg(condition.cast("double"))


def next_visits(scores: DataFrame, visits: DataFrame) -> DataFrame:
    """Each score with ``next_visit``, the client's first visit day after ``prediction_date``; NULL without one.

    ``visits`` has one row per ``client_id`` and ``day``. Both tables are
    bounded by the calendar for each client, so a client's days are gathered
    once (repeats add nothing) and every score looks into them; no score is
    paired with each visit.
    """
    days = visits.groupBy("client_id").agg(F.sort_array(F.collect_set("day")).alias("_days"))
    later = F.filter("_days", lambda d: d > F.col("prediction_date"))
    return scores.join(days, "client_id", "left").withColumn("next_visit", F.get(later, F.lit(0))).drop("_days")


def return_rates(scores: DataFrame) -> DataFrame:
    """Per model and risk segment: scores, those whose client came back within ``horizon`` days, and their share."""
    back = F.coalesce(F.datediff("next_visit", "prediction_date") <= F.col("horizon"), F.lit(False))
    return (scores.groupBy("unique_hash", "bucket")
            .agg(F.count(F.lit(1)).alias("scores"), F.count_if(back).alias("returned"))
            .withColumn("return_rate", F.col("returned") / F.col("scores")))
