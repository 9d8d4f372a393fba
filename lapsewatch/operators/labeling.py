"""Churn threshold and labels.

The threshold is a single number derived from the data: by default the
mean over clients of their mean recency; the gap rule instead uses the
mean over clients of the average number of days between their session
days. It is computed by one aggregation and brought to the driver as one
value, then compared against every client as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import columns as C


def churn_threshold(avg_recency: DataFrame) -> DataFrame:
    """Unweighted mean over clients of ``avgdays`` and the number of clients used."""
    return avg_recency.agg(F.avg("avgdays").alias("threshold"),
                           F.count("avgdays").alias("clients"))


def average_gaps(features: DataFrame) -> DataFrame:
    """Per client with two or more session days: days between oldest and newest / (days - 1)."""
    dates = F.col("session_dates")
    n = F.size(dates)
    newest = C.parse_shard(F.array_max(dates))
    oldest = C.parse_shard(F.array_min(dates))
    return (features.where(n >= 2)
            .select("client_id", (F.datediff(newest, oldest) / (n - 1)).alias("avg_gap")))


def gap_churn_threshold(features: DataFrame) -> DataFrame:
    """Mean over clients of their average gap between session days; one row."""
    return (average_gaps(features)
            .agg(F.avg("avg_gap").alias("threshold"), F.count("avg_gap").alias("clients")))


def scalar(df: DataFrame, column: str):
    """The value of ``column`` in a one-row aggregate result."""
    rows = df.select(column).take(2)
    if len(rows) != 1:
        raise ValueError(f"expected one row holding {column}, got {len(rows)}")
    return rows[0][0]


def churn_label(recency: str, threshold: float | None):
    """1.0 when recency is strictly above the threshold; equal or NULL gives 0.0."""
    if threshold is None:
        return F.lit(0.0)
    return F.when(F.col(recency) > F.lit(float(threshold)), F.lit(1.0)).otherwise(F.lit(0.0))


def label_clients(consolidated: DataFrame, threshold: float | None) -> DataFrame:
    """Feature rows of consolidated clients with the churn label."""
    return consolidated.select(
        "client_id", *[F.col(c).cast("double").alias(c) for c in LABELED_FEATURES],
        churn_label("days_since_last_session", threshold).alias("churned"))


LABELED_FEATURES = ["bounces", "events", "page_views", "session_duration", "sessions",
                    "is_desktop", "is_mobile", "is_tablet"]


def churn_rate_by_device(labeled: DataFrame) -> DataFrame:
    """Clients, churned clients and churn rate per device type."""
    device = (F.when(F.col("is_mobile") == 1, F.lit("mobile"))
              .when(F.col("is_desktop") == 1, F.lit("desktop"))
              .when(F.col("is_tablet") == 1, F.lit("tablet"))
              .otherwise(F.lit("other")))
    return (labeled.groupBy(device.alias("device"))
            .agg(F.count(F.lit(1)).alias("clients"),
                 F.count(F.when(F.col("churned") == 1.0, F.lit(1))).alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("clients")))


def recency_quantiles(consolidated: DataFrame, probs=(0.25, 0.5, 0.75, 0.9),
                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of client recency (rank error about 1/accuracy of n)."""
    rec = F.col("days_since_last_session")
    agg = consolidated.where(rec.isNotNull()).agg(
        F.percentile_approx(rec, list(probs), accuracy).alias("v"), F.count(rec).alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return (agg.where(F.col("n") > 0)
            .select(F.posexplode("v").alias("i", "value"), "n")
            .select(F.element_at(qs, F.col("i") + 1).alias("q"),
                    F.col("value").cast("double").alias("value"), "n"))
