"""What moves labels and scores: late exports, thresholds, features, and what clients read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions import columns as C
from lapsewatch.operators.model import ChurnModel

# Scoring runs start at noon UTC of their day.
RUN_STARTS_AT = 12 * 3_600_000_000


def late_impact(tagged: DataFrame) -> DataFrame:
    """Per run, its retained clients as known at its start and as known now.

    ``tagged`` has one row for each session a run counts, see
    :func:`~lapsewatch.plans.training.scheduled_sessions`.
    """
    start = F.unix_date("run_day").cast("long") * C.MICROS_PER_DAY + RUN_STARTS_AT
    clients = (tagged.groupBy("run_id", "clientId")
               .agg(F.count(F.lit(1)).alias("all"), F.count_if(F.unix_micros("exported_at") > start).alias("late"))
               .withColumn("then", F.col("all") - F.col("late") > 1))
    return clients.groupBy("run_id").agg(
        F.count_if("then").alias("clients_then"), F.count_if(F.col("all") > 1).alias("clients_now"),
        F.count_if(F.col("then") & (F.col("late") > 0)).alias("clients_changed"), F.sum("late").alias("late_sessions"))


def label_stability(store: DataFrame) -> DataFrame:
    """How often each client's churn label flips between consecutive capture days of a site.

    Every capture day labels by its own threshold. A flip is due to the
    threshold when the earlier day's would have labelled both rows alike.
    """
    recency, key = F.col("days_since_last_session"), ["website_url", "day_of_data_capture"]
    days = store.groupBy(*key).agg(F.avg(F.when(~F.isnan(recency), recency)).alias("limit"))
    # One row per site and capture day, so this window is bounded by the calendar.
    earlier = Window.partitionBy("website_url").orderBy("day_of_data_capture")
    days = days.select(*key, "limit", F.lag("day_of_data_capture").over(earlier).alias("day_before"),
                       F.lag("limit").over(earlier).alias("limit_before"))

    def above(limit: str):
        return F.coalesce(~F.isnan(recency) & (recency > F.col(limit)), F.lit(False))

    rows = store.join(days, key).select("client_id", *key, "day_before", above("limit").alias("churned"),
                                        above("limit_before").alias("by_limit_before"))
    own = Window.partitionBy("client_id", "website_url").orderBy("day_of_data_capture")
    pairs = rows.withColumns({"last_day": F.lag("day_of_data_capture").over(own), "was": F.lag("churned").over(own)}) \
        .where(F.col("last_day") == F.col("day_before"))
    flip = F.col("churned") != F.col("was")
    return (pairs.groupBy("client_id", "website_url")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(flip).alias("flips"),
                 F.count_if(flip & (F.col("by_limit_before") == F.col("was"))).alias("threshold_flips"))
            .withColumn("flip_rate", F.col("flips") / F.col("pairs")))


def contributions(scaled: DataFrame, model: ChurnModel) -> DataFrame:
    """How far each feature pushes a client's log odds of churn above or below the average client's.

    One row per scored client and feature; ``position`` ranks a client's
    features by the size of their contribution. Clients without a score are left out.
    """
    scored = scaled.select("client_id", *model.features, model.probability().alias("prediction")) \
        .where(F.col("prediction").isNotNull())
    means = scored.agg(*[F.avg(f).alias(f) for f in model.features]).first()
    parts = []
    for name, weight in zip(model.features, model.weights):
        pushed = F.lit(float(weight)) * (F.col(name) - F.lit(means[name]))
        parts.append(F.struct((-F.abs(pushed)).alias("order"), F.lit(name).alias("feature"), F.col(name).alias("value"),
                              F.lit(float(weight)).alias("weight"), pushed.alias("contribution")))
    ranked = scored.select("client_id", "prediction", F.posexplode(F.array_sort(F.array(*parts))).alias("place", "f"))
    return ranked.select("client_id", "f.feature", "f.value", "f.weight", "f.contribution",
                         (F.col("place") + 1).alias("position"), "prediction")


def section_of(path: str):
    """The first part of a page path, as written; NULL unless the path starts with a slash."""
    return F.when(F.col(path).startswith("/"), F.regexp_extract(path, "^/([^/?#]*)", 1))


def segments_by_section(sessions: DataFrame, segments: DataFrame, host: str) -> DataFrame:
    """Per section of a site and risk segment: clients, their page reads, and their share of the section's clients.

    Reads are summed per client and section before anything is joined, so a
    client with very many sessions is one row for each section.
    """
    hits = (sessions.where(C.is_visit() & F.col("clientId").isNotNull())
            .select("clientId", F.explode(F.transform("hits", lambda h: F.struct(
                h["type"].alias("type"), h["page"]["hostname"].alias("host"), h["page"]["pagePath"].alias("path")))).alias("h"))
            .select(F.col("clientId").alias("client_id"), "h.*"))
    reads = (hits.where((F.col("type") == "PAGE") & (F.col("host") == host))
             .select("client_id", section_of("path").alias("section")).where(F.col("section").isNotNull())
             .groupBy("client_id", "section").agg(F.count(F.lit(1)).alias("reads")))
    found = (reads.join(segments.select("client_id", "bucket"), "client_id").groupBy("section", "bucket")
             .agg(F.count(F.lit(1)).alias("clients"), F.sum("reads").alias("page_reads")))
    everyone = F.sum("clients").over(Window.partitionBy("section"))
    return found.withColumn("share", F.col("clients") / everyone)
