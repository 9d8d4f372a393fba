"""Per-session filters and per-client rollups of web-session exports.

A client is a browser cookie (``clientId``). Every rollup is one
``groupBy(clientId).agg(...)`` whose aggregates are algebraic (sums,
counts, max of a packed long) or small bounded sets (distinct session
days), so Spark combines them map-side before the shuffle and a single
very hot cookie reaches the reducers as one partial row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import columns as C


def valid_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions that count as a visit by a known client (duplicates stay)."""
    return sessions.where(C.valid_session())


def sessions_on_host(sessions: DataFrame, host: str | None) -> DataFrame:
    """Whole sessions with at least one hit on ``host``; ``None`` keeps all."""
    if host is None:
        return sessions
    return sessions.where(C.touches_host(host))


def in_window(sessions: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Sessions whose yyyyMMdd shard lies in [date_from, date_to]."""
    return sessions.where(F.col("date").between(C.shard(date_from), C.shard(date_to)))


def counted_sessions(sessions: DataFrame, host: str | None, date_from: dt.date,
                     date_to: dt.date) -> DataFrame:
    """Valid sessions of the window with a hit on ``host``: the rows a rollup counts."""
    return sessions_on_host(valid_sessions(in_window(sessions, date_from, date_to)), host)


def client_totals(sessions: DataFrame) -> DataFrame:
    """Per-client visits and summed hits, time on site and page views (NULL as 0)."""
    return (valid_sessions(sessions)
            .groupBy(F.col("clientId").alias("client_id"))
            .agg(F.sum("totals.visits").alias("sessions"),
                 F.sum(F.coalesce("totals.hits", F.lit(0))).alias("no_hits"),
                 F.sum(F.coalesce("totals.timeOnSite", F.lit(0))).alias("session_duration"),
                 F.sum(F.coalesce("totals.pageviews", F.lit(0))).alias("page_views")))


def client_bounces(sessions: DataFrame) -> DataFrame:
    """Per-client number of sessions with a stored bounce value (0 included)."""
    return (valid_sessions(sessions)
            .groupBy(F.col("clientId").alias("client_id"))
            .agg(F.count("totals.bounces").alias("bounces")))


def event_counts(sessions: DataFrame) -> DataFrame:
    """Per-client hits that are not page views: summed hits minus summed page views."""
    return (valid_sessions(sessions)
            .groupBy(F.col("clientId").alias("client_id"))
            .agg((F.sum(F.coalesce("totals.hits", F.lit(0)))
                  - F.sum(F.coalesce("totals.pageviews", F.lit(0)))).alias("events")))


def client_device(sessions: DataFrame) -> DataFrame:
    """One device category per client: the non-NULL one of its newest session day."""
    order = F.when(F.col("device.deviceCategory").isNotNull(),
                   F.coalesce(F.col("date").try_cast("bigint"), F.lit(0).cast("bigint")))
    return (valid_sessions(sessions)
            .groupBy(F.col("clientId").alias("client_id"))
            .agg(F.max_by("device.deviceCategory", order).alias("device")))


def client_session_dates(sessions: DataFrame) -> DataFrame:
    """Distinct session days per client, newest first, and how many there are."""
    return (valid_sessions(sessions)
            .groupBy(F.col("clientId").alias("client_id"))
            .agg(F.sort_array(F.collect_set("date"), asc=False).alias("session_dates"))
            .withColumn("n_dates", F.size("session_dates")))


def device_flags(sessions: DataFrame) -> DataFrame:
    """Mobile, desktop and tablet indicators of every session row."""
    dev = F.col("device.deviceCategory")
    return sessions.select(
        "clientId", "visitId",
        C.device_flag(dev, "mobile").alias("is_mobile"),
        C.device_flag(dev, "desktop").alias("is_desktop"),
        C.device_flag(dev, "tablet").alias("is_tablet"))


def days_since_last_session(sessions: DataFrame, date_from: dt.date,
                            window_end: dt.date) -> DataFrame:
    """Days from each client's newest valid session day to ``window_end``."""
    rows = valid_sessions(in_window(sessions, date_from, window_end))
    newest = (rows.groupBy(F.col("clientId").alias("client_id"))
              .agg(F.max("date").alias("newest_date")))
    return newest.withColumn("days_since_last_session", recency_days("newest_date", window_end))


def recency_days(newest_shard, window_end):
    """Calendar days from a yyyyMMdd day to ``window_end``; 0 when it cannot be read."""
    end = window_end if isinstance(window_end, Column) else F.lit(window_end)
    return F.coalesce(F.datediff(end, C.parse_shard(newest_shard)), F.lit(0)).cast("int")


def retained_clients(sessions: DataFrame, host: str | None, date_from: dt.date,
                     date_to: dt.date) -> DataFrame:
    """Clients with more than one counted session in the window on ``host``."""
    return (counted_sessions(sessions, host, date_from, date_to)
            .groupBy(F.col("clientId").alias("client_id"))
            .agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") > 1))


def _session_sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("sessions"),
            F.count("totals.bounces").alias("bounces"),
            F.sum(F.coalesce("totals.hits", F.lit(0))).alias("no_hits"),
            F.sum(F.coalesce("totals.timeOnSite", F.lit(0))).alias("session_duration"),
            F.sum(F.coalesce("totals.pageviews", F.lit(0))).alias("page_views"),
            F.max(C.packed_device("device.deviceCategory", "date")).alias("device")]


def daily_sums(rows: DataFrame, keys: list) -> DataFrame:
    """Sums of counted session rows per ``keys`` and ``date``, for :func:`rollup_days`."""
    return rows.groupBy(*keys, "date").agg(*_session_sums())


def rollup_days(days: DataFrame, keys: list, window_end=None) -> DataFrame:
    """Like :func:`rollup_clients`, from :func:`daily_sums`."""
    sums = [F.sum(c).alias(c) for c in ("sessions", "bounces", "no_hits", "session_duration", "page_views")]
    return _retained_features(days.groupBy(*keys).agg(*sums, F.max("device").alias("device"),
                                                      F.collect_set("date").alias("dates")), len(keys), window_end)


def rollup_clients(rows: DataFrame, keys: list, window_end=None) -> DataFrame:
    """Per ``keys`` (client id last) rollup of counted session rows.

    ``window_end`` (a date or a date column) adds ``days_since_last_session``.
    Only groups with more than one session are kept.
    """
    return _retained_features(rows.groupBy(*keys).agg(*_session_sums(), F.collect_set("date").alias("dates")),
                              len(keys), window_end)


def _retained_features(sums: DataFrame, n_keys: int, window_end) -> DataFrame:
    agg = sums.where(F.col("sessions") > 1)
    out_keys = agg.columns[:n_keys]
    cols = [
        *out_keys, "sessions", "bounces",
        (F.col("no_hits") - F.col("page_views")).alias("events"),
        "session_duration", "page_views",
        C.flag_from_packed("device", "mobile").alias("is_mobile"),
        C.flag_from_packed("device", "desktop").alias("is_desktop"),
        C.flag_from_packed("device", "tablet").alias("is_tablet"),
    ]
    dates = F.sort_array("dates", asc=False)
    if window_end is not None:
        cols.append(recency_days(F.get(dates, 0), window_end).alias("days_since_last_session"))
    cols.append(dates.alias("session_dates"))
    return agg.select(*cols)


def client_features(sessions: DataFrame, host: str | None, date_from: dt.date,
                    date_to: dt.date, with_recency: bool = True) -> DataFrame:
    """Behaviour rollup of retained clients over one window on one site.

    One aggregation over the counted sessions gives, per client: sessions,
    bounces (stored bounce values, 0 included), page views and time on site
    (NULL as 0), events = hits - page views (unclamped), device flags from
    the device of its newest session day, the distinct session days newest
    first and, for training, the days from the newest one to the window end.
    Only clients with more than one counted session are kept.
    """
    rows = counted_sessions(sessions, host, date_from, date_to)
    return rollup_clients(rows, [F.col("clientId").alias("client_id")],
                          date_to if with_recency else None)


def stamp_snapshot(features: DataFrame, capture_day: dt.date, site: str) -> DataFrame:
    """Snapshot rows of an extract: capture day and site added, every feature as double."""
    out = [F.col("client_id"),
           F.lit(capture_day).alias("day_of_data_capture"),
           F.lit(site).alias("website_url")]
    for c in ["sessions", "bounces", "events", "session_duration", "page_views",
              "is_mobile", "is_desktop", "is_tablet"]:
        out.append(F.col(c).cast("double").alias(c))
    if "days_since_last_session" in features.columns:
        out.append(F.col("days_since_last_session").cast("double").alias("days_since_last_session"))
    out.append(F.col("session_dates"))
    return features.select(*out)


def host_hit_counts(hits="hits"):
    """Per session: one (hostname, hits on it) entry for each distinct non-NULL hostname."""
    names = C.hostnames(hits)
    return F.transform(
        F.array_compact(F.array_distinct(names)),
        lambda h: F.struct(h.alias("hostname"),
                           F.size(F.filter(names, lambda x: x == h)).alias("n")))


def daily_host_traffic(sessions: DataFrame) -> DataFrame:
    """Per day and hostname: sessions touching the host and hits recorded on it.

    Each session row contributes one entry per distinct hostname it touches
    (with its hit count), so the day/host totals are plain sums that Spark
    combines map-side. No filter on visits or clients; duplicates count.
    """
    per_host = sessions.select("date", F.explode(host_hit_counts()).alias("h"))
    return (per_host.groupBy("date", F.col("h.hostname").alias("hostname"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum(F.col("h.n").cast("bigint")).alias("hits")))


def approx_daily_active_clients(sessions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct clients per day and hostname from HLL sketches.

    Each valid session adds its client to the sketch of every distinct
    hostname it touches; sketches merge map-side, so the shuffle carries one
    sketch per (day, host) and map task. With ``lg_config_k = 14`` the
    relative standard error is about 0.8%; small counts are kept exactly
    by the sketch's coupon lists. Sketches skip empty text, so ids get a
    letter in front.
    """
    rows = valid_sessions(sessions).select(
        "date", "clientId", F.explode(F.array_compact(F.array_distinct(C.hostnames("hits"))))
        .alias("hostname"))
    return (rows.groupBy("date", "hostname")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("c"), "clientId"), lg_config_k))
                 .alias("clients")))
