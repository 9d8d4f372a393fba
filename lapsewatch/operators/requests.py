"""Lookup requests against the published tables, answered as batch joins.

Four routes: ``prediction`` (one client's latest score), ``predictions``
(one day's scores, paged by client id), ``statistics`` (one day's segment
counts) and ``models`` (registry summary). Requests are validated with
anchored patterns, then answered by joins with the score tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import columns as C
from lapsewatch.operators.ranking import positions, running_max_before

# Accepted request values: client ids and page cursors are ASCII
# letters, digits and dots (cursors also underscores); dates are four
# digits, then one or two each for month and day, and must exist.
CLIENT_ID_PATTERN = "[A-Za-z0-9.]+"
PAGE_PATTERN = "[A-Za-z0-9._]+"
DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def request_date(c: str = "date"):
    """The request's date when it is well formed and a real calendar day, else NULL."""
    text = C.strip_final_newline(c)
    return F.when(C.full_match(c, DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id``, ``route`` and a status by the route's rules."""
    route = F.col("route")
    date_ok = request_date().isNotNull()
    page_ok = F.col("page").isNull() | C.full_match("page", PAGE_PATTERN)
    status = (F.when((route == "prediction") & ~C.full_match("client_id", CLIENT_ID_PATTERN),
                     F.lit("invalid_client_id"))
              .when((route == "predictions") & ~date_ok, F.lit("invalid_date"))
              .when((route == "predictions") & ~page_ok, F.lit("invalid_page"))
              .when((route == "statistics") & F.col("date").isNull(), F.lit("missing_date"))
              .when((route == "statistics") & ~date_ok, F.lit("invalid_date"))
              .otherwise(F.lit("ok")))
    return requests.withColumn("status", status)


def lookup_predictions(validated: DataFrame, latest: DataFrame) -> DataFrame:
    """Valid single-client requests with the client's latest score, matched byte for byte."""
    asked = validated.where((F.col("route") == "prediction") & (F.col("status") == "ok"))
    known = latest.select("client_id", F.col("prediction").alias("_p"), F.lit(True).alias("_found"))
    return (asked.join(known, "client_id", "left")
            .select("request_id", "route", "status", "client_id", "tstamp",
                    F.coalesce("_found", F.lit(False)).alias("found"),
                    F.col("_p").alias("prediction")))


def access_log_rows(lookups: DataFrame) -> DataFrame:
    """Log rows of answered lookups: the score, or -1 when not found; one per (client, time)."""
    return (lookups.select("client_id", "tstamp",
                           F.when(F.col("found"), F.col("prediction"))
                           .otherwise(F.lit(-1.0)).alias("prediction"))
            .dropDuplicates(["client_id", "tstamp"]))


def rejection_summary(validated: DataFrame) -> DataFrame:
    """Requests per UTC day, route and status."""
    return (validated.groupBy(C.utc_day("tstamp").alias("day"), "route", "status")
            .agg(F.count(F.lit(1)).alias("requests")))


def page_answers(validated: DataFrame, history: DataFrame, page_size: int = 100) -> DataFrame:
    """Answers of valid ``predictions`` requests: rows returned and the next cursor.

    A request pages through its day's ids greater than its cursor. Its
    start offset is the number of that day's ids sorted at or before the
    cursor, found by sorting requests in among the ids
    (:func:`running_max_before`); the next cursor is the id at offset +
    page size, found by an equi-join on (day, position). Request columns
    travel with the probes, so no join on the request id is needed.
    """
    asked = (validated.where((F.col("route") == "predictions") & (F.col("status") == "ok"))
             .select("request_id", "route", "status", request_date().alias("_day"), F.col("page")))
    # Only days that are asked for are ranked.
    history = history.join(asked.select(F.col("_day").alias("prediction_date")).distinct(),
                           "prediction_date", "left_semi")
    ranked = positions(history.select(F.col("prediction_date").alias("_day"), "client_id"),
                       ["client_id"], ["_day"], name="_pos")
    day_sizes = history.groupBy(F.col("prediction_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"))
    carried = ["request_id", "route", "status"]
    probes = asked.where(F.col("page").isNotNull()).select(
        "_day", F.col("page").alias("_key"), F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_pos"), *carried)
    data = ranked.select("_day", F.col("client_id").alias("_key"), F.lit(0).alias("_kind"),
                         F.col("_pos").cast("long").alias("_pos"),
                         *[F.lit(None).cast(t).alias(c) for c, t in
                           [("request_id", "long"), ("route", "string"), ("status", "string")]])
    located = (running_max_before(data.unionByName(probes), ["_day"], ["_key", "_kind", "request_id"], "_pos",
                                  "_before")
               .where(F.col("_kind") == 1)
               .select(*carried, "_day", F.coalesce("_before", F.lit(0).cast("long")).alias("_start")))
    first_pages = asked.where(F.col("page").isNull()).select(
        *carried, "_day", F.lit(0).cast("long").alias("_start"))
    starts = located.unionByName(first_pages)
    sized = starts.join(day_sizes, "_day", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    cursor_at = ranked.select("_day", F.col("_pos").alias("_at"), F.col("client_id").alias("next_cursor"))
    answered = sized.withColumn("_at", F.col("_start") + page_size).join(
        cursor_at, ["_day", "_at"], "left")
    return answered.select(
        *carried,
        F.lit(None).cast("boolean").alias("found"),
        F.lit(None).cast("double").alias("prediction"),
        F.greatest(F.lit(0), F.least(F.lit(page_size), F.col("_n") - F.col("_start")))
        .cast("int").alias("rows_returned"),
        F.when(F.col("_n") > F.col("_start") + page_size, F.col("next_cursor"))
        .alias("next_cursor"))


ROUTES = ("prediction", "predictions", "statistics", "models")


def serve_lookup_batch(validated: DataFrame, latest: DataFrame, history: DataFrame,
                       stats: DataFrame, model_rows: int, page_size: int = 100) -> DataFrame:
    """Answer requests of all four routes; columns that do not apply are NULL.

    Each route is answered from its own requests and the parts are
    unioned, since every request belongs to exactly one route.
    """
    ok = F.col("status") == "ok"
    none_int = F.lit(None).cast("int")
    none_text = F.lit(None).cast("string")
    lookups = lookup_predictions(validated, latest).select(
        "request_id", "route", "status", "found", "prediction",
        none_int.alias("rows_returned"), none_text.alias("next_cursor"))
    pages = page_answers(validated, history, page_size)
    days = stats.select(F.col("prediction_date").alias("_sd"), F.lit(True).alias("_sf")).distinct()
    statistics = (validated.where((F.col("route") == "statistics") & ok)
                  .select("request_id", "route", "status", request_date().alias("_sd"))
                  .join(days, "_sd", "left")
                  .select("request_id", "route", "status",
                          F.coalesce("_sf", F.lit(False)).alias("found"),
                          F.lit(None).cast("double").alias("prediction"),
                          none_int.alias("rows_returned"), none_text.alias("next_cursor")))
    models = (validated.where((F.col("route") == "models") & ok)
              .select("request_id", "route", "status", F.lit(None).cast("boolean").alias("found"),
                      F.lit(None).cast("double").alias("prediction"),
                      F.lit(model_rows).cast("int").alias("rows_returned"),
                      none_text.alias("next_cursor")))
    answered_route = F.coalesce(F.col("route").isin(*ROUTES), F.lit(False))
    rest = (validated.where(~(ok & answered_route))
            .select("request_id", "route", "status", F.lit(None).cast("boolean").alias("found"),
                    F.lit(None).cast("double").alias("prediction"), none_int.alias("rows_returned"),
                    none_text.alias("next_cursor")))
    return (lookups.unionByName(pages).unionByName(statistics).unionByName(models)
            .unionByName(rest))
