"""Declared schemas of every table the jobs read or write, and feature order."""

from __future__ import annotations

from pyspark.sql import types as T

# The four count features that go through the power transform, in model order.
COUNT_FEATURES = ["bounces", "events", "page_views", "sessions"]
# Device indicator features, in model order.
FLAG_FEATURES = ["is_desktop", "is_mobile", "is_tablet"]
# Model input order: counts, flags, then log session duration.
MODEL_FEATURES = COUNT_FEATURES + FLAG_FEATURES + ["session_duration"]
# Column order of the stored feature tables.
FEATURE_TABLE_COLUMNS = [
    "bounces", "events", "page_views", "session_duration", "sessions",
    "is_desktop", "is_mobile", "is_tablet",
]
# Summable snapshot counts.
SNAPSHOT_COUNTS = ["sessions", "bounces", "events", "session_duration", "page_views"]

SNAPSHOT_KEY = ["client_id", "day_of_data_capture", "website_url"]
REGISTRY_KEY = ["always_zero", "day_as_str", "tstamp", "unique_hash"]

HIT = T.StructType([
    T.StructField("hitNumber", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("page", T.StructType([
        T.StructField("hostname", T.StringType()),
        T.StructField("pagePath", T.StringType()),
    ])),
])

WEB_SESSIONS = T.StructType([
    T.StructField("clientId", T.StringType()),
    T.StructField("visitId", T.LongType()),
    T.StructField("visitNumber", T.LongType()),
    T.StructField("visitStartTime", T.TimestampType()),
    T.StructField("date", T.StringType()),
    T.StructField("totals", T.StructType([
        T.StructField("visits", T.LongType()),
        T.StructField("hits", T.LongType()),
        T.StructField("pageviews", T.LongType()),
        T.StructField("timeOnSite", T.LongType()),
        T.StructField("bounces", T.LongType()),
        T.StructField("newVisits", T.LongType()),
    ])),
    T.StructField("device", T.StructType([
        T.StructField("deviceCategory", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("operatingSystem", T.StringType()),
        T.StructField("isMobile", T.BooleanType()),
    ])),
    T.StructField("hits", T.ArrayType(HIT)),
    T.StructField("exported_at", T.TimestampType()),
])

_SNAPSHOT_HEAD = [
    T.StructField("client_id", T.StringType()),
    T.StructField("day_of_data_capture", T.DateType()),
    T.StructField("website_url", T.StringType()),
] + [T.StructField(c, T.DoubleType()) for c in SNAPSHOT_COUNTS] + [
    T.StructField("is_mobile", T.DoubleType()),
    T.StructField("is_desktop", T.DoubleType()),
    T.StructField("is_tablet", T.DoubleType()),
]

TRAINING_SNAPSHOTS = T.StructType(_SNAPSHOT_HEAD + [
    T.StructField("days_since_last_session", T.DoubleType()),
    T.StructField("session_dates", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType()),
])

PREDICTION_SNAPSHOTS = T.StructType(_SNAPSHOT_HEAD + [
    T.StructField("session_dates", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType()),
])

SCORE_HISTORY = T.StructType([
    T.StructField("prediction_date", T.DateType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("tstamp", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("page", T.StringType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("always_zero", T.IntegerType()),
    T.StructField("day_as_str", T.StringType()),
    T.StructField("tstamp", T.TimestampType()),
    T.StructField("unique_hash", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("is_model_valid", T.BooleanType()),
])

CONFIG_PARAMETERS = T.StructType([
    T.StructField("component", T.StringType()),
    T.StructField("parameter_name", T.StringType()),
    T.StructField("parameter_value", T.StringType()),
])

RUN_SCHEDULE = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_day", T.DateType()),
    T.StructField("mode", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("website_url", T.StringType()),
    T.StructField("days_training_interval", T.IntegerType()),
    T.StructField("days_prediction_interval", T.IntegerType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("tstamp", T.TimestampType()),
    T.StructField("prediction", T.DoubleType()),
])

RISK_STATISTICS = T.StructType([
    T.StructField("prediction_date", T.DateType()),
    T.StructField("loyal", T.DoubleType()),
    T.StructField("neutral", T.DoubleType()),
    T.StructField("churning", T.DoubleType()),
    T.StructField("lost", T.DoubleType()),
])

LATEST_PREDICTIONS = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("prediction_date", T.DateType()),
])

# The stored latest scores also keep when they were written, so an older batch can't replace them.
LATEST_SCORES = T.StructType([*LATEST_PREDICTIONS.fields, T.StructField("scored_at", T.TimestampType())])

# The log also keeps when a lookup was written, so that a repeated one counts once.
LOGGED_LOOKUPS = T.StructType([*ACCESS_LOG.fields, T.StructField("logged_at", T.TimestampType())])

# Client features as they are (training adds the label) and scaled, in model order.
_FEATURES = [T.StructField("client_id", T.StringType())] + [
    T.StructField(c, T.DoubleType()) for c in FEATURE_TABLE_COLUMNS]
_SCALED = [T.StructField("client_id", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in MODEL_FEATURES]
_LABEL = [T.StructField("churned", T.DoubleType())]
TRAINING_FEATURES, PREDICTION_FEATURES = T.StructType(_FEATURES + _LABEL), T.StructType(_FEATURES)
TRAINING_SCALED, PREDICTION_SCALED = T.StructType(_SCALED + _LABEL), T.StructType(_SCALED)

# Models whose files the store holds.
SAVED_MODELS = T.StructType([T.StructField("day_as_str", T.StringType()), T.StructField("unique_hash", T.StringType())])

# Tables a job folder may hold, by name.
TABLES = {
    "web_sessions": WEB_SESSIONS,
    "training_snapshots": TRAINING_SNAPSHOTS,
    "prediction_snapshots": PREDICTION_SNAPSHOTS,
    "score_history": SCORE_HISTORY,
    "lookup_requests": LOOKUP_REQUESTS,
    "model_registry": MODEL_REGISTRY,
    "config_parameters": CONFIG_PARAMETERS,
    "run_schedule": RUN_SCHEDULE,
}
