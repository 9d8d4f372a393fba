"""Expired clients leave every table, all others stay, and a second pass deletes nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lapsewatch.plans import expiry
from lapsewatch.plans.runs import Run
from lapsewatch.plans.sessions import sessions_table
from lapsewatch.sources.tables import read_table


def test_expired_clients_leave_every_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    given = {n: sessions_table(spark, tables) if n == "web_sessions" else read_table(spark, tables, n) for n in expiry.DATED}
    first = dt.date(2024, 5, 1)
    run = Run.start(spark, "expire")
    counts = expiry.expire(run, given, first).groupBy("table_name").agg(F.sum("rows_before"), F.sum("rows_deleted")).collect()
    active = {r.clientId for r in given["web_sessions"].where("date >= '20240501'").select("clientId").collect()} | {None}
    left = {n: run.table(n).read() for n in expiry.DATED}
    for name, before, deleted in counts:
        client = expiry.DATED[name][0]
        expected = sorted(str(r) for r in given[name].collect() if r[client] in active)
        assert sorted(map(str, left[name].collect())) == expected and len(expected) == before - deleted
    assert sum(r[2] for r in counts) > 0
    latest = {r.client_id for r in run.table("latest_predictions").read().collect()}
    assert latest == {r.client_id for r in left["score_history"].collect()}
    assert expiry.expire(Run.start(spark, "again"), left, first).where("rows_deleted > 0").count() == 0


def test_recent_rows_are_not_compared(spark):
    rows = spark.createDataFrame([("a", "20240601"), ("b", "20240101"), (None, "20240101")], "clientId string, date string")
    nobody = spark.createDataFrame([], "client_id string")
    found = expiry.mark_expired(rows, "clientId", nobody, F.col("date") >= "20240302").collect()
    assert {(r["clientId"], r["expired"]) for r in found} == {("a", False), ("b", True), (None, False)}
