"""Streaming jobs over small folders of files written one after another."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators import model as M, registry as R
from lapsewatch.operators.scaling import ScalingModel
from lapsewatch.plans.modeling import model_path
from lapsewatch.plans.prediction import NoValidModel
from lapsewatch.plans.runs import Run
from lapsewatch.streaming import access_log, client_rollup, live_scores, session_ingest
from tests.fixtures import session


def exported(row, at):
    return row[:-1] + (at,)


def write_file(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_ingest_drops_re_exports_and_keeps_late_rows(spark, tmp_path):
    # Made-up sessions: one exported twice, one exported three days after its day.
    t0 = dt.datetime(2024, 1, 2, 6, tzinfo=dt.timezone.utc)
    a = exported(session("a", "20240101", 1, 2, 1, 5, None, "desktop", ["h"]), t0)
    b = exported(session("b", "20240101", 1, 1, 1, 5, None, "mobile", ["h"], visit_id=2), t0)
    late = exported(session("c", "20240101", 1, 1, 1, 5, None, "mobile", ["h"], visit_id=3),
                    t0 + dt.timedelta(days=3))
    source, table, ck = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    write_file(spark, [a, b], schemas.WEB_SESSIONS, f"{source}/f1")
    session_ingest.start_session_ingest(spark, source, table, ck).awaitTermination()
    write_file(spark, [a, late], schemas.WEB_SESSIONS, f"{source}/f2")
    session_ingest.start_session_ingest(spark, source, table, ck).awaitTermination()
    # A restart with nothing new changes nothing.
    session_ingest.start_session_ingest(spark, source, table, ck).awaitTermination()
    row = session_ingest.ingest_summary(spark, table).collect()
    assert [(r["date"], r["rows"], r["late_rows"]) for r in row] == [("20240101", 3, 1)]


def test_rollup_restarts_without_double_counting(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 2, 6, tzinfo=dt.timezone.utc)
    rows1 = [exported(session("a", "20240101", 1, 2, 1, 5, None, "desktop", ["h"]), t0),
             exported(session("a", "20240101", 1, 2, 1, 5, None, "desktop", ["h"]), t0)]
    rows2 = [exported(session("a", "20240102", 1, 3, None, None, 1, "desktop", ["h"]), t0),
             exported(session(None, "20240102", 1, 3, 1, 1, None, "desktop", ["h"]), t0)]
    source, table, ck = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    write_file(spark, rows1, schemas.WEB_SESSIONS, f"{source}/f1")
    client_rollup.start_client_rollup(spark, source, table, ck).awaitTermination()
    write_file(spark, rows2, schemas.WEB_SESSIONS, f"{source}/f2")
    client_rollup.start_client_rollup(spark, source, table, ck).awaitTermination()
    client_rollup.start_client_rollup(spark, source, table, ck).awaitTermination()
    got = [r.asDict() for r in client_rollup.read_rollup(spark, table).collect()]
    assert got == [{"client_id": "a", "sessions": 3, "no_hits": 7, "session_duration": 10, "page_views": 2}]


def test_access_log_answers_out_of_order_requests(spark, tmp_path):
    t0 = dt.datetime(2024, 6, 1, 9, tzinfo=dt.timezone.utc)
    latest = spark.createDataFrame([("a.1", 0.95, dt.date(2024, 6, 1))], schemas.LATEST_PREDICTIONS)
    rows1 = [(1, t0, "prediction", "a.1", None, None), (2, t0, "prediction", "a-1", None, None)]
    rows2 = [(3, t0 - dt.timedelta(hours=1), "prediction", "z.9", None, None),
             (4, t0, "prediction", "a.1", None, None)]
    source, table, ck = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    write_file(spark, rows1, schemas.LOOKUP_REQUESTS, f"{source}/f1")
    access_log.start_access_log(spark, source, latest, table, ck).awaitTermination()
    write_file(spark, rows2, schemas.LOOKUP_REQUESTS, f"{source}/f2")
    access_log.start_access_log(spark, source, latest, table, ck).awaitTermination()
    got = sorted((r["client_id"], r["tstamp"].replace(tzinfo=None) if r["tstamp"].tzinfo else r["tstamp"],
                  r["prediction"]) for r in access_log.read_access_log(spark, table).collect())
    assert [(c, p) for c, _, p in got] == [("a.1", 0.95), ("z.9", -1.0)]


def test_ingest_keeps_sessions_however_late_and_drops_late_copies(spark, tmp_path):
    # Made-up sessions: a new one lands five days behind the stream, a copy comes five days late.
    t0 = dt.datetime(2024, 1, 9, 6, tzinfo=dt.timezone.utc)
    on_time = exported(session("a", "20240108", 1, 2, 1, 5, None, "desktop", ["h"]), t0)
    nulls = exported(session("b", "20240103", 1, None, 1, 5, None, None, ["h"]), t0 - dt.timedelta(days=5))
    behind = exported(session("c", "20240103", None, 1, 1, 5, None, None, ["h"]), t0 - dt.timedelta(days=5))
    source, table, ck = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    for k, rows in enumerate([[on_time, nulls], [behind, nulls, behind], [on_time]]):
        write_file(spark, rows, schemas.WEB_SESSIONS, f"{source}/f{k}")
        session_ingest.start_session_ingest(spark, source, table, ck).awaitTermination()
    rows = session_ingest.ingest_summary(spark, table).collect()
    assert {r["date"]: r["rows"] for r in rows} == {"20240103": 2, "20240108": 1}


def test_a_half_written_batch_is_replaced(spark, tmp_path):
    # Made-up sessions on two days; the first write stops after one day's folder.
    t0 = dt.datetime(2024, 1, 9, 6, tzinfo=dt.timezone.utc)
    rows = [exported(session(c, day, 1, 2, 1, 5, None, "desktop", ["h"]), t0)
            for c, day in [("a", "20240107"), ("b", "20240107"), ("c", "20240108")]]
    table = str(tmp_path / "table")
    write = session_ingest._write_batch(table)
    write(spark.createDataFrame(rows[:1], schemas.WEB_SESSIONS), 0)
    write(spark.createDataFrame(rows[1:2], schemas.WEB_SESSIONS), 1)
    write(spark.createDataFrame(rows, schemas.WEB_SESSIONS), 1)
    write(spark.createDataFrame(rows, schemas.WEB_SESSIONS), 2)
    assert {r["date"]: r["rows"] for r in session_ingest.ingest_summary(spark, table).collect()} \
        == {"20240107": 2, "20240108": 1}


def test_ingest_reads_only_the_days_of_its_batch(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 9, 6, tzinfo=dt.timezone.utc)
    rows = [exported(session("a", day, 1, 2, 1, 5, None, "desktop", ["h"]), t0) for day in ("20240107", "20240108")]
    table = str(tmp_path / "table")
    session_ingest._write_batch(table)(spark.createDataFrame(rows, schemas.WEB_SESSIONS), 0)
    stored = session_ingest.stored_sessions(spark, table, ["20240108"], 1)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\]", plan)
    assert "date#" in filters[1] and "batch_id#" in filters[1] and stored.count() == 1
    assert all("date=20240108" in f for f in stored.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])


def test_live_scores_follow_late_sessions_and_restarts(spark, tmp_path):
    # Made-up sessions, saved model and scaling. "a" gets a late session, "b" a second one, "c" none that counts.
    t0 = dt.datetime(2024, 6, 20, 6, tzinfo=dt.timezone.utc)
    day = dt.date(2024, 6, 30)

    def visit(client, date, hits, hours, host="h"):
        return exported(session(client, date, 1, hits, 1, 5, None, "desktop", [host]), t0 + dt.timedelta(hours=hours))

    run = Run.start(spark, "live", str(tmp_path / "store"))
    source, checkpoint = str(tmp_path / "src"), str(tmp_path / "ck")

    def stream():
        live_scores.start_live_scores(run, source, checkpoint, day, "h").awaitTermination()

    write_file(spark, [visit("a", "20240601", 3, 5), visit("a", "20240602", 2, 1), visit("b", "20240603", 2, 2),
                       visit("c", "20240603", 2, 2), visit("c", "20240603", 2, 2, "elsewhere"), visit("c", "20240630", 2, 2)],
               schemas.WEB_SESSIONS, f"{source}/f1")
    with pytest.raises(NoValidModel):
        stream()
    counts = schemas.COUNT_FEATURES
    scaling = ScalingModel(dict.fromkeys(counts, 0.5), dict.fromkeys(counts, 1.0), dict.fromkeys(counts, (0.1, 2.0)))
    model = M.ChurnModel([0.3, -0.2, 0.5, -1.0, 0.1, 0.2, 0.3, -0.1], 0.25)
    path = model_path(run, str(day), "made-up")
    M.save_weights(spark, model, path)
    scaling.save(spark, f"{path}/scaling")
    run.table("saved_models").append(spark.createDataFrame([(str(day), "made-up")], schemas.SAVED_MODELS))
    run.table("model_registry").append(R.registry_rows(spark, str(day), "made-up", t0, True))

    stream()
    first = {r.client_id: r for r in live_scores.read_live_scores(run).collect()}
    assert set(first) == {"a"}
    write_file(spark, [visit("b", "20240501", 1, -300), visit("b", "20240501", 1, -300)], schemas.WEB_SESSIONS, f"{source}/f2")
    stream()
    stream()
    found = {r.client_id: r for r in live_scores.read_live_scores(run).collect()}
    assert set(found) == {"a", "b"} and found["a"] == first["a"]
    assert (found["b"].sessions, found["b"].events, found["b"].page_views, found["b"].session_duration) == (3, 1, 3, 15)
    newest = run.table("latest_predictions").read().collect()
    assert {(r.client_id, r.prediction, r.prediction_date) for r in newest} == {(c, r.prediction, day) for c, r in found.items()}
    # bounces, events, page views, sessions, desktop, mobile, tablet, time on site
    b = spark.createDataFrame([("b", 0.0, 1.0, 3.0, 3.0, 1.0, 0.0, 0.0, 15.0)],
                              "client_id string, " + ", ".join(f"{c} double" for c in schemas.MODEL_FEATURES))
    assert abs(M.score(scaling.transform(b), model).first().prediction - found["b"].prediction) < 1e-12
    updated = {r.client_id: r.t for r in live_scores.read_live_scores(run).selectExpr("client_id", "unix_micros(updated_at) t").collect()}
    assert updated == {"a": int((t0.timestamp() + 5 * 3600) * 1e6), "b": int((t0.timestamp() + 2 * 3600) * 1e6)}


def test_many_small_exports_make_one_batch(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 9, 6, tzinfo=dt.timezone.utc)
    rows = [exported(session("a", "20240108", 1, 2, 1, 5, None, "desktop", ["h"], visit_id=k), t0) for k in range(20)]
    source, table = str(tmp_path / "src"), str(tmp_path / "table")
    spark.createDataFrame(rows, schemas.WEB_SESSIONS).repartition(20, "visitId", F.rand(1)).write \
        .option("maxRecordsPerFile", 1).parquet(source)
    client_rollup.start_client_rollup(spark, source, table, str(tmp_path / "ck")).awaitTermination()
    assert [r[0] for r in spark.read.parquet(table).select("batch_id").distinct().collect()] == [0]
    assert client_rollup.read_rollup(spark, table).first()["sessions"] == 20


def test_only_sessions_with_copies_are_compared_in_full(spark):
    t0 = dt.datetime(2024, 1, 9, 6, tzinfo=dt.timezone.utc)
    a, b, c = [exported(session(k, "20240108", 1, 2, None, 5, None, None, ["h"]), t0) for k in "abc"]
    batch, stored = [spark.createDataFrame(rows, schemas.WEB_SESSIONS) for rows in ([a, a, b, c], [c])]
    repeated = session_ingest.repeated_prints(batch, stored)
    assert repeated.count() == 2
    assert sorted(r["clientId"] for r in session_ingest.new_sessions(batch, stored, repeated).collect()) == ["a", "b"]
