import datetime as dt

from lapsewatch import schemas
from lapsewatch.operators import registry as R, requests as Q, schedule as SCH, scores as S
from lapsewatch.plans.lookups import write_access_log
from lapsewatch.plans.runs import Run
from lapsewatch.session import new_run_dir

T0 = dt.datetime(2024, 6, 1, 9)
D1 = dt.date(2024, 6, 1)


def reqs(spark, rows):
    return spark.createDataFrame(
        [(i + 1, T0 + dt.timedelta(minutes=i), *r) for i, r in enumerate(rows)], schemas.LOOKUP_REQUESTS)


def statuses(df):
    return [r["status"] for r in Q.validate_requests(df).orderBy("request_id").collect()]


def test_validation_rules(spark):
    # Made-up request values covering each rule.
    rows = [("prediction", "a.1", None, None), ("prediction", "a-1", None, None),
            ("prediction", "a.1\n", None, None), ("prediction", "a.1\n\n", None, None),
            ("prediction", None, None, None), ("prediction", "", None, None),
            ("prediction", "１２", None, None),
            ("predictions", None, "2024-1-5", None), ("predictions", None, "2024-13-01", None),
            ("predictions", None, "2024-02-31", None), ("predictions", None, "2024-06-01\n", "ab_1"),
            ("predictions", None, "2024-06-01", "bad page"), ("predictions", None, "24-06-01", None),
            ("statistics", None, None, None), ("statistics", None, "2024/06/01", None),
            ("statistics", None, "2024-06-01", None), ("models", None, None, None)]
    assert statuses(reqs(spark, rows)) == [
        "ok", "invalid_client_id", "ok", "invalid_client_id", "invalid_client_id",
        "invalid_client_id", "invalid_client_id",
        "ok", "invalid_date", "invalid_date", "ok", "invalid_page", "invalid_date",
        "missing_date", "invalid_date", "ok", "ok"]


def test_lookup_and_log(spark):
    latest = spark.createDataFrame([("a.1", 0.95, D1)], schemas.LATEST_PREDICTIONS)
    rows = [("prediction", "a.1", None, None), ("prediction", "z.9", None, None),
            ("prediction", "a-1", None, None), ("prediction", "a.1\n", None, None)]
    found = Q.lookup_predictions(Q.validate_requests(reqs(spark, rows)), latest)
    got = {r["request_id"]: (r["found"], r["prediction"]) for r in found.collect()}
    assert got == {1: (True, 0.95), 2: (False, None), 4: (False, None)}
    log = {r["client_id"]: r["prediction"] for r in Q.access_log_rows(found).collect()}
    assert log == {"a.1": 0.95, "z.9": -1.0, "a.1\n": -1.0}


def test_serve_batch_pages_and_statistics(spark):
    hist = spark.createDataFrame([(D1, c, 0.5, T0) for c in ["1", "2", "10", "3"]], schemas.SCORE_HISTORY)
    latest = S.latest_predictions(hist)
    stats = S.prediction_statistics(S.risk_buckets(hist))
    rows = [("predictions", None, "2024-06-01", None), ("predictions", None, "2024-6-1", "10"),
            ("predictions", None, "2024-06-01", "2"), ("predictions", None, "2024-06-01", "0"),
            ("statistics", None, "2024-06-01", None), ("statistics", None, "2024-06-02", None),
            ("models", None, None, None), ("prediction", "3", None, None)]
    v = Q.validate_requests(reqs(spark, rows))
    out = {r["request_id"]: r.asDict() for r in Q.serve_lookup_batch(v, latest, hist, stats, 7, 2).collect()}
    assert (out[1]["rows_returned"], out[1]["next_cursor"]) == (2, "10")
    assert (out[2]["rows_returned"], out[2]["next_cursor"]) == (2, None)
    assert (out[3]["rows_returned"], out[3]["next_cursor"]) == (1, None)
    assert (out[4]["rows_returned"], out[4]["next_cursor"]) == (2, "10")
    assert out[5]["found"] is True and out[6]["found"] is False
    assert out[7]["rows_returned"] == 7 and out[7]["found"] is None
    assert out[8]["found"] is True and out[8]["prediction"] == 0.5


def registry(spark):
    def row(day, hh, mm, h, valid):
        return (0, day, dt.datetime(int(day[:4]), int(day[5:7]), int(day[8:]), hh, mm), h,
                1.0 if valid else 0.0, 0.5 if valid else 0.0, 0.4 if valid else 0.0, valid)
    rows = [row("2024-01-24", 0, 0, "h1", False), row("2024-01-24", 0, 20, "h1", True),
            row("2024-01-24", 9, 0, "h2", True), row("2024-01-31", 0, 0, "h3", False),
            row("2024-01-24", 9, 0, "h2", True)]
    return spark.createDataFrame(rows, schemas.MODEL_REGISTRY)


def test_registry_reports(spark):
    reg = registry(spark)
    assert R.latest_valid_model(reg).first()["unique_hash"] == "h2"
    assert [r["unique_hash"] for r in R.model_statistics(reg).orderBy("position").collect()] == ["h2", "h1"]
    assert [r["unique_hash"] for r in R.unfinished_model_runs(reg).collect()] == ["h3"]
    none = reg.where("is_model_valid = false")
    assert R.latest_valid_model(none).count() == 0


def test_model_for_each_run(spark):
    sched = spark.createDataFrame(
        [(1, dt.date(2024, 1, 23), "prediction", "c", "s", 60, 60),
         (2, dt.date(2024, 1, 24), "prediction", "c", "s", 60, 60),
         (3, dt.date(2024, 2, 2), "prediction", "c", "s", 60, 60),
         (4, dt.date(2024, 2, 2), "training", "c", "s", 60, 60)], schemas.RUN_SCHEDULE)
    got = {r["run_id"]: r["unique_hash"] for r in R.model_for_each_run(sched, registry(spark)).collect()}
    assert got == {1: None, 2: "h2", 3: "h2"}


def test_windows_and_config(spark):
    sched = spark.createDataFrame([(1, dt.date(2024, 1, 31), "training", "c", "s", 10, 10)],
                                  schemas.RUN_SCHEDULE)
    w = SCH.run_windows(sched).first()
    assert (w["training_from"], w["training_to"]) == (dt.date(2024, 1, 11), dt.date(2024, 1, 20))
    assert (w["prediction_from"], w["prediction_to"]) == (dt.date(2024, 1, 21), dt.date(2024, 1, 30))
    cfg = spark.createDataFrame(
        [("a", "days_training_interval", " 30"), ("a", "days_prediction_interval", "30 \t"),
         ("b", "days_training_interval", "x"), ("c", "page_size", "100")], schemas.CONFIG_PARAMETERS)
    got = {r["component"]: (r["days_training_interval"], r["days_prediction_interval"])
           for r in SCH.interval_config(cfg).collect()}
    assert got == {"a": (30, 30), "b": (None, None)}


def test_access_log_counts_a_repeated_lookup_once(spark):
    run = Run.start(spark, "log", new_run_dir(spark, "test_log"))
    found = "client_id string, tstamp timestamp, found boolean, prediction double"
    first = spark.createDataFrame([("a", T0, True, 0.5), ("b", T0, False, None)], found)
    second = spark.createDataFrame([("a", T0, True, 0.7), ("c", T0, True, 0.1)], found)
    write_access_log(run, first)
    out = {r["client_id"]: r["prediction"] for r in write_access_log(run, second).collect()}
    assert out == {"a": 0.7, "b": -1.0, "c": 0.1}


def test_day_boundaries_ignore_session_time_zone(spark):
    from lapsewatch.functions import columns as C
    ts = spark.createDataFrame([(dt.datetime(2024, 6, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert ts.select(C.utc_day("t")).first()[0] == dt.date(2024, 6, 1)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert ts.select(C.utc_day("t")).first()[0] == dt.date(2024, 6, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_windows_from_config(spark):
    runs = spark.createDataFrame([(1, dt.date(2024, 1, 31), "training", "a", "s"),
                                  (2, dt.date(2024, 1, 31), "training", "z", "s")],
                                 "run_id long, run_day date, mode string, component string, website_url string")
    cfg = spark.createDataFrame([("a", "days_training_interval", "10"), ("a", "days_prediction_interval", " 10 ")],
                                schemas.CONFIG_PARAMETERS)
    got = {r["run_id"]: (r["training_from"], r["prediction_to"])
           for r in SCH.windows_from_config(runs, cfg).collect()}
    assert got == {1: (dt.date(2024, 1, 11), dt.date(2024, 1, 30)), 2: (None, dt.date(2024, 1, 30))}
