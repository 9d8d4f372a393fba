"""Checks of query results whose values are partly open (ties), approximate or fitted."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.plans import modeling, registry, sessions, snapshots, training, prediction
from tests.compare import duck

CONSOLIDATED_SQL = """
WITH store AS (
  SELECT * FROM {table}
  QUALIFY row_number() OVER (PARTITION BY client_id, day_of_data_capture, website_url
                             ORDER BY ingested_at DESC) = 1
), newest AS (
  SELECT client_id, MAX(day_of_data_capture) AS day FROM store GROUP BY client_id
)
SELECT s.client_id, SUM(sessions), SUM(bounces), SUM(events), SUM(session_duration), SUM(page_views),
       COUNT(*) FILTER (WHERE s.day_of_data_capture = n.day) AS on_newest,
       list({latest_cols}) FILTER (WHERE s.day_of_data_capture = n.day) AS latest_rows
       {avg}
FROM store s JOIN newest n USING (client_id) GROUP BY s.client_id
"""


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("training_side", [True, False])
def test_consolidation_against_sql(spark, sf001, training_side):
    table = "training_snapshots" if training_side else "prediction_snapshots"
    latest_cols = ["is_mobile", "is_desktop", "is_tablet"] + (["days_since_last_session"] if training_side else [])
    sql = CONSOLIDATED_SQL.format(table=table, latest_cols="[" + ", ".join(latest_cols) + "]",
                                  avg=", AVG(days_since_last_session)" if training_side else "")
    expected = {r[0]: r for r in duck(sf001).sql(sql).fetchall()}
    fn = snapshots.consolidate_training_snapshots if training_side else snapshots.consolidate_prediction_snapshots
    got = {r["client_id"]: r for r in fn(spark, sf001).collect()}
    assert set(got) == set(expected)
    for cid, row in got.items():
        e = expected[cid]
        for i, c in enumerate(schemas.SNAPSHOT_COUNTS):
            assert close(row[c], e[1 + i])
        values = tuple(row[c] for c in latest_cols)
        options = [tuple(x) for x in e[7]]
        assert any(all(close(a, b) or (a != a and b != b) for a, b in zip(values, o)) for o in options)
        if training_side:
            assert close(row["avgdays"], e[8])


def test_labels_follow_threshold(spark, sf001):
    labeled = modeling.labeled_clients(spark, sf001)
    threshold = snapshots.churn_threshold(spark, sf001).first()["threshold"]
    cons = {r["client_id"]: r["days_since_last_session"]
            for r in snapshots.consolidate_training_snapshots(spark, sf001).collect()}
    for r in labeled.collect():
        rec = cons[r["client_id"]]
        assert r["churned"] == (1.0 if rec is not None and rec > threshold else 0.0)
    assert labeled.columns == ["client_id", "bounces", "events", "page_views", "session_duration",
                               "sessions", "is_desktop", "is_mobile", "is_tablet", "churned"]


def numpy_lambda(x):
    best, best_l = None, -np.inf
    for lam in np.arange(-5, 5.00001, 0.001):
        y = np.log(x) if abs(lam) < 1e-12 else (x ** lam - 1) / lam
        ll = (lam - 1) * np.log(x).sum() - len(x) / 2 * np.log(y.var())
        if ll > best_l:
            best, best_l = lam, ll
    return best


def numpy_scaling(pdf):
    out = pdf.copy()
    counts = schemas.COUNT_FEATURES
    for c in counts:
        x = out[c].astype(float) + 1
        ok = np.isfinite(x) & (x > 0)
        lam = numpy_lambda(x[ok].values)
        y = np.where(ok, np.log(x.where(ok, 1)) if abs(lam) < 1e-12 else (x.where(ok, 1) ** lam - 1) / lam, np.nan)
        missing = np.isnan(y) | (y == 0)
        y = np.where(missing, y[~missing & np.isfinite(y)].mean(), y)
        out[c] = y
    norm = np.sqrt((out[counts] ** 2).sum(axis=1, skipna=False))
    for c in counts:
        out[c] = np.where(norm == 0, out[c], out[c] / norm)
    for c in counts:
        v = out[c]
        out[c] = (v - v.mean()) / v.std(ddof=1)
    d = out["session_duration"].astype(float)
    out["session_duration"] = np.where(d > -1, np.log1p(d.where(d > -1, 0)), np.nan)
    return out


def test_scale_training_features_against_numpy(spark, sf001):
    labeled = modeling.labeled_clients(spark, sf001).toPandas().set_index("client_id")
    expected = numpy_scaling(labeled)
    got = modeling.scale_training_features(spark, sf001).toPandas().set_index("client_id")
    assert len(got) == len(expected)
    for c in schemas.MODEL_FEATURES:
        a, b = got[c].astype(float), expected.loc[got.index, c].astype(float)
        both = np.isfinite(a) & np.isfinite(b)
        assert (np.isfinite(a) == np.isfinite(b)).all(), c
        diff = np.abs(a[both] - b[both])
        assert ((diff <= 0.01) | (diff <= 0.02 * np.abs(b[both]))).all(), c


def test_fit_churn_model_reaches_minimum(spark, sf001):
    from lapsewatch.operators import model as M
    from lapsewatch.plans.runs import Run
    run = Run.start(spark, "test_fit")
    labeled, _ = modeling.labeled_training_clients(run, sf001)
    scaled, _ = modeling.scale_training(run, labeled)
    model, _, with_split = modeling.fit_on_split(run, scaled)
    train = M.complete_rows(with_split.where("split = 'train'"), list(schemas.MODEL_FEATURES)).toPandas()
    X = train[list(schemas.MODEL_FEATURES)].values
    y = train["churned"].values
    Xb = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(Xb.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-Xb @ w))
        hess = (Xb * (p * (1 - p))[:, None]).T @ Xb / len(y) + 1e-9 * np.eye(len(w))
        w -= np.linalg.solve(hess, Xb.T @ (p - y) / len(y))

    def loss(v):
        p = np.clip(1 / (1 + np.exp(-Xb @ v)), 1e-15, 1 - 1e-15)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    assert loss(np.array(model.weights + [model.intercept])) - loss(w) < 1e-4
    terms = modeling.fit_churn_model(spark, sf001)
    assert sorted(r["term"] for r in terms.collect()) == sorted(schemas.MODEL_FEATURES + ["intercept"])


def test_evaluate_and_score(spark, sf001):
    ev = {r["split"]: r for r in modeling.evaluate_model(spark, sf001).collect()}
    assert set(ev) == {"validation", "test"}
    assert all(0 <= r["accuracy"] <= 1 and r["loss"] > 0 for r in ev.values())
    scores = modeling.score_clients(spark, sf001)
    n = snapshots.prediction_feature_table(spark, sf001).count()
    assert scores.count() == n
    assert scores.where("prediction IS NOT NULL AND (prediction <= 0 OR prediction >= 1)").count() == 0


def test_approx_daily_active_clients(spark, sf001):
    exact = {(d, h): n for d, h, n in duck(sf001).sql("""
        SELECT date, hostname, COUNT(DISTINCT clientId) FROM (
          SELECT date, clientId, unnest(list_transform(hits, lambda h: h.page.hostname)) AS hostname
          FROM web_sessions WHERE totals.visits = 1 AND clientId IS NOT NULL)
        WHERE hostname IS NOT NULL GROUP BY ALL""").fetchall()}
    got = {(r["date"], r["hostname"]): r["clients"]
           for r in sessions.approx_daily_active_clients(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_approx_recency_quantiles(spark, sf001):
    values = sorted(r[0] for r in snapshots.consolidate_training_snapshots(spark, sf001)
                    .where("days_since_last_session IS NOT NULL").select("days_since_last_session").collect())
    n = len(values)
    for r in snapshots.approx_recency_quantiles(spark, sf001).collect():
        assert r["n"] == n
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_backfill_equals_each_run(spark, sf001):
    import datetime as dt
    back = training.historical_backfill(spark, sf001)
    fixed = ["client_id", "sessions", "bounces", "events", "session_duration", "page_views",
             "days_since_last_session", "session_dates"]
    for run_id, day, t, p, host in [(72, dt.date(2024, 4, 7), 30, 30, "www.fernwood-weekly.example"),
                                    (69, dt.date(2024, 6, 30), 60, 60, "www.harbornews.example")]:
        one = sessions.training_client_features(spark, sf001, day, t, p, host).select(*fixed)
        got = back.where(F.col("run_id") == run_id).select(*fixed)
        assert sorted(map(str, got.collect())) == sorted(map(str, one.collect()))
    twice = back.where("run_id IN (37, 74)").groupBy("run_id").count().collect()
    assert len({r["count"] for r in twice}) == 1 and len(twice) == 2


def test_ingest_training_extract_upserts(spark, sf001):
    before = snapshots.upsert_training_snapshots(spark, sf001)
    extract = sessions.training_client_features(spark, sf001)
    after = training.ingest_training_extract(spark, sf001)
    key = schemas.SNAPSHOT_KEY
    n_new = extract.count()
    extract_keys = (extract.select("client_id")
                    .withColumn("day_of_data_capture", F.lit("2024-06-30").cast("date"))
                    .withColumn("website_url", F.lit("www.harbornews.example")))
    kept = before.join(extract_keys, key, "left_anti")
    assert after.count() == kept.count() + n_new
    assert after.groupBy(*key).count().where("count > 1").count() == 0
    assert [f.dataType for f in after.schema.fields] == [f.dataType for f in schemas.TRAINING_SNAPSHOTS.fields]
    fresh = after.join(extract_keys, key, "left_semi").drop("ingested_at")
    again = training.ingest_training_extract(spark, sf001).join(extract_keys, key, "left_semi") \
        .drop("ingested_at")
    assert sorted(map(str, fresh.collect())) == sorted(map(str, again.collect()))


def test_train_and_predict_jobs(spark, sf001):
    rows = training.train_churn_model(spark, sf001).orderBy("tstamp").collect()
    assert [r["is_model_valid"] for r in rows] == [False, True]
    assert rows[0]["unique_hash"] == rows[1]["unique_hash"]
    assert re.fullmatch(r"[0-9a-f]{20}", rows[0]["unique_hash"])
    assert (rows[0]["threshold"], rows[0]["accuracy"], rows[0]["loss"]) == (0.0, 0.0, 0.0)
    assert rows[1]["day_as_str"] == "2024-06-30" and rows[1]["threshold"] > 0
    scores = prediction.predict_churn_daily(spark, sf001)
    assert scores.count() == sessions.prediction_client_features(spark, sf001).count()
    assert scores.where("prediction <= 0 OR prediction >= 1").count() == 0


def test_register_model_run(spark, sf001):
    out = registry.register_model_run(spark, sf001)
    base = registry.model_registry(spark, sf001).dropDuplicates(schemas.REGISTRY_KEY).count()
    assert out.count() == base + 2
    new = out.where("unique_hash = 'abcdef0123456789abcd'").orderBy("tstamp").collect()
    assert [r["is_model_valid"] for r in new] == [False, True] and new[1]["threshold"] == 20.0


def test_client_device_law(spark, sf001):
    dev = {r["client_id"]: r["device"] for r in sessions.client_device(spark, sf001).collect()}
    options = {}
    for cid, d in duck(sf001).sql("SELECT clientId, device.deviceCategory FROM web_sessions "
                                  "WHERE totals.visits = 1 AND clientId IS NOT NULL").fetchall():
        options.setdefault(cid, set()).add(d)
    assert set(dev) == set(options)
    for cid, d in dev.items():
        assert d in options[cid] and (d is not None or options[cid] == {None})


def test_audit_quarantine_matches_counts(spark, sf001):
    counts, path = sessions.audit_sessions(spark, sf001)
    expected = {(r["date"], r["reason"]): r["rows"] for r in counts.collect() if r["reason"] != "ok"}
    table = spark.read.parquet(path).withColumn("date", F.col("date").cast("string"))
    got = {(r["date"], r["reason"]): r["count"] for r in table.groupBy("date", "reason").count().collect()}
    assert got == expected


def test_predict_can_reuse_training_scaling(spark, sf001):
    from lapsewatch.plans.runs import RUN_DAY, Run
    from lapsewatch.plans.sessions import sessions_table
    run = Run.start(spark, "test_reuse")
    training.train_and_register(run, sf001)
    scores = prediction.predict(run, sessions_table(spark, sf001), RUN_DAY, reuse_scaling=True)
    assert scores.count() == sessions.prediction_client_features(spark, sf001).count()
    assert scores.where("prediction <= 0 OR prediction >= 1").count() == 0


def test_predict_fails_without_valid_model(spark, sf001):
    from lapsewatch.plans.runs import RUN_DAY, Run
    from lapsewatch.plans.sessions import sessions_table
    run = Run.start(spark, "test_no_model")
    # Valid models of the given registry were made elsewhere: this store has no files of them.
    run.table("model_registry").replace(registry.model_registry(spark, sf001))
    with pytest.raises(prediction.NoValidModel):
        prediction.predict(run, sessions_table(spark, sf001), RUN_DAY)
    assert run.table("latest_predictions").read().isEmpty() and run.table("score_history").read().isEmpty()


ROLLUP_SQL = """
SELECT clientId, CAST(COUNT(*) AS BIGINT), CAST(COUNT(totals.bounces) AS BIGINT),
       CAST(SUM(COALESCE(totals.hits, 0)) - SUM(COALESCE(totals.pageviews, 0)) AS BIGINT),
       CAST(SUM(COALESCE(totals.timeOnSite, 0)) AS BIGINT), CAST(SUM(COALESCE(totals.pageviews, 0)) AS BIGINT),
       list_sort(list_distinct(list(date)), 'DESC'),
       CAST(date_diff('day', CAST(strptime(MAX(date), '%Y%m%d') AS DATE), DATE '{end}') AS INTEGER),
       list_distinct(list(COALESCE(device.deviceCategory, '')))
FROM web_sessions
WHERE date BETWEEN '{lo}' AND '{hi}' AND totals.visits = 1 AND clientId IS NOT NULL
  AND list_contains(list_transform(hits, lambda h: h.page.hostname), 'www.harbornews.example')
GROUP BY clientId HAVING COUNT(*) > 1
"""


@pytest.mark.parametrize("training_side", [True, False])
def test_window_rollups_against_sql(spark, sf001, training_side):
    if training_side:
        df, lo, hi = sessions.training_client_features(spark, sf001), "20240302", "20240430"
    else:
        df, lo, hi = sessions.prediction_client_features(spark, sf001), "20240501", "20240629"
    end = f"{hi[:4]}-{hi[4:6]}-{hi[6:]}"
    expected = {r[0]: r for r in duck(sf001).sql(ROLLUP_SQL.format(lo=lo, hi=hi, end=end)).fetchall()}
    got = {r["client_id"]: r for r in df.collect()}
    assert set(got) == set(expected)
    for cid, r in got.items():
        e = expected[cid]
        assert (r["sessions"], r["bounces"], r["events"], r["session_duration"], r["page_views"]) == e[1:6]
        assert r["session_dates"] == e[6]
        if training_side:
            assert r["days_since_last_session"] == e[7]
        flags = (r["is_mobile"], r["is_desktop"], r["is_tablet"])
        allowed = {(int(d == "mobile"), int(d == "desktop"), int(d == "tablet")) for d in e[8]}
        assert flags in allowed


def test_rerun_of_a_day_gives_the_same_tables(spark, sf001):
    from lapsewatch.plans.runs import RUN_DAY, Run
    from lapsewatch.plans.sessions import sessions_table
    from lapsewatch.session import new_run_dir
    store = new_run_dir(spark, "test_store")
    training.train_and_register(Run.start(spark, "train", store), sf001)

    def published():
        run = Run.start(spark, "predict", store)
        prediction.predict(run, sessions_table(spark, sf001), RUN_DAY)
        return [sorted(map(str, run.table(name).read().drop("scored_at").collect()))
                for name in ("latest_predictions", "score_history", "risk_statistics")]
    first = published()
    assert published() == first
    assert len(first[0]) == sessions.prediction_client_features(spark, sf001).count()


def test_partial_rerun_keeps_other_clients_of_the_day(spark):
    import datetime as dt
    from lapsewatch.plans.runs import Run
    from lapsewatch.plans.scores import publish
    from lapsewatch.session import new_run_dir
    store = new_run_dir(spark, "test_publish")
    d1, d2 = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    t = dt.datetime(2024, 6, 1, 12)
    first = spark.createDataFrame([(d1, "a", 0.1, t), (d1, "b", 0.2, t), (d2, "a", 0.3, t)],
                                  schemas.SCORE_HISTORY)
    rerun = spark.createDataFrame([(d1, "a", 0.9, t + dt.timedelta(hours=1))], schemas.SCORE_HISTORY)
    publish(Run.start(spark, "p1", store), first)
    out = publish(Run.start(spark, "p2", store), rerun)
    got = {(r["prediction_date"], r["client_id"]): r["prediction"] for r in out.collect()}
    assert got == {(d1, "a"): 0.9, (d1, "b"): 0.2, (d2, "a"): 0.3}
    latest = Run.start(spark, "p3", store).table("latest_predictions").read()
    assert {r["client_id"]: r["prediction"] for r in latest.collect()} == {"a": 0.9, "b": 0.2}


def test_an_older_batch_that_arrives_late_changes_nothing(spark):
    import datetime as dt
    from lapsewatch.plans.runs import Run
    from lapsewatch.plans.scores import publish
    from lapsewatch.session import new_run_dir
    run = Run.start(spark, "late", new_run_dir(spark, "test_late"))
    day, t = dt.date(2024, 6, 1), dt.datetime(2024, 6, 1, 12)
    publish(run, spark.createDataFrame([(day, "a", 0.9, t)], schemas.SCORE_HISTORY))
    late = spark.createDataFrame([(day, "a", 0.1, t - dt.timedelta(hours=1))], schemas.SCORE_HISTORY)
    assert [r["prediction"] for r in publish(run, late).collect()] == [0.9]
    latest = run.table("latest_predictions").read()
    assert [(r["client_id"], r["prediction"]) for r in latest.collect()] == [("a", 0.9)]


def test_scores_of_another_site_can_be_looked_up(spark, sf001):
    import datetime as dt
    from lapsewatch.plans import lookups
    from lapsewatch.plans.runs import RUN_DAY, Run
    from lapsewatch.plans.sessions import sessions_table
    from lapsewatch.session import new_run_dir
    store = new_run_dir(spark, "test_site")
    site = training.site_settings(spark, sf001, "churn_fernwood")
    assert site == {"host": "www.fernwood-weekly.example", "training_days": 30, "prediction_days": 30}
    training.train_and_register(Run.start(spark, "train", store), sf001, **site)
    scores = prediction.predict(Run.start(spark, "predict", store), sessions_table(spark, sf001), RUN_DAY, **site)
    one = scores.where("prediction is not null").first()
    t = dt.datetime(2024, 7, 1)
    asked = spark.createDataFrame([(1, t, "prediction", one["client_id"], None, None),
                                   (2, t, "statistics", None, RUN_DAY.isoformat(), None),
                                   (3, t, "predictions", None, RUN_DAY.isoformat(), None)], schemas.LOOKUP_REQUESTS)
    got = {r["request_id"]: r for r in lookups.serve_published(Run.start(spark, "lookup", store), asked).collect()}
    assert got[1]["found"] and got[1]["prediction"] == one["prediction"]
    assert got[2]["found"]
    assert got[3]["rows_returned"] == min(100, scores.count())
