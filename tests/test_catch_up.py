"""Missed runs are executed once, in order, with the right model, also after a stop; saved scaling ignores other clients."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators.scaling import ScalingModel
from lapsewatch.plans import catch_up, modeling, scores, sessions
from lapsewatch.plans.runs import HOST, RUN_DAY, Run
from lapsewatch.session import new_run_dir
from lapsewatch.sources.tables import read_table

TABLES = ("score_history", "latest_predictions", "risk_statistics", "saved_models")


def day(k):
    return RUN_DAY + dt.timedelta(days=k)


def test_missed_runs_after_a_stop(spark, sf001, monkeypatch):
    template = read_table(spark, sf001, "run_schedule").where("run_id = 69")
    # Made-up schedule: a day before any model, a site nobody visits, a training run, and three days to score.
    plan = [(1, day(-1), "prediction", HOST), (2, day(0), "training", HOST), (3, day(0), "prediction", HOST),
            (4, day(1), "training", "nowhere.example"), (5, day(1), "prediction", HOST), (6, day(2), "prediction", HOST)]
    named = spark.createDataFrame(plan, "run_id long, run_day date, mode string, website_url string")
    schedule = named.crossJoin(template.drop(*named.columns)).select(template.columns)
    table, store = sessions.sessions_table(spark, sf001), new_run_dir(spark, "test_catch_up")
    start = Run.start(spark, "seed", store)
    known = spark.createDataFrame([(day(2), "old.client", 0.5, dt.datetime(2024, 7, 3))],
                                  "prediction_date date, client_id string, prediction double, scored_at timestamp")
    scores.publish(start, known)

    def stop(_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(scores.SC, "newest_scores", stop)
        with pytest.raises(InterruptedError):
            catch_up.run_missing(Run.start(spark, "stopped", store), table, schedule)

    run = Run.start(spark, "again", store)
    rows = {r.run_id: r for r in catch_up.run_missing(run, table, schedule).collect()}
    # The stopped attempt had trained run 2 and written the history of run 3; both stay as they are.
    assert {k: (r.missing, r.model_run_id) for k, r in rows.items()} == {
        1: (True, 2), 2: (False, None), 3: (False, None), 4: (True, None), 5: (True, 2), 6: (False, None)}
    assert rows[4].clients == 0 and rows[2].clients is None and rows[5].clients > 0
    assert run.table("saved_models").read().count() == 1
    scored = {r.prediction_date: r["count"] for r in run.table("score_history").read().groupBy("prediction_date").count().collect()}
    assert scored[day(0)] == sessions.prediction_client_features(spark, sf001).count()
    assert (scored[day(1)], scored[day(2)]) == (rows[5].clients, 1)
    latest = run.table("latest_predictions").read()
    assert latest.count() == run.table("score_history").read().select("client_id").distinct().count()
    assert {r.prediction_date for r in run.table("risk_statistics").read().collect()} == set(scored)

    def state():
        return [sorted(map(str, run.table(t).read().collect())) for t in TABLES]

    before = state()
    rest = catch_up.run_missing(Run.start(spark, "once more", store), table, schedule).where("missing").collect()
    assert [r.run_id for r in rest] == [4] and state() == before


def test_saved_scaling_ignores_other_clients(spark, sf001):
    found = modeling.labeled_clients_reused_scaling(spark, sf001).toPandas().set_index("client_id").sort_index()
    refitted = modeling.scale_prediction_features(spark, sf001).toPandas().set_index("client_id").sort_index()
    counts = schemas.COUNT_FEATURES
    assert list(found.index) == list(refitted.index)
    gap = (found[counts] - refitted[counts]).abs().max(axis=1, skipna=False)
    assert np.allclose(found.refit_gap.astype(float), gap, atol=1e-9, equal_nan=True)
    assert (found.agrees.isna() == gap.isna()).all() and (found.agrees.dropna() == (gap.dropna() <= 0.25)).all()

    saved = ScalingModel(lambdas=dict.fromkeys(counts, 0.5), impute=dict.fromkeys(counts, 1.0),
                         stats=dict.fromkeys(counts, (0.1, 2.0)))
    # Made-up clients, one with a missing count.
    rows = [(f"c{k}", *[float(k + j) for j in range(len(schemas.MODEL_FEATURES))]) for k in range(9)] \
        + [("odd", float("nan"), *[1.0] * (len(schemas.MODEL_FEATURES) - 1))]
    frame = spark.createDataFrame(rows, "client_id string, " + ", ".join(f"{c} double" for c in schemas.MODEL_FEATURES))

    def scaled(clients):
        out = modeling.scale_with_saved(Run.start(spark, "scale"), clients, saved).drop("refit_gap", "agrees")
        return {r.client_id: str(r) for r in out.collect()}

    everyone, few = scaled(frame), scaled(frame.where("client_id in ('c1', 'c5', 'odd')"))
    assert len(everyone) == 10 and few == {k: everyone[k] for k in ("c1", "c5", "odd")}
