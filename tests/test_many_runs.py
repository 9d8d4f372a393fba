"""Jobs over many runs: same figures as run by run, sites apart, and restarts that change nothing."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators import many_runs, model as M, outcomes as O
from lapsewatch.operators.scaling import fit_scaling
from lapsewatch.plans import insights, outcomes, prediction, scheduled, scores, sessions, training
from lapsewatch.plans.runs import RUN_DAY, Run
from lapsewatch.session import new_run_dir
from lapsewatch.sources.tables import read_table


@pytest.fixture(scope="module")
def labeled(spark, sf001):
    """Labelled clients of two scheduled runs with windows and sites of their own, and a run of one class."""
    schedule = read_table(spark, sf001, "run_schedule").where("run_id in (69, 72)")
    clients = training.scheduled_clients(sessions.sessions_table(spark, sf001), schedule, "training")
    doubles = [F.col(c).cast("double").alias(c) for c in schemas.MODEL_FEATURES]
    rows = clients.select("run_id", "client_id", *doubles, (F.col("days_since_last_session") > 12).cast("double").alias("churned"))
    single = rows.where("run_id = 72").withColumns({"run_id": F.lit(1).cast("long"), "churned": F.lit(0.0)})
    return Run.start(spark, "labeled").stage(rows.unionByName(single), "clients")


def test_runs_are_scaled_and_fitted_as_if_alone(spark, labeled):
    scaled = many_runs.scale_runs(labeled, "run_id").persist()
    weights = many_runs.fit_models(scaled, "run_id")
    assert set(weights) == {69, 72}
    scored = many_runs.score_runs(scaled, "run_id", weights)
    for run_id in (69, 72):
        one = labeled.where(F.col("run_id") == run_id)
        alone = fit_scaling(one).transform(one).toPandas().set_index("client_id").sort_index()
        together = scored.where(F.col("run_id") == run_id).toPandas().set_index("client_id").sort_index()
        assert np.allclose(alone[schemas.MODEL_FEATURES], together[schemas.MODEL_FEATURES], atol=2e-3)
        model, _ = M.fit_churn_model(scaled.where(F.col("run_id") == run_id), tol=1e-10)
        expected = M.score(scaled.where(F.col("run_id") == run_id), model).toPandas().set_index("client_id").sort_index()
        assert np.allclose(expected.prediction, together.prediction, atol=2e-3)


def test_separable_runs_settle(spark):
    # Made-up clients whose bounces alone tell who churned: the loss has no minimum, only a limit.
    rows = [(1, f"c{k}", float(k), *[float(k * j % 7) for j in range(3)], 1.0, 0.0, 0.0, 1.0, float(k > 20)) for k in range(40)]
    frame = spark.createDataFrame(rows, "run_id long, client_id string, " + ", ".join(
        f"{c} double" for c in [*schemas.MODEL_FEATURES, "churned"]))
    scored = many_runs.score_runs(frame, "run_id", many_runs.fit_models(frame, "run_id")).collect()
    assert all((r.prediction > 0.5) == (r.churned == 1) for r in scored)


def test_a_backtest_learns_nothing_from_later_sessions(spark, sf001):
    schedule = read_table(spark, sf001, "run_schedule").where("run_id = 69")
    table = sessions.sessions_table(spark, sf001)
    known = training.scheduled_clients(table.where("date <= '20240430'"), schedule, "training")
    full = training.scheduled_clients(table, schedule, "training")
    assert sorted(map(str, known.collect())) == sorted(map(str, full.collect()))


def test_backtest_counts(spark, sf001):
    rows = {r.run_id: r for r in outcomes.backtest_training_runs(spark, sf001).collect()}
    assert len(rows) == read_table(spark, sf001, "run_schedule").where("mode = 'training'").count()
    clients = {r.client_id: r.days_since_last_session for r in sessions.training_client_features(spark, sf001).collect()}
    back = {r.clientId for r in sessions.S.counted_sessions(
        sessions.sessions_table(spark, sf001), "www.harbornews.example", dt.date(2024, 5, 1), dt.date(2024, 6, 29)).collect()}
    limit = sum(clients.values()) / len(clients)
    row = rows[69]
    assert (row.clients, row.churned, row.returned) == (
        len(clients), sum(d > limit for d in clients.values()), len(back & set(clients)))
    assert abs(row.threshold - limit) < 1e-9
    assert abs(row.label_accuracy - np.mean([(d > limit) != (c in back) for c, d in clients.items()])) < 1e-9
    assert 0.5 < row.model_accuracy <= 1


def test_next_visits_by_brute_force(spark):
    rng = np.random.default_rng(4)
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=int(k))
    seen = [(f"c{rng.integers(6)}", day(rng.integers(60))) for _ in range(80)]
    asked = [(f"c{rng.integers(8)}", day(rng.integers(60))) for _ in range(60)]
    found = O.next_visits(spark.createDataFrame(asked, "client_id string, prediction_date date"),
                          spark.createDataFrame(seen + seen[:9], "client_id string, day date")).collect()
    expected = [(c, d, min((v for k, v in seen if k == c and v > d), default=None)) for c, d in asked]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_scoring_the_schedule_survives_a_stop(spark, sf001, monkeypatch):
    store = new_run_dir(spark, "test_schedule")
    training.train_and_register(Run.start(spark, "train", store), sf001)
    table = sessions.sessions_table(spark, sf001)
    schedule = read_table(spark, sf001, "run_schedule").where("mode = 'prediction' and run_day >= '2024-06-24'")
    tables = ("score_history", "latest_predictions", "risk_statistics")

    def state():
        run = Run.start(spark, "read", store)
        return [sorted(map(str, run.table(t).read().drop("scored_at").collect())) for t in tables]

    def stop(_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(scores.SC, "newest_scores", stop)
        with pytest.raises(InterruptedError):
            scheduled.score_schedule(Run.start(spark, "stopped", store), table, schedule)
    assert state()[0] and not state()[1]
    run = Run.start(spark, "again", store)
    made = scheduled.score_schedule(run, table, schedule).collect()
    first = state()
    assert all(first)
    scheduled.score_schedule(Run.start(spark, "once more", store), table, schedule)
    assert state() == first
    last, days = {}, {}
    for r in sorted(made, key=lambda r: (r.run_day, r.run_id)):
        last[r.client_id] = (r.run_day, r.prediction)
        days.setdefault(r.client_id, set()).add(r.run_day)
    some = sorted(last)[:30]
    asked = [(k, dt.datetime(2024, 7, 1), "prediction", c, None, None) for k, c in enumerate([*some, "nobody", "a-b"])]
    answers = scheduled.answer_from_history(run, spark.createDataFrame(asked, schemas.LOOKUP_REQUESTS)).collect()
    assert sorted((r.client_id, r.found, r.prediction_date, r.prediction, r.days_scored) for r in answers) == sorted(
        [(c, True, *last[c], len(days[c])) for c in some] + [("nobody", False, None, None, 0)])
    log = {r.client_id: r.prediction for r in run.table("access_log").read().collect()}
    assert log == {**{c: last[c][1] for c in some}, "nobody": -1.0}


def test_a_site_without_clients_leaves_the_others_alone(spark, sf001):
    sites = [{"component": "a", "host": "nowhere.example", "training_days": 60, "prediction_days": 60},
             *[s for s in scheduled.configured_sites(spark, sf001) if s["component"] == "churn"]]
    store = new_run_dir(spark, "test_sites")
    empty, good = scheduled.train_sites(spark, sf001, sites, store=store).orderBy("component").collect()
    assert (empty.clients, empty.churned, empty.threshold, empty.accuracy, empty.is_model_valid) == (0, 0, None, None, False)
    assert good.is_model_valid and good.clients == sessions.training_client_features(spark, sf001).count()
    assert good.unique_hash != empty.unique_hash and good.loss > 0 and (good.training_from, good.training_to) == (
        dt.date(2024, 3, 2), dt.date(2024, 4, 30))
    rows = Run.start(spark, "read", f"{store}/sites/a").table("model_registry").read()
    assert [r.is_model_valid for r in rows.where(F.col("unique_hash") == empty.unique_hash).collect()] == [False]


def test_feature_tables_hold_the_last_runs_only(spark, sf001):
    rows = prediction.refresh_feature_tables(spark, sf001).toPandas().set_index(["mode", "client_id"])
    assert rows.index.is_unique
    for mode, made in (("training", sessions.training_client_features), ("prediction", sessions.prediction_client_features)):
        expected = made(spark, sf001).toPandas().set_index("client_id").sort_index()
        found = rows.loc[mode].sort_index()
        assert list(found.index) == list(expected.index)
        plain = ["bounces", "events", "page_views", "sessions", "session_duration", *schemas.FLAG_FEATURES]
        assert (found[plain] == expected[plain]).all().all()
        assert np.allclose(found.scaled_session_duration, np.log1p(expected.session_duration.astype(float)))
        if mode == "training":
            recency = expected.days_since_last_session
            assert (found.churned == (recency > recency.mean())).all()
    assert rows.loc["prediction"].churned.isna().all()


def test_contributions_add_up_to_the_log_odds(spark, sf001):
    rows = insights.explain_scores(spark, sf001).toPandas()
    each = rows.groupby("client_id")
    assert (each.position.apply(sorted).apply(lambda p: p == list(range(1, 9)))).all()
    odds = np.log(each.prediction.first() / (1 - each.prediction.first()))
    assert np.allclose(each.contribution.sum(), odds - odds.mean(), atol=1e-8)
    assert np.allclose(rows.groupby("feature").contribution.sum(), 0, atol=1e-6)
    ordered = rows.sort_values(["client_id", "position"])
    assert (ordered.groupby("client_id").contribution.apply(lambda c: (c.abs().diff().dropna() <= 1e-12).all())).all()


def test_predict_from_the_command_line_on_a_new_store(spark, sf001, capsys):
    from lapsewatch import __main__ as command
    store = new_run_dir(spark, "test_command")
    command.main(["predict", "--tables", sf001, "--store", store])
    assert "scored" in capsys.readouterr().out
    assert Run.start(spark, "read", store).table("score_history").read() \
        .where(F.col("prediction_date") == RUN_DAY).count() == sessions.prediction_client_features(spark, sf001).count()


def test_clients_are_shuffled_once_for_all_runs(spark, sf001):
    schedule = read_table(spark, sf001, "run_schedule").where("mode = 'prediction'")
    clients = training.scheduled_clients(sessions.sessions_table(spark, sf001), schedule, "prediction")
    plan = clients._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(client_id" in plan and "hashpartitioning(run_id" not in plan
