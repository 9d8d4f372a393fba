"""Only better models go into service: checked against scores worked out one run at a time."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.operators import model as M
from lapsewatch.operators.scaling import ScalingModel
from lapsewatch.plans import promotion, sessions, training
from lapsewatch.plans.modeling import model_path
from lapsewatch.plans.prediction import newest_model_path
from lapsewatch.plans.runs import HOST, SEED, Run
from lapsewatch.sources.tables import read_table


@pytest.fixture(scope="module")
def promoted(spark, sf001):
    """The store and rows of one site's schedule, and a run on a site that nobody visits."""
    schedule = read_table(spark, sf001, "run_schedule").where((F.col("mode") == "training") & (F.col("website_url") == HOST))
    nobody = schedule.limit(1).withColumns({"run_id": F.lit(9999).cast("long"), "website_url": F.lit("nowhere.example")})
    run = Run.start(spark, "test_promotion")
    rows = promotion.promote_models(run, sessions.sessions_table(spark, sf001), schedule.unionByName(nobody)).collect()
    return run, schedule, rows


def test_the_model_in_service_follows_from_earlier_promotions(promoted):
    _, schedule, rows = promoted
    assert len(rows) == schedule.count() + 1
    served = {}
    for r in sorted(rows, key=lambda r: (r.run_day, r.run_id)):
        assert r.served_run_id == served.get(r.website_url)
        if r.candidate_loss is None:
            assert (r.test_clients, r.served_loss, r.promoted) == (0, None, False)
        else:
            assert r.promoted == (r.served_run_id is None or r.candidate_loss < r.served_loss)
        if r.promoted:
            served[r.website_url] = r.run_id
    empty = next(r for r in rows if r.run_id == 9999)
    assert (empty.clients, empty.test_clients, empty.promoted) == (0, 0, False)
    assert any(r.promoted for r in rows) and any(r.served_loss is not None for r in rows)


def test_losses_equal_those_of_the_saved_models(spark, sf001, promoted):
    run, schedule, rows = promoted
    last = max((r for r in rows if r.served_loss is not None), key=lambda r: (r.run_day, r.run_id))
    table = sessions.sessions_table(spark, sf001)
    clients = training.scheduled_clients(table, schedule.where(F.col("run_id") == last.run_id), "training").toPandas()
    clients["churned"] = (clients.days_since_last_session > clients.days_since_last_session.mean()).astype(float)
    names = ["bounces", "events", "page_views", "sessions", "is_desktop", "is_mobile", "is_tablet", "session_duration"]
    clients[names] = clients[names].astype(float)
    frame = spark.createDataFrame(clients[["client_id", "churned", *names]]).withColumn("split", M.split_column(SEED))
    opened = {r.unique_hash: r.day_as_str for r in run.table("model_registry").read().collect()}
    saved = {r.unique_hash for r in run.table("saved_models").read().collect()}
    # The served model is the newest promoted one of an earlier run.
    served_day = str(next(r.run_day for r in rows if r.run_id == last.served_run_id))
    losses = []
    for unique_hash in [h for h in saved if opened[h] == served_day]:
        path = model_path(run, served_day, unique_hash)
        scaled = ScalingModel.load(spark, f"{path}/scaling").transform(frame.where("split = 'test'"))
        found = M.score(scaled, M.load_model(spark, path), keep=["churned"]).toPandas().dropna()
        p = np.clip(found.prediction, 1e-7, 1 - 1e-7)
        losses.append(-np.mean(found.churned * np.log(p) + (1 - found.churned) * np.log(1 - p)))
    assert len(clients) == last.clients and min(abs(x - last.served_loss) for x in losses) < 1e-9


def test_only_promoted_models_are_registered_as_valid(promoted):
    run, _, rows = promoted
    registry = run.table("model_registry").read().collect()
    assert sum(not r.is_model_valid for r in registry) == len(rows)
    valid = sorted((r.day_as_str, r.loss) for r in registry if r.is_model_valid)
    assert valid == sorted((str(r.run_day), r.candidate_loss) for r in rows if r.promoted)
    newest = max((r for r in rows if r.promoted), key=lambda r: (r.run_day, r.run_id))
    assert f"/{newest.run_day}/" in newest_model_path(run)
