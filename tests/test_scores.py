import datetime as dt

from lapsewatch import schemas
from lapsewatch.functions import columns as C
from lapsewatch.operators import scores as S
from lapsewatch.operators.ranking import positions, running_max_before

D1, D2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
T0 = dt.datetime(2024, 5, 1, 12)


def writes(spark, rows):
    return spark.createDataFrame(rows, schemas.SCORE_HISTORY)


def test_bucket_edges(spark):
    vals = [0.0, 0.39, 0.4, 0.41, 0.6, 0.61, 0.9, 0.91, 1.0, None, float("nan"), -0.0, 1.5, -0.1,
            0.4000000059604645]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    got = [r[0] for r in df.select(C.risk_bucket("p")).collect()]
    assert got == ["loyal", "loyal", "loyal", "neutral", "neutral", "churning", "churning", "lost",
                   "lost", None, None, "loyal", None, None, "neutral"]


def test_statistics_count_each_segment(spark):
    vals = [0, 0.39, 0.4, 0.41, 0.6, 0.61, 0.9, 0.91, 1, None]
    rows = [(D1, f"c{i}", None if v is None else float(v), T0) for i, v in enumerate(vals)]
    stats = S.prediction_statistics(S.risk_buckets(S.publish_history(writes(spark, rows)))).first()
    assert (stats["loyal"], stats["neutral"], stats["churning"], stats["lost"]) == (3.0, 2.0, 2.0, 2.0)


def test_publish_and_latest(spark):
    rows = [(D1, "a.1", 0.2, T0), (D1, "b.2", 0.7, T0), (D2, "a.1", 0.95, T0 + dt.timedelta(days=1))]
    w = writes(spark, rows)
    latest = {r["client_id"]: (r["prediction"], r["prediction_date"]) for r in S.latest_predictions(w).collect()}
    assert latest == {"a.1": (0.95, D2), "b.2": (0.7, D1)}
    hist = S.publish_history(w.unionByName(w).unionByName(writes(spark, rows[2:])))
    assert hist.count() == 3


def test_rerun_replaces_and_null_kept(spark):
    rows = [(D1, "a", 0.2, T0), (D1, "a", None, T0 + dt.timedelta(hours=1))]
    hist = S.publish_history(writes(spark, rows)).collect()
    assert len(hist) == 1 and hist[0]["prediction"] is None


def test_pages_with_cursor(spark):
    rows = [(D1, cid, 0.1, T0) for cid in ["1", "2", "10"]]
    got = {r["client_id"]: (r["page"], r["cursor"])
           for r in S.predictions_pages(writes(spark, rows), page_size=2).collect()}
    assert got == {"1": (1, "10"), "10": (1, "10"), "2": (2, None)}


def test_timeline_and_transitions(spark):
    rows = [(D1, "a", 0.2, T0), (D2, "a", 0.95, T0), (D1, "b", None, T0), (D2, "b", 0.5, T0)]
    hist = S.publish_history(writes(spark, rows))
    tl = {(r["client_id"], r["prediction_date"]): (r["previous_date"], r["change"])
          for r in S.client_score_timeline(hist).collect()}
    assert tl[("a", D2)][0] == D1 and abs(tl[("a", D2)][1] - 0.75) < 1e-12
    assert tl[("b", D2)] == (D1, None) and tl[("a", D1)] == (None, None)
    tr = {(r["from_bucket"], r["to_bucket"]): r["clients"]
          for r in S.risk_transitions(S.risk_buckets(hist)).collect()}
    assert tr == {("loyal", "lost"): 1, ("none", "neutral"): 1}


def test_positions_match_sorting(spark):
    import random
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y", "z"]), f"k{rnd.randrange(10**6):07d}-{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k string")
    got = {(r["g"], r["k"]): r["position"]
           for r in positions(df, ["k"], ["g"], num_partitions=7).collect()}
    expect = {}
    for g in "xyz":
        for i, k in enumerate(sorted(k for gg, k in rows if gg == g)):
            expect[(g, k)] = i + 1
    assert got == expect
    total = positions(df, ["g", "k"], num_partitions=5).collect()
    assert sorted(r["position"] for r in total) == list(range(1, 3001))


def test_running_max_before_is_an_asof_lookup(spark):
    import random
    rnd = random.Random(9)
    data = sorted({f"{rnd.randrange(1000):03d}" for _ in range(300)})
    probes = [f"{rnd.randrange(1000):03d}x"[: rnd.choice([3, 4])] for _ in range(100)]
    rows = [("d", k, 0, i + 1) for i, k in enumerate(data)] + [("d", p, 1, None) for p in probes]
    df = spark.createDataFrame(rows, "g string, key string, kind int, pos long")
    out = running_max_before(df, ["g"], ["key", "kind"], "pos", "before", num_partitions=6)
    got = sorted((r["key"], r["before"]) for r in out.where("kind = 1").collect())
    expect = sorted((p, max([i + 1 for i, k in enumerate(data) if k <= p], default=None)) for p in probes)
    assert got == expect
