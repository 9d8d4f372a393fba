"""Invariants that must hold for any input (generated with hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lapsewatch import schemas
from lapsewatch.functions import columns as C
from lapsewatch.operators import scores as S
from lapsewatch.operators.ranking import positions
from pyspark.sql import functions as F

from lapsewatch.sources.store import keep_newest

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
DAYS = [dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)]
T0 = dt.datetime(2024, 5, 1)

writes_strategy = st.lists(
    st.tuples(st.sampled_from(DAYS), st.text("ab1.", min_size=1, max_size=3),
              st.one_of(st.none(), st.just(float("nan")), st.just(-0.0), st.sampled_from([0.4, 0.6, 0.9, 1.0]),
                        st.floats(-0.5, 1.5)),
              st.integers(0, 50)),
    min_size=1, max_size=60)


def to_df(spark, rows):
    return spark.createDataFrame([(d, c, p, T0 + dt.timedelta(minutes=m)) for d, c, p, m in rows],
                                 schemas.SCORE_HISTORY)


def as_set(df):
    return sorted(map(repr, df.collect()))


@SETTINGS
@given(writes_strategy)
def test_history_ignores_order_partitioning_and_replays(spark, rows):
    unique = {}
    for d, c, p, m in rows:
        unique.setdefault((d, c, m), (d, c, p, m))
    rows = list(unique.values())
    df = to_df(spark, rows)
    once = as_set(S.publish_history(df.coalesce(1)))
    assert once == as_set(S.publish_history(df.repartition(5)))
    prefix = to_df(spark, rows[: len(rows) // 2])
    assert once == as_set(S.publish_history(prefix.unionByName(df)))


@SETTINGS
@given(writes_strategy)
def test_buckets_partition_scores(spark, rows):
    hist = S.publish_history(to_df(spark, rows))
    bucketed = S.risk_buckets(hist).collect()
    for r in bucketed:
        p = r["prediction"]
        valid = p is not None and p == p and 0 <= p <= 1
        assert (r["bucket"] is not None) == valid
    stats = S.prediction_statistics(S.risk_buckets(hist)).collect()
    per_day = {}
    for r in bucketed:
        per_day[r["prediction_date"]] = per_day.get(r["prediction_date"], 0) + (r["bucket"] is not None)
    for r in stats:
        assert sum(r[s] for s in C.RISK_SEGMENTS) == per_day[r["prediction_date"]]


@SETTINGS
@given(writes_strategy, st.integers(1, 4))
def test_pages_cover_each_day_once(spark, rows, size):
    hist = S.publish_history(to_df(spark, rows))
    pages = S.predictions_pages(hist, page_size=size).collect()
    by_day = {}
    for r in pages:
        by_day.setdefault(r["prediction_date"], []).append(r)
    for day, rs in by_day.items():
        rs.sort(key=lambda r: r["client_id"])
        for i, r in enumerate(rs):
            assert r["page"] == i // size + 1
            last = min((i // size + 1) * size, len(rs)) - 1
            assert r["cursor"] == (rs[last]["client_id"] if (i // size + 1) * size < len(rs) else None)
        page, cursor, seen = None, None, []
        while True:
            page, cursor = S.predictions_page(hist, day, cursor, size)
            seen += [r["client_id"] for r in page.collect()]
            if cursor is None:
                break
        assert seen == [r["client_id"] for r in rs]


@SETTINGS
@given(st.lists(st.tuples(st.text("xy", min_size=1, max_size=2), st.integers(0, 9)), min_size=1,
                max_size=40, unique=True), st.integers(1, 6))
def test_positions_are_a_permutation(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, k int")
    got = positions(df, ["k"], ["g"], num_partitions=parts).collect()
    for g in {r[0] for r in rows}:
        ks = sorted(k for gg, k in rows if gg == g)
        assert sorted((r["k"], r["position"]) for r in got if r["g"] == g) == \
            [(k, i + 1) for i, k in enumerate(ks)]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abcd"), st.integers(0, 5)), min_size=1, max_size=10),
       st.lists(st.tuples(st.sampled_from("abcd"), st.integers(0, 5)), min_size=0, max_size=10,
                unique_by=lambda t: t[0]))
def test_upsert_is_idempotent_and_keyed(spark, current, incoming):
    cur = spark.createDataFrame(list({k: (k, v) for k, v in current}.values()), "k string, v int")
    cur, inc = cur.withColumn("t", F.lit(1)), spark.createDataFrame(incoming, "k string, v int").withColumn("t", F.lit(2))
    once = keep_newest(cur, inc, ["k"], "t")
    assert as_set(keep_newest(inc, cur, ["k"], "t")) == as_set(once)
    twice = keep_newest(once, inc, ["k"], "t")
    assert as_set(once) == as_set(twice)
    expect = {k: v for k, v in {**{r.k: r.v for r in cur.collect()}, **dict(incoming)}.items()}
    assert sorted((r["k"], r["v"]) for r in once.collect()) == sorted(expect.items())


def test_command_line_lists_every_report():
    from lapsewatch.__main__ import reports
    names = set(reports())
    assert {"training_client_features", "prediction_statistics", "serve_lookup_batch",
            "train_churn_model", "predict_churn_daily"} <= names
    assert "consolidation_input" not in names and "audit_sessions" not in names
