import datetime as dt

from pyspark.sql import functions as F

from lapsewatch.operators import labeling, sessions as S
from tests.fixtures import WINDOW, WWW, sessions_df


def by_client(df):
    return {r["client_id"]: r.asDict() for r in df.collect()}


def test_client_features_rules(spark):
    out = by_client(S.client_features(sessions_df(spark), WWW, *WINDOW, with_recency=True))
    assert set(out) == {"a.1", "b.2", "c.3"}
    a, b, c = out["a.1"], out["b.2"], out["c.3"]
    assert (a["sessions"], a["bounces"], a["events"], a["session_duration"], a["page_views"]) == (3, 1, 4, 180, 6)
    assert (a["is_mobile"], a["is_desktop"], a["is_tablet"]) == (1, 0, 0)
    assert a["days_since_last_session"] == 0
    assert a["session_dates"] == ["20240120", "20240115", "20240111"]
    assert (b["sessions"], b["bounces"], b["events"], b["session_duration"], b["page_views"]) == (2, 0, 3, 40, 2)
    assert (b["is_mobile"], b["is_desktop"], b["is_tablet"]) == (0, 0, 1)
    assert b["days_since_last_session"] == 8 and b["session_dates"] == ["20240112"]
    assert (c["sessions"], c["bounces"], c["events"], c["session_duration"], c["page_views"]) == (2, 1, 2, 200, 4)
    assert (c["is_mobile"], c["is_desktop"], c["is_tablet"]) == (0, 0, 0)
    assert c["days_since_last_session"] == 4


def test_prediction_rollup_has_no_recency(spark):
    df = S.client_features(sessions_df(spark), WWW, *WINDOW, with_recency=False)
    assert "days_since_last_session" not in df.columns


def test_host_none_keeps_every_valid_session(spark):
    out = by_client(S.client_features(sessions_df(spark), None, *WINDOW))
    # d.4 now counts its blog-only and empty-hits sessions too.
    assert out["d.4"]["sessions"] == 3


def test_thresholds(spark):
    feats = S.client_features(sessions_df(spark), WWW, *WINDOW)
    gap = labeling.gap_churn_threshold(feats).first()
    assert gap["threshold"] == 3.75 and gap["clients"] == 2
    labeled = by_client(labeling.label_clients(feats, gap["threshold"]))
    assert {k: v["churned"] for k, v in labeled.items()} == {"a.1": 0.0, "b.2": 1.0, "c.3": 1.0}
    strict = by_client(labeling.label_clients(feats, 4.0))
    assert strict["c.3"]["churned"] == 0.0
    none = by_client(labeling.label_clients(feats, None))
    assert all(v["churned"] == 0.0 for v in none.values())


def test_valid_and_host_filters(spark):
    df = sessions_df(spark)
    assert S.valid_sessions(df).count() == 12
    on_host = S.sessions_on_host(df, WWW)
    assert on_host.where(F.col("clientId") == "d.4").count() == 4


def test_client_totals_and_bounces(spark):
    df = sessions_df(spark)
    totals = by_client(S.client_totals(df))
    assert totals["c.3"] == {"client_id": "c.3", "sessions": 2, "no_hits": 6,
                             "session_duration": 200, "page_views": 4}
    assert by_client(S.client_bounces(df))["c.3"]["bounces"] == 1
    assert by_client(S.event_counts(df))["b.2"]["events"] == 3


def test_client_device_prefers_newest_non_null(spark):
    from tests.fixtures import session
    rows = [session("x", "20240101", 1, 1, 1, 1, None, "tablet", ["h"]),
            session("x", "20240105", 1, 1, 1, 1, None, None, ["h"]),
            session("y", "20240101", 1, 1, 1, 1, None, None, ["h"])]
    out = by_client(S.client_device(sessions_df(spark, rows)))
    assert out["x"]["device"] == "tablet" and out["y"]["device"] is None


def test_recency_defaults_to_zero_for_unreadable_days(spark):
    from tests.fixtures import session
    rows = [session("x", "2024-1-3", 1, 1, 1, 1, None, "tablet", ["h"])]
    out = S.days_since_last_session(sessions_df(spark, rows), dt.date(2000, 1, 1), dt.date(2024, 1, 5))
    assert out.first()["days_since_last_session"] == 0


def test_daily_host_traffic_counts_sessions_and_hits(spark):
    from tests.fixtures import session
    rows = [session("x", "20240101", 1, 3, 1, 1, None, "tablet", ["a", "a", "b", None]),
            session(None, "20240101", None, 1, 1, 1, None, None, ["a"]),
            session("y", "20240101", 1, 1, 1, 1, None, None, None)]
    out = {(r["date"], r["hostname"]): (r["sessions"], r["hits"])
           for r in S.daily_host_traffic(sessions_df(spark, rows)).collect()}
    assert out == {("20240101", "a"): (2, 3), ("20240101", "b"): (1, 1)}


def test_rollup_ignores_partitioning(spark):
    df = sessions_df(spark)
    one = sorted(map(tuple, S.client_features(df.coalesce(1), WWW, *WINDOW).collect()))
    many = sorted(map(tuple, S.client_features(df.repartition(7), WWW, *WINDOW).collect()))
    assert one == many


def test_audit_counts_and_quarantine(spark, tmp_path):
    from lapsewatch.operators import audit
    from tests.fixtures import session
    # Made-up rows: one row copied three times, one broken row copied twice, singles.
    a = session("a", "20240101", 1, 2, 1, 5, None, "desktop", ["h"])
    b = session(None, "20240101", 1, 2, 1, 5, None, "desktop", ["h"])
    c = session("c", "20240102", None, 2, 1, 5, None, "desktop", ["h"])
    d = session("d", "20240102", 1, 1, 3, 5, None, "desktop", ["h"])
    e = session("e", "20240102", 1, 1, 1, 5, None, "desktop", [])
    df = sessions_df(spark, [a, a, a, b, b, c, d, e])
    distinct = audit.distinct_rows(df)
    counts = {(r["date"], r["reason"]): r["rows"] for r in audit.audit_counts(distinct).collect()}
    assert counts == {("20240101", "ok"): 1, ("20240101", "duplicate"): 3,
                      ("20240101", "no_client"): 1, ("20240102", "not_a_visit"): 1,
                      ("20240102", "pageviews_exceed_hits"): 1, ("20240102", "no_hits"): 1}
    q = audit.quarantine_rows(distinct, df.columns, 3, chunk=1)
    got = sorted(((r["clientId"], r["reason"]) for r in q.collect()), key=str)
    assert got == sorted([("a", "duplicate"), ("a", "duplicate"), (None, "duplicate"),
                          (None, "no_client"), ("c", "not_a_visit"), ("d", "pageviews_exceed_hits"),
                          ("e", "no_hits")], key=str)


def test_audit_counts_rows_that_share_a_fingerprint_once(spark, tmp_path):
    from lapsewatch.plans.sessions import audit_sessions
    from tests.fixtures import session
    # Made-up rows: two copies, and a row whose NULL sits in the neighbouring field.
    a = session("a", "20240101", 1, None, 1, 5, None, "desktop", ["h"])
    b = session("a", "20240101", None, 1, 1, 5, None, "desktop", ["h"])
    sessions_df(spark, [a, a, b]).write.parquet(str(tmp_path / "web_sessions.parquet"))
    counts, quarantine = audit_sessions(spark, str(tmp_path))
    assert {(r["reason"], r["rows"]) for r in counts.collect()} == {("ok", 1), ("duplicate", 1), ("not_a_visit", 1)}
    assert spark.read.parquet(quarantine).count() == 2


def test_an_empty_client_id_is_a_client(spark):
    from lapsewatch.operators.sessions import approx_daily_active_clients
    from tests.fixtures import session
    df = sessions_df(spark, [session("", "20240101", 1, 2, 1, 5, None, "desktop", ["h"])])
    assert [r["clients"] for r in approx_daily_active_clients(df).collect()] == [1]
