import datetime as dt

from lapsewatch import schemas
from lapsewatch.operators import labeling, snapshots as SN
from tests.fixtures import SNAPSHOTS, snapshot, snapshots_df


def by_client(df):
    return {r["client_id"]: r.asDict() for r in df.collect()}


def test_consolidate_sums_latest_and_mean(spark):
    out = by_client(SN.consolidate(snapshots_df(spark), training=True))
    a, b = out["a.1"], out["b.2"]
    assert (a["sessions"], a["bounces"], a["events"], a["session_duration"], a["page_views"]) == (5, 2, 7, 230, 10)
    assert (a["is_mobile"], a["is_desktop"], a["is_tablet"]) == (1.0, 0.0, 0.0)
    assert a["days_since_last_session"] == 0 and a["avgdays"] == 3
    assert b["avgdays"] == 8


def test_threshold_weights_clients_once(spark):
    avg = SN.snapshot_avg_recency(snapshots_df(spark))
    row = labeling.churn_threshold(avg).first()
    assert row["threshold"] == 5.5 and row["clients"] == 2
    labeled = by_client(labeling.label_clients(SN.consolidate(snapshots_df(spark)), 5.5))
    assert {k: v["churned"] for k, v in labeled.items()} == {"a.1": 0.0, "b.2": 1.0}


def test_latest_writes_last_write_wins_and_idempotent(spark):
    late = snapshot("a.1", dt.date(2024, 1, 31), "s", 9, 9, 9, 9, 9, "tablet", 1,
                    ingested=dt.datetime(2024, 3, 1))
    rows = SNAPSHOTS + [late, SNAPSHOTS[0]]
    once = SN.latest_writes(snapshots_df(spark, rows))
    twice = SN.latest_writes(once.unionByName(snapshots_df(spark, rows)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = {(r["client_id"], r["day_of_data_capture"]): r["sessions"] for r in once.collect()}
    assert got == {("a.1", dt.date(2024, 1, 24)): 2.0, ("a.1", dt.date(2024, 1, 31)): 9.0,
                   ("b.2", dt.date(2024, 1, 31)): 2.0}
    assert once.columns == schemas.TRAINING_SNAPSHOTS.fieldNames()


def test_latest_values_keep_nulls(spark):
    rows = [snapshot("z", dt.date(2024, 1, 1), "s", 1, 1, 1, 1, 1, "mobile", 3),
            snapshot("z", dt.date(2024, 1, 8), "s", 1, 1, 1, 1, 1, "desktop", None)]
    out = by_client(SN.snapshot_latest_values(snapshots_df(spark, rows)))["z"]
    assert out["latest_capture_day"] == dt.date(2024, 1, 8)
    assert out["days_since_last_session"] is None and out["is_desktop"] == 1.0


def test_latest_snapshot_and_totals(spark):
    df = snapshots_df(spark)
    latest = by_client(SN.latest_snapshot(df))
    assert latest["a.1"]["day_of_data_capture"] == dt.date(2024, 1, 31)
    assert "ingested_at" not in latest["a.1"]
    totals = by_client(SN.snapshot_totals(df))
    assert totals["a.1"]["n_snapshots"] == 2 and totals["a.1"]["session_duration"] == 230


def test_consolidate_equals_window_definition(spark):
    """The single aggregation equals the per-client window formulation."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = snapshots_df(spark)
    w = Window.partitionBy("client_id")
    latest = w.orderBy(F.desc("day_of_data_capture"), F.desc("website_url"))
    windowed = (df.select("client_id", *[F.sum(c).over(w).alias(c) for c in schemas.SNAPSHOT_COUNTS],
                          *[F.first(c).over(latest).alias(c) for c in
                            ["is_mobile", "is_desktop", "is_tablet", "days_since_last_session"]],
                          F.avg("days_since_last_session").over(w).alias("avgdays"),
                          F.row_number().over(latest).alias("rn"))
                .where("rn = 1").drop("rn"))
    got = SN.consolidate(df, training=True).select(*windowed.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, windowed.collect()))


def test_gap_rule_on_snapshots(spark):
    from lapsewatch.plans.modeling import label_consolidated
    rows = [snapshot("a", dt.date(2024, 1, 24), "s", 2, 1, 3, 50, 4, "desktop", 6),
            snapshot("a", dt.date(2024, 1, 31), "s", 3, 1, 4, 180, 6, "mobile", 2),
            snapshot("b", dt.date(2024, 1, 31), "s", 2, 0, 3, 40, 2, "tablet", 3)]
    dates = {("a", dt.date(2024, 1, 24)): ["20240110", "20240101"],
             ("a", dt.date(2024, 1, 31)): ["20240120", "20240110"],
             ("b", dt.date(2024, 1, 31)): ["20240105", "20240101"]}
    rows = [r[:12] + (dates[(r[0], r[1])],) + r[13:] for r in rows]
    store = snapshots_df(spark, rows)
    days = {r["client_id"]: r["session_dates"] for r in SN.client_session_days(store).collect()}
    assert days == {"a": ["20240120", "20240110", "20240101"], "b": ["20240105", "20240101"]}
    labeled, threshold = label_consolidated(SN.consolidate(store), SN.client_session_days(store))
    assert threshold == (9.5 + 4.0) / 2
    assert {r["client_id"]: r["churned"] for r in labeled.collect()} == {"a": 0.0, "b": 0.0}
