"""Exact results when one key or one group of copies holds a third of all rows."""

from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators import audit, sessions as S, snapshots as SN


def skewed_sessions(spark, n=9000):
    """Sessions where client ``hot`` owns every third row (made up for the test)."""
    ids = spark.range(n)
    client = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
        F.concat(F.lit("c"), (F.col("id") % 500).cast("string")))
    hits = F.array(F.struct(F.lit(1).cast("bigint").alias("hitNumber"), F.lit("PAGE").alias("type"),
                            F.struct(F.lit("h").alias("hostname"), F.lit("/").alias("pagePath")).alias("page")))
    df = ids.select(
        client.alias("clientId"), F.col("id").alias("visitId"), F.lit(1).cast("bigint").alias("visitNumber"),
        F.lit(None).cast("timestamp").alias("visitStartTime"),
        F.concat(F.lit("202401"), F.lpad(((F.col("id") % 28) + 1).cast("string"), 2, "0")).alias("date"),
        F.struct(F.lit(1).cast("bigint").alias("visits"), (F.col("id") % 7).alias("hits"),
                 (F.col("id") % 5).alias("pageviews"), (F.col("id") % 11).alias("timeOnSite"),
                 F.when(F.col("id") % 4 == 0, F.lit(1).cast("bigint")).alias("bounces"),
                 F.lit(None).cast("bigint").alias("newVisits")).alias("totals"),
        F.struct(F.lit("mobile").alias("deviceCategory"), F.lit(None).cast("string").alias("browser"),
                 F.lit(None).cast("string").alias("operatingSystem"),
                 F.lit(None).cast("boolean").alias("isMobile")).alias("device"),
        hits.alias("hits"), F.lit(None).cast("timestamp").alias("exported_at"))
    return spark.createDataFrame(df.rdd, schemas.WEB_SESSIONS).repartition(12)


def test_hot_client_rollup_is_exact(spark):
    import datetime as dt
    df = skewed_sessions(spark)
    got = {r["client_id"]: r for r in S.client_features(
        df, "h", dt.date(2024, 1, 1), dt.date(2024, 1, 31)).collect()}
    pdf = df.select("clientId", "totals.*").toPandas()
    hot = pdf[pdf.clientId == "hot"]
    r = got["hot"]
    assert r["sessions"] == len(hot) == 3000
    assert r["bounces"] == int(hot.bounces.notna().sum())
    assert r["page_views"] == int(hot.pageviews.sum())
    assert r["events"] == int(hot.hits.sum() - hot.pageviews.sum())
    assert r["session_duration"] == int(hot.timeOnSite.sum())
    assert len(got) == 1 + 500


def test_hot_group_of_copies_is_counted_and_quarantined_exactly(spark):
    base = skewed_sessions(spark, 6000)
    copy = base.where("visitId = 0")
    copies = copy.select("*", F.explode(F.sequence(F.lit(1), F.lit(3000))).alias("_k")).select(*base.columns)
    df = base.unionByName(copies).repartition(16)
    distinct = audit.distinct_rows(df)
    counts = {(r["date"], r["reason"]): r["rows"] for r in audit.audit_counts(distinct).collect()}
    assert counts[("20240101", "duplicate")] == 3000
    assert sum(counts.values()) == 9000
    q = audit.quarantine_rows(distinct, df.columns, 8, chunk=250)
    assert q.where("reason = 'duplicate'").count() == 3000
    per_task = q.where("reason = 'duplicate'").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1


def test_hot_client_consolidation_is_exact(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 50).cast("string")))
        .alias("client_id"),
        F.date_add(F.lit("2024-01-07").cast("date"), (F.col("id") % 20 * 7).cast("int")).alias("day_of_data_capture"),
        F.when(F.col("id") % 2 == 0, F.lit("s1")).otherwise(F.lit("s2")).alias("website_url"),
        *[F.lit(1.0).alias(c) for c in schemas.SNAPSHOT_COUNTS],
        F.lit(1.0).alias("is_mobile"), F.lit(0.0).alias("is_desktop"), F.lit(0.0).alias("is_tablet"),
        (F.col("id") % 9).cast("double").alias("days_since_last_session"),
        F.array(F.lit("20240101")).alias("session_dates"),
        F.timestamp_seconds(F.col("id")).alias("ingested_at"))
    store = SN.latest_writes(rows.repartition(10))
    expected = store.where("client_id = 'hot'").count()
    got = {r["client_id"]: r for r in SN.consolidate(store).collect()}
    assert got["hot"]["sessions"] == float(expected)
