"""Reports on the returning audience of every site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions import columns as C
from lapsewatch.operators import audience as A
from lapsewatch.plans.sessions import sessions_table


def retained_audience_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Does a site's returning audience grow? Clients retained, gained, won back and lost on every day."""
    sessions = sessions_table(spark, tables)
    return A.audience_flow(A.visit_days(sessions), sessions.agg(F.max(C.parse_shard("date"))).first()[0])


def return_time_curve(spark: SparkSession, tables: str) -> DataFrame:
    """How long do retained clients stay away before they return? Shows after how many days an absence means churn."""
    sessions = sessions_table(spark, tables)
    return A.return_times(A.visit_days(sessions), sessions.agg(F.max(C.parse_shard("date"))).first()[0])
