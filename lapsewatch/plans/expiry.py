"""Deletes clients whose sessions no coming run reads; otherwise their old scores would stay forever."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions import columns as C
from lapsewatch.operators import scores as SC
from lapsewatch.operators.schedule import windows
from lapsewatch.plans.runs import PREDICTION_DAYS, RUN_DAY, TRAINING_DAYS, Run
from lapsewatch.plans.sessions import sessions_table
from lapsewatch.sources.tables import read_table

# The client and the day of each table's rows.
DATED = {"web_sessions": ("clientId", "date"), "training_snapshots": ("client_id", "day_of_data_capture"),
         "prediction_snapshots": ("client_id", "day_of_data_capture"), "score_history": ("client_id", "prediction_date")}


def mark_expired(rows: DataFrame, client: str, active: DataFrame, current: Column | None = None) -> DataFrame:
    """``rows`` with ``expired``: whether their client isn't among ``active``. Rows without a client never expire.

    ``current`` tells rows that make their client active themselves; these aren't compared.
    """
    known = active.select(F.col("client_id").alias("_active"))
    sure = F.col(client).isNull() if current is None else F.col(client).isNull() | current
    compared = (rows.where(~sure).join(known, F.col(client) == F.col("_active"), "left")
                .withColumn("expired", F.col("_active").isNull()).drop("_active"))
    return compared.unionByName(rows.where(sure).withColumn("expired", F.lit(False)))


def expire(run: Run, given: dict[str, DataFrame], first_day: dt.date) -> DataFrame:
    """Write the ``given`` tables to the run's store without the clients last seen before ``first_day``.

    ``given`` has the tables of ``DATED``, from another place than the run's
    store: they are only read, so a job that stopped can start again and
    leaves the same tables. The latest scores are made from the history that
    remains. Returns, per table and day, the rows before, those deleted and
    their clients.
    """
    recent = F.col("date") >= C.shard(first_day)
    active = run.stage(given["web_sessions"].where(recent & F.col("clientId").isNotNull())
                       .select(F.col("clientId").alias("client_id")).distinct(), "active_clients")
    found = []
    for name, (client, day) in DATED.items():
        current = recent if name == "web_sessions" else None
        kept = run.table(name).replace(mark_expired(given[name], client, active, current).where("not expired"))
        if name == "score_history":
            run.table("latest_predictions").replace(SC.newest_scores(SC.publish_history(kept)))
        text = F.col(day) if name == "web_sessions" else F.date_format(day, "yyyyMMdd")
        marked = mark_expired(given[name].select(client, day), client, active, current)
        # Counted by expired client first: a day's distinct clients need no second shuffle of all rows, the others one row.
        each = marked.groupBy(text.alias("day"), F.when(F.col("expired"), F.col(client)).alias("gone")).agg(F.count(F.lit(1)).alias("n"))
        found.append(each.groupBy(F.lit(name).alias("table_name"), "day")
                     .agg(F.sum("n").alias("rows_before"), F.sum(F.when(F.col("gone").isNull(), 0).otherwise(F.col("n"))).alias("rows_deleted"),
                          F.count("gone").alias("clients_deleted")))
    return found[0].unionAll(found[1]).unionAll(found[2]).unionAll(found[3])


def expire_inactive_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Delete clients without a session since the start of the current training window from every table."""
    given = {name: read_table(spark, tables, name) for name in DATED if name != "web_sessions"}
    first_day = windows(RUN_DAY, TRAINING_DAYS, PREDICTION_DAYS)[0]
    return expire(Run.start(spark, "expire_inactive_clients"),
                  {"web_sessions": sessions_table(spark, tables), **given}, first_day)
