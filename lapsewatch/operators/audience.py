"""How a site's returning audience changes, and how long its clients stay away.

Both start from visit days: one row per site, client and day, whatever the
number of sessions. A client has at most one such row for each day of the
calendar, so windows over one client, or over the days of one site, stay small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions import columns as C


def visit_days(sessions: DataFrame) -> DataFrame:
    """Counted sessions per ``hostname``, ``client_id`` and ``day``.

    A session counts once for each site among its hits. Days that can't be
    read are left out.
    """
    sites = F.array_compact(F.array_distinct(C.hostnames("hits")))
    return (sessions.where(C.valid_session())
            .select(F.explode(sites).alias("hostname"), F.col("clientId").alias("client_id"), "date")
            .groupBy("hostname", "client_id", "date").agg(F.count(F.lit(1)).alias("sessions"))
            .withColumn("day", C.parse_shard("date")).where("day is not null").drop("date"))


def audience_flow(visits: DataFrame, last_day: dt.date | None, window_days: int = 60) -> DataFrame:
    """Clients retained, gained, won back and lost per site and day, from its first visit day to ``last_day``.

    A client is retained while the last ``window_days`` days hold more than
    one of its sessions. Each visit day prolongs that up to the day on which
    the session before it leaves the window, so a client's retained spells
    follow from its visit days, without a row for every day in between.
    """
    client = Window.partitionBy("hostname", "client_id").orderBy("day")
    second = F.when(F.col("sessions") > 1, F.col("day")).otherwise(F.lag("day").over(client))
    until = F.date_add(second, window_days - 1)
    spells = (visits.withColumn("until", F.when(until >= F.col("day"), until))
              .withColumn("before", F.max("until").over(client.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("next", F.lead("day").over(client)))
    starts = F.col("until").isNotNull() & (F.col("before").isNull() | (F.col("day") > F.date_add("before", 1)))
    back = starts & F.col("before").isNotNull()
    end = F.when(F.col("next").isNull(), F.greatest("until", "before"))

    def event(day, gained, won_back, lost):
        return F.struct(day.alias("day"), gained.cast("long").alias("gained"),
                        won_back.cast("long").alias("won_back"), lost.cast("long").alias("lost"))

    no, yes = F.lit(False), F.lit(True)
    # A spell that a later one follows ends before that one starts; the client's last row tells the end of its last spell.
    events = F.array(event(F.col("day"), starts, back, no),
                     event(F.when(back, F.date_add("before", 1)), no, no, yes),
                     event(F.date_add(end, 1), no, no, yes))
    flows = (spells.select("hostname", F.explode(events).alias("e")).select("hostname", "e.*")
             .where(F.col("day") <= F.lit(last_day).cast("date"))
             .groupBy("hostname", "day").agg(*[F.sum(c).alias(c) for c in ("gained", "won_back", "lost")]))
    site = Window.partitionBy("hostname").orderBy("day")
    through = F.coalesce(F.date_sub(F.lead("day").over(site), 1), F.lit(last_day).cast("date"))
    days = (flows.withColumn("retained", F.sum(F.col("gained") - F.col("lost")).over(site))
            .withColumn("each", F.sequence("day", through))
            .select("hostname", "retained", "gained", "won_back", "lost", F.posexplode("each").alias("place", "day")))
    # Days on which nobody came or went keep the number of the day before.
    return days.select("hostname", "day", "retained",
                       *[F.when(F.col("place") == 0, F.col(c)).otherwise(0).alias(c) for c in ("gained", "won_back", "lost")])


def return_times(visits: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Share of absences that outlast each number of days, per site (product-limit estimate).

    Every visit day of a client with more than one session so far starts an
    absence, up to its next visit day. The last one stays open until
    ``last_day``; it counts as long as it lasted, but never as a return.
    """
    client = Window.partitionBy("hostname", "client_id").orderBy("day")
    known = F.sum("sessions").over(client.rowsBetween(Window.unboundedPreceding, Window.currentRow)) > 1
    absences = (visits.withColumn("known", known).withColumn("next", F.lead("day").over(client)).where("known")
                .select("hostname", F.datediff(F.coalesce("next", F.lit(last_day).cast("date")), "day").alias("days"),
                        F.col("next").isNotNull().alias("ended")))
    lengths = absences.groupBy("hostname", "days").agg(F.count(F.lit(1)).alias("absences"), F.count_if("ended").alias("returned"))
    site = Window.partitionBy("hostname")
    at_risk = lengths.withColumn("at_risk", F.sum("absences").over(site.orderBy(F.desc("days"))))
    # Lengths at which nobody returned leave the product as it is.
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(site.orderBy("days"))
    return (at_risk.where("returned > 0").withColumn("still_away", stay)
            .select("hostname", "days", "at_risk", "returned", "still_away"))
