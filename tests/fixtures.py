"""Small hand-built inputs shared by the unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from lapsewatch import schemas

WWW = "www.example.com"
BLOG = "blog.example.com"


def session(client, date, visits, hits, pageviews, time_on_site, bounces, device, hostnames,
            visit_id=1):
    hit_list = None if hostnames is None else [
        (i + 1, "PAGE", (h, "/")) for i, h in enumerate(hostnames)]
    return (client, visit_id, 1, dt.datetime(2024, 1, 1), date,
            (visits, hits, pageviews, time_on_site, bounces, None),
            (device, None, None, None), hit_list, dt.datetime(2024, 2, 1))


# Sessions covering the window edges, hosts, NULLs and devices.
SESSIONS = [
    session("a.1", "20240111", 1, 5, 3, 120, None, "desktop", [WWW]),
    session("a.1", "20240115", 1, 1, 1, None, 1, "desktop", [WWW]),
    session("a.1", "20240120", 1, 4, 2, 60, None, "mobile", [BLOG, WWW]),
    session("b.2", "20240112", 1, 2, 2, 30, None, "tablet", [WWW]),
    session("b.2", "20240112", 1, 3, None, 10, None, "tablet", [WWW, None]),
    session("c.3", "20240113", 1, 6, 4, 200, None, "tv", [WWW]),
    session("c.3", "20240116", 1, None, None, None, 0, "tv", [WWW]),
    session("d.4", "20240118", 1, 2, 1, 15, None, "desktop", [WWW]),
    session("d.4", "20240119", 1, 2, 1, 15, None, "desktop", [BLOG]),
    session("d.4", "20240119", None, 1, 1, None, None, "desktop", [WWW]),
    session("d.4", "20240110", 1, 2, 1, 15, None, "desktop", [WWW]),
    session("d.4", "20240121", 1, 2, 1, 15, None, "desktop", [WWW]),
    session("d.4", "20240117", 1, 2, 1, 15, None, "desktop", []),
    session(None, "20240114", 1, 2, 1, 15, None, "mobile", [WWW]),
    session(None, "20240115", 1, 2, 1, 15, None, "mobile", [WWW]),
]

WINDOW = (dt.date(2024, 1, 11), dt.date(2024, 1, 20))


def sessions_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else SESSIONS, schemas.WEB_SESSIONS)


def snapshot(client, day, site, sessions, bounces, events, duration, page_views, device, recency,
             ingested=dt.datetime(2024, 2, 1)):
    flags = {"mobile": (1.0, 0.0, 0.0), "desktop": (0.0, 1.0, 0.0), "tablet": (0.0, 0.0, 1.0)}[device]
    return (client, day, site, float(sessions), float(bounces), float(events), float(duration),
            float(page_views), *flags, None if recency is None else float(recency), ["20240101"],
            ingested)


SNAPSHOTS = [
    snapshot("a.1", dt.date(2024, 1, 24), "s", 2, 1, 3, 50, 4, "desktop", 6),
    snapshot("a.1", dt.date(2024, 1, 31), "s", 3, 1, 4, 180, 6, "mobile", 0),
    snapshot("b.2", dt.date(2024, 1, 31), "s", 2, 0, 3, 40, 2, "tablet", 8),
]


def snapshots_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else SNAPSHOTS, schemas.TRAINING_SNAPSHOTS)
