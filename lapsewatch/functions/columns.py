"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def shard(day: dt.date) -> str:
    """The yyyyMMdd shard name of a day."""
    return day.strftime("%Y%m%d")


def parse_shard(c: Column | str) -> Column:
    """yyyyMMdd text to a date; NULL when it is not a real day."""
    return F.try_to_date(col_of(c), "yyyyMMdd")


def is_visit(visits: Column | str = "totals.visits") -> Column:
    """A session counts as a visit only when ``visits`` equals 1 (NULL does not)."""
    return F.coalesce(col_of(visits) == 1, F.lit(False))


def valid_session() -> Column:
    """Visit by a known client: ``totals.visits = 1`` and a non-NULL ``clientId``."""
    return is_visit() & F.col("clientId").isNotNull()


def hostnames(hits: Column | str = "hits") -> Column:
    """The hostname of every hit; reads only ``hits.page.hostname`` from the scan."""
    return col_of(hits).getField("page").getField("hostname")


def touches_host(host: str, hits: Column | str = "hits") -> Column:
    """True when some hit has exactly this hostname (byte for byte); NULL hits never match."""
    return F.coalesce(F.array_contains(hostnames(hits), F.lit(host)), F.lit(False))


def hits_on_host(host: str, hits: Column | str = "hits") -> Column:
    """Number of hits whose hostname equals ``host``; 0 for NULL hits."""
    return F.coalesce(F.size(F.filter(hostnames(hits), lambda h: h == F.lit(host))), F.lit(0))


def device_flag(device: Column | str, word: str) -> Column:
    """1 on an exact match of the device category, else 0 (NULL included)."""
    return F.when(col_of(device) == F.lit(word), F.lit(1)).otherwise(F.lit(0))


# Device codes packed into a long so "one device per client" stays a
# fixed-width hash aggregate: other categories 0, then the three flag words.
DEVICE_CODES = {"desktop": 1, "mobile": 2, "tablet": 3}


def device_code(device: Column | str) -> Column:
    """Device category as a small code: desktop 1, mobile 2, tablet 3, anything else 0."""
    c = col_of(device)
    expr = F.lit(0)
    for word, code in DEVICE_CODES.items():
        expr = F.when(c == F.lit(word), F.lit(code)).otherwise(expr)
    return expr


def packed_device(device: Column | str, date: Column | str) -> Column:
    """``yyyyMMdd * 4 + code`` for sessions with a device, else NULL.

    The maximum over a client's sessions picks the device of its newest
    session day, the flag word with the highest code on ties.
    """
    d = col_of(device)
    day = F.coalesce(col_of(date).try_cast("bigint"), F.lit(0).cast("bigint"))
    return F.when(d.isNotNull(), day * 4 + device_code(d))


def flag_from_packed(packed: Column | str, word: str) -> Column:
    """1 when the packed device value holds ``word``, else 0 (NULL included)."""
    code = DEVICE_CODES[word]
    return F.when(F.pmod(col_of(packed), F.lit(4)) == code, F.lit(1)).otherwise(F.lit(0))


def box_cox(x: Column | str, lam: float | Column) -> Column:
    """Box-Cox power transform: ``(x^lam - 1) / lam``, ``ln x`` at 0; NULL unless x > 0."""
    xc = col_of(x).cast("double")
    if isinstance(lam, Column):
        value = F.when(lam == 0, F.log(xc)).otherwise((F.pow(xc, lam) - 1) / lam)
    elif lam == 0:
        value = F.log(xc)
    else:
        value = (F.pow(xc, F.lit(float(lam))) - 1) / F.lit(float(lam))
    return F.when(xc > 0, value)


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def sigmoid(z: Column) -> Column:
    """The logistic function ``1 / (1 + exp(-z))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


# Risk segment upper bounds: loyal [0, 0.4], neutral (0.4, 0.6],
# churning (0.6, 0.9], lost (0.9, 1].
RISK_SEGMENTS = ("loyal", "neutral", "churning", "lost")


def risk_bucket(p: Column | str) -> Column:
    """Risk segment of a churn probability; NULL, NaN and values outside [0, 1] get NULL."""
    c = col_of(p)
    ok = c.isNotNull() & ~F.isnan(c)
    return (F.when(~ok, F.lit(None).cast("string"))
            .when((c >= 0.0) & (c <= 0.4), F.lit("loyal"))
            .when((c > 0.4) & (c <= 0.6), F.lit("neutral"))
            .when((c > 0.6) & (c <= 0.9), F.lit("churning"))
            .when((c > 0.9) & (c <= 1.0), F.lit("lost")))


def full_match(c: Column | str, pattern: str) -> Column:
    """The whole value matches ``pattern``, optionally followed by one final newline."""
    return F.coalesce(col_of(c).rlike(f"^(?:{pattern})\\n?\\z"), F.lit(False))


def strip_final_newline(c: Column | str) -> Column:
    """The text without one trailing newline."""
    return F.regexp_replace(col_of(c), "\\n\\z", "")
